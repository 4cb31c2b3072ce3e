"""Allow or block URLs using listed rules and association rules, without Python on executors.

FP-growth finds the itemsets of URL tokens that are frequent among bad pages. Itemsets that meet the
support and confidence thresholds become block rules. Each rule is indexed by its rarest token, so a
URL is only checked against rules indexed by one of its own tokens.

A heavily duplicated URL with n tokens would produce 2**n frequent itemsets. To avoid this, FP-growth
receives only the highest-confidence tokens of a long URL. Its remaining itemsets are mined
level-wise, pruning candidates that can no longer lead to a rule, so no rule is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small, column
from tidegate.llm.frames import (
    create_literal_df,
    steps,
    text_or_empty,
    left_join_lookup,
)
from tidegate.storage.scratch import Workspace, materialize, unique_id

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MINED_RULE_SCHEMA = "tokens array<string>, n_bad long, confidence double"


class ListedRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, with `path` as a prefix."""

    host: str
    path: str
    verdict: str


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing only A-Z."""
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct tokens, prefixed by component, e.g. `host:pills` or `query:ref`."""

    def tokenize_part(part: str, group: int) -> Column:
        text = F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group))
        words = F.regexp_extract_all(text, F.lit(r"\p{L}[\p{L}\p{N}]*"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_block_rules(
    labelled_pages: DataFrame,
    *,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.8,
    max_basket_tokens: int = 8,
    url_column: str = "url",
    label_column: str = "is_bad",
) -> DataFrame:
    """Mine block rules, returning `tokens` (rarest first), `n_bad` matches and `confidence`.

    A rule must match at least a `min_support` fraction of the bad pages and at least `min_count` of
    them, and must not contain a shorter rule. All such rules are returned, with metrics computed
    over all pages. URLs with more than `max_basket_tokens` frequent tokens are also mined
    level-wise, so that limit affects performance but not the result.

    Unlabelled rows are ignored and duplicate rows are counted. The result is empty if there are too
    few bad pages.
    """
    spark = labelled_pages.sparkSession
    pages = labelled_pages.select(
        tokenize_url(text_or_empty(url_column)).alias("url_tokens"),
        column(label_column).cast("boolean").alias("is_bad"),
    )
    with steps(spark, "url_rules") as workspace:
        pages = workspace.materialize(pages.filter("is_bad IS NOT NULL"))
        n_bad = pages.filter("is_bad").count()
        min_bad_pages = max(min_count, min_support * n_bad, 1)
        if n_bad < min_bad_pages:
            return create_literal_df(spark, [], _MINED_RULE_SCHEMA)
        counts = F.count_if("is_bad").alias("n_bad"), F.count("*").alias("n_pages")
        urls = workspace.materialize(pages.groupBy("url_tokens").agg(*counts))
        baskets = _build_baskets(workspace, urls, min_bad_pages, max_basket_tokens)
        long_urls = baskets.filter("size(url_tokens) > size(items)").select(
            "url_tokens"
        )
        candidate_dfs = [
            _compute_rule_metrics(
                urls, _mine_frequent_itemsets(workspace, pages, baskets, min_bad_pages)
            ),
            *_mine_itemsets_levelwise(
                workspace, urls, long_urls.distinct(), min_bad_pages, min_confidence
            ),
        ]
        candidate_dfs = [
            df.select("tokens", "n_bad", "confidence") for df in candidate_dfs
        ]
        is_strong = (F.col("n_bad") >= min_bad_pages) & (
            F.col("confidence") >= min_confidence
        )
        strong_rules = workspace.materialize(
            reduce(DataFrame.union, candidate_dfs).filter(is_strong).distinct()
        )
        subset_pairs = _match_token_rules(
            strong_rules.selectExpr("tokens AS url_tokens"),
            strong_rules.select("tokens"),
        )
        redundant_rules = subset_pairs.filter(
            "size(tokens) < size(url_tokens)"
        ).selectExpr("url_tokens AS tokens")
        return materialize(strong_rules.join(redundant_rules, "tokens", "left_anti"))


def classify_urls(
    pages: DataFrame,
    listed_rules: Iterable[ListedRule] | DataFrame,
    mined_rules: DataFrame,
    *,
    url_column: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """Add `host`, `path`, the matching listed `rule` and `mined_rule`, and the `verdict`.

    The longest matching listed rule takes precedence, with ties going to the longer host and then
    to `block`. If no listed rule matches, the URL is blocked when a mined rule matches. A null URL,
    or one without `://`, has an empty host and path and is allowed. Duplicate rows get the same
    verdict, and empty input produces an empty result.
    """
    if not isinstance(listed_rules, DataFrame):
        schema = "host string, path string, verdict string"
        listed_rules = create_literal_df(pages.sparkSession, listed_rules, schema)
    url = text_or_empty(url_column)
    match_column = unique_id()
    urls = pages.select(url.alias("url"))
    mined = _match_token_rules(
        urls.withColumn("url_tokens", tokenize_url(F.col("url"))), mined_rules
    )
    mined = mined.select(
        "url", F.struct("confidence", "n_bad", "tokens").alias("mined")
    )
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        mined, allowMissingColumns=True
    )
    best_matches = F.struct(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )
    matches_by_url = materialize(
        matches.groupBy("url").agg(best_matches.alias(match_column))
    )

    listed = F.col(match_column).listed
    mined = F.col(match_column).mined
    output_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": listed.rule,
        "verdict": F.coalesce(
            listed.verdict, F.when(mined.isNull(), ALLOW).otherwise(BLOCK)
        ),
        "mined_rule": F.array_join(mined.tokens, " "),
    }
    joined = left_join_lookup(pages, url, matches_by_url, spread_by=column(id_column))
    return joined.withColumns(output_columns).drop(match_column)


def _rule_metric_columns() -> list[Column]:
    """Return aggregates over distinct URLs. `ceiling` bounds the confidence of any subset of them."""
    return [
        F.expr("sum(n_bad) AS n_bad"),
        F.expr("sum(n_pages) AS n_pages"),
        F.expr("sum(n_bad) / sum(n_pages) AS confidence"),
        F.expr("max(n_bad / n_pages) AS ceiling"),
    ]


def _compute_rule_metrics(urls: DataFrame, itemsets: DataFrame) -> DataFrame:
    return (
        _match_token_rules(urls, itemsets)
        .groupBy(*itemsets.columns)
        .agg(*_rule_metric_columns())
    )


def _sort_tokens_by_frequency(items: Column | str) -> Column:
    """Sort items by their frequency prefix and strip it, returning the tokens rarest first."""
    return F.transform(
        F.sort_array(items), lambda item: F.substring_index(item, " ", -1)
    )


def _build_baskets(
    workspace: Workspace, urls: DataFrame, min_bad_pages: float, max_items: int
) -> DataFrame:
    """Return each bad URL's frequent `url_tokens` (rarest first) and top `items` by confidence."""
    postings = urls.select("*", F.explode("url_tokens").alias("token"))
    token_metrics = postings.groupBy("token").agg(*_rule_metric_columns())
    token_metrics = workspace.materialize(
        token_metrics.filter(F.col("n_bad") >= min_bad_pages)
    )

    bad_urls = urls.filter("n_bad > 0").withColumn("basket", F.xxhash64("url_tokens"))
    bad_urls = bad_urls.select("basket", F.explode("url_tokens").alias("token"))
    item = F.struct(
        "confidence", F.format_string("%020d %s", "n_pages", "token").alias("item")
    )
    ranked_items = (
        F.sort_array(F.collect_set(item), asc=False).getField("item").alias("all")
    )
    baskets = (
        bad_urls.join(broadcast_if_small(token_metrics), "token")
        .groupBy("basket")
        .agg(ranked_items)
    )
    items = F.slice("all", 1, max_items).alias("items")
    return workspace.materialize(
        baskets.select(
            "basket", items, _sort_tokens_by_frequency("all").alias("url_tokens")
        )
    )


def _mine_frequent_itemsets(
    workspace: Workspace, pages: DataFrame, baskets: DataFrame, min_bad_pages: float
) -> DataFrame:
    """Return itemsets in the baskets of at least `min_bad_pages` pages, as `tokens` rarest first."""
    bad_pages = pages.filter("is_bad").select(F.xxhash64("url_tokens").alias("basket"))
    baskets = workspace.materialize(bad_pages.join(baskets, "basket").select("items"))
    n_baskets = baskets.count()
    if n_baskets < min_bad_pages:
        return create_literal_df(workspace.spark, [], "tokens array<string>")
    itemsets = (
        FPGrowth(minSupport=(min_bad_pages - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    return workspace.materialize(
        itemsets.select(_sort_tokens_by_frequency("items").alias("tokens"))
    )


def _mine_itemsets_levelwise(
    workspace: Workspace,
    urls: DataFrame,
    long_urls: DataFrame,
    min_bad_pages: float,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets in `long_urls` that may be minimal rules, with metrics, by size.

    Every proper subset of a minimal rule is frequent, is below `min_confidence` but can still reach
    it, and matches fewer pages than its own subsets. Candidates are generated only when all their
    subsets meet these conditions.
    """
    long_urls = workspace.materialize(long_urls)
    distinct_tokens = long_urls.select(
        F.explode("url_tokens").alias("token")
    ).distinct()
    candidates = distinct_tokens.selectExpr(
        "array(token) AS tokens", "bigint(NULL) AS n_part_pages"
    )
    can_improve = (F.col("confidence") < min_confidence) & (
        F.col("ceiling") >= min_confidence
    )
    is_more_selective = F.expr("n_pages IS DISTINCT FROM n_part_pages")
    extended_tokens = F.expr(
        "filter(url_tokens, it -> it = added OR array_contains(tokens, it))"
    )
    while not (candidates := workspace.materialize(candidates)).isEmpty():
        frequent = workspace.materialize(
            _compute_rule_metrics(urls, candidates).filter(
                F.col("n_bad") >= min_bad_pages
            )
        )
        yield frequent
        subsets = frequent.filter(can_improve & is_more_selective).select(
            "tokens", "n_pages"
        )
        added = F.explode(F.array_except("url_tokens", "tokens"))
        supersets = (
            _match_token_rules(long_urls, subsets)
            .withColumn("added", added)
            .withColumn("tokens", extended_tokens)
        )
        supersets = supersets.groupBy("tokens").agg(
            F.count_distinct("added").alias("n_parts"),
            F.min("n_pages").alias("n_part_pages"),
        )
        candidates = supersets.filter("n_parts = size(tokens)").drop("n_parts")


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of the row's `url_tokens`."""
    rule_index = broadcast_if_small(rules.withColumn("filed_under", F.get("tokens", 0)))
    probes = df.withColumn("token", F.explode("url_tokens"))
    join_condition = F.expr(
        "token = filed_under AND size(array_except(tokens, url_tokens)) = 0"
    )
    return probes.join(rule_index, join_condition).drop("token", "filed_under")


def _match_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every matching listed rule, using host suffixes as the join key."""
    max_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    parsed = urls.select(
        "url",
        extract_host(urls.url).alias("own"),
        extract_path(urls.url).alias("own_path"),
    )
    suffixes = [F.substring_index("own", ".", -n) for n in range(1, max_labels + 1)]
    probes = parsed.withColumn("host", F.explode(F.array_distinct(F.array(*suffixes))))
    host_matches = probes.join(
        broadcast_if_small(rules.select(*ListedRule._fields)), "host"
    )
    rule = F.concat("host", "path")
    precedence = F.length(rule).alias("length"), F.length("host").alias("host_length")
    listed = F.struct(*precedence, "verdict", rule.alias("rule"))
    return host_matches.filter("startswith(own_path, path)").select(
        "url", listed.alias("listed")
    )
