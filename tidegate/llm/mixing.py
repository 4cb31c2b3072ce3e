"""Mix sources to target weights by systematic sampling, with built-in functions only.

Each source gets a target size, and so each of its documents an expected number of copies. These are
laid end to end on a line, shifted by one random offset, and a document is emitted once for every
integer that its stretch crosses. Unlike independent draws this never misses a source's expected
count by a whole copy. Documents are lined up by size, so it also misses the target size by less
than the source's largest document.

No task sees a whole source. The line is summed over counts by size, and documents of equal size are
dealt into blocks, each of which is told where on the line it starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidegate.execution import column
from tidegate.llm.frames import (
    create_literal_df,
    steps,
    text_or_empty,
    left_join_lookup,
    with_rank,
)
from tidegate.storage.scratch import Workspace, materialize, unique_id

# Expected copies are fixed-point numbers, so that their sums don't depend on the order of adding.
_FRACTION_BITS = 24


def word_count(text_column: str = "text") -> Column:
    """The number of runs of anything but ASCII white space; 0 for a null text."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def round_robin_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source_column: str = "source"
) -> DataFrame:
    """A table that deals the weights of `cycle` to the sources in turn: by name, null last."""
    sources = docs.select(column(source_column).alias("source")).distinct()
    weight = F.lit([float(each) for each in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    with steps(docs.sparkSession, "weights") as work:
        ranked = with_rank(work, sources, F.asc_nulls_last("source"))
        return materialize(ranked.select("source", weight.alias("weight")))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
    block_rows: int = 2**10,
) -> DataFrame:
    """Add `source_size`, the source's `target` size, and the `copies` of each row in the mix.

    The mix holds `share` of the total size, divided by `weights`: a mapping, or a table of source
    and weight. No target exceeds `max_repeats` times its source; the excess goes to the others by
    weight. A document gets its expected copies rounded up or down, the same for the same `seed`.

    A null source is a source like any other, and one without a positive weight is not taken.
    Neither is a document of null or zero size. Repeated rows and null ids count as separate
    documents, ties are broken by a hash of the id, and an empty table gives an empty result.
    """
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    size = F.greatest(column(size_column).cast("long"), F.lit(0))
    peers = F.struct(_source_key(source_column), size.alias("size"))
    shuffled = F.xxhash64(column(id_column), F.lit(seed))
    plan = unique_id()
    block = unique_id()
    start = unique_id()
    expected = F.col(plan).expected

    def in_blocks(rows: DataFrame) -> DataFrame:
        number = F.pmod(shuffled, F.col(plan).n_blocks).alias("number")
        planned = left_join_lookup(rows, peers, plans, spread_by=shuffled)
        return planned.withColumn(block, F.struct(peers.alias("peers"), number))

    with steps(docs.sparkSession, "mix") as work:
        sizes = work.materialize(
            docs.select(*map(column, (id_column, source_column, size_column)))
        )
        groups = work.materialize(sizes.groupBy(peers.alias("peers")).count())
        sources = _compute_target_sizes(
            work, groups.select("peers.*", "count"), weights, share, max_repeats
        )
        groups = left_join_lookup(
            groups, "peers.source", sources, spread_by="peers.size"
        )
        plans = materialize(
            groups.select("peers", _sampling_plan(seed, block_rows).alias(plan))
        )
        split = (
            in_blocks(sizes).filter(F.col(plan).n_blocks > 1).select(block, expected)
        )
        starts = _compute_block_offsets(split.toDF("block", "expected"))

    placed = left_join_lookup(in_blocks(docs), block, starts.toDF("block", start))
    line = Window.partitionBy(block).orderBy(shuffled)
    end = F.sum(expected).over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end += F.col(plan).start + F.zeroifnull(start)
    crossed = F.shiftright(end, _FRACTION_BITS) - F.shiftright(
        end - expected, _FRACTION_BITS
    )
    results = {name: F.col(plan)[name] for name in ("source_size", "target")} | {
        "copies": crossed
    }
    return placed.withColumns(results).drop(plan, block, start)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its `copies` says, numbered from 1 in `copy`."""
    return mixed.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_key(name: str) -> Column:
    """In a struct, a null source joins like any other."""
    return F.struct(column(name).cast("string").alias("name")).alias("source")


def _compute_target_sizes(
    work: Workspace,
    groups: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: float,
) -> DataFrame:
    """Each `source` with its `source_size` and `target`, from each `size`'s `count`."""
    name, weight = weights.columns
    weights = weights.groupBy(_source_key(name)).agg(
        F.sum(column(weight)).alias("weight")
    )
    totals = groups.groupBy("source").agg(F.expr("sum(size * count) AS source_size"))
    limits = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "cap": F.col("source_size") * float(max_repeats),
    }
    sources = work.materialize(
        totals.join(weights, "source", "left").withColumns(limits)
    )
    target = F.least("cap", F.col("weight") * _solve_size_per_weight(sources, share))
    return sources.select("source", "source_size", target.alias("target"))


def _solve_size_per_weight(sources: DataFrame, share: float) -> float:
    """Raise the size that a unit of weight gets until no further source reaches its cap."""
    level, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * level >= F.col("cap")
        now_capped, to_share, free_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if now_capped == n_capped or not free_weight:
            return level
        level = max(level, to_share / free_weight)
        n_capped = now_capped


def _sampling_plan(seed: int, block_rows: int) -> Column:
    """For rows of one source and size: the copies `expected` of each, and their `start`."""
    rate = F.when(
        F.col("peers.size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    expected = F.round(rate * 2**_FRACTION_BITS).cast("long")
    of_all = expected * F.col("count")
    before = (
        F.sum(of_all).over(Window.partitionBy("peers.source").orderBy("peers.size"))
        - of_all
    )
    offset = F.pmod(F.xxhash64("peers.source", F.lit(seed)), F.lit(2**_FRACTION_BITS))
    return F.struct(
        "source_size",
        "target",
        expected.alias("expected"),
        (offset + before).alias("start"),
        F.ceil(F.col("count") / block_rows).alias("n_blocks"),
    )


def _compute_block_offsets(rows: DataFrame) -> DataFrame:
    """The expected copies in the earlier blocks of the same source and size."""
    blocks = rows.groupBy("block").agg(F.sum("expected").alias("expected"))
    so_far = F.sum("expected").over(
        Window.partitionBy("block.peers").orderBy("block.number")
    )
    return materialize(
        blocks.select("block", (so_far - F.col("expected")).alias("start"))
    )
