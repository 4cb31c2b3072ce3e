"""Build equivalence classes of duplicate texts and use them to mark or drop documents.

Near-duplicate operators work on distinct texts identified by a 64-bit hash, so all exact copies
map to a single graph node. They return a table of classes that the functions here consume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegate.execution import column
from tidegate.llm.frames import apply_with_passthrough, text_or_empty, left_join_lookup
from tidegate.storage.scratch import Workspace, materialize, unique_id


def text_node_id(text_column: str) -> Column:
    return F.xxhash64(text_or_empty(text_column)).alias("node")


def count_copies_by_node(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each `node`'s row count (`n_copies`), smallest `id` (`first`) and `extra_aggs`."""
    nodes = df.groupBy("node").agg(
        F.count("*").alias("n_copies"), F.min("id").alias("first"), *extra_aggs
    )
    return nodes.withColumn(
        "first", F.expr("struct(isnull(first) AS no_id, first AS id, node)")
    )


def build_duplicate_classes(
    workspace: Workspace, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each `node` of a multi-row class with the class's canonical row (`keeper`) and `size`."""
    members = left_join_lookup(
        nodes.select("node", "n_copies", "first"), "node", components
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    classes = members.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("n_copies").alias("size")
    )
    classes = workspace.materialize(classes.filter("size > 1"))
    members = left_join_lookup(members, "component", classes, spread_by="node")
    return materialize(members.filter("size > 1").select("node", "keeper", "size"))


def mark_duplicates(
    docs: DataFrame,
    classes: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id` (the smallest id in the row's class), `class_size` and a `kept` flag.

    Null ids sort last. All rows with the same id and text as the canonical row are marked as kept.
    """
    node = text_node_id(text_column)
    doc_id = column(id_column)
    lookup_column = unique_id()
    lookup_df = classes.select("node", F.struct("keeper", "size").alias(lookup_column))
    canonical = F.col(lookup_column).keeper
    output_columns = {
        "class_id": F.coalesce(canonical.id, doc_id),
        "class_size": F.coalesce(F.col(lookup_column).size, F.lit(1)),
        "kept": canonical.isNull()
        | (canonical.id.eqNullSafe(doc_id) & (canonical.node == node)),
    }
    return (
        left_join_lookup(docs, node, lookup_df, spread_by=doc_id)
        .withColumns(output_columns)
        .drop(lookup_column)
    )


def drop_duplicates(
    docs: DataFrame,
    classes: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unmodified row per class: the one `mark_duplicates` marks as kept."""

    def deduplicate(df: DataFrame) -> DataFrame:
        marked = mark_duplicates(
            df, classes, id_column=id_column, text_column=text_column
        )
        # Only kept rows of multi-row classes can have exact duplicates, so only those are reshuffled.
        deduplicated = marked.filter("kept AND class_size > 1").dropDuplicates(
            [id_column, text_column]
        )
        return marked.filter("class_size = 1").unionByName(deduplicated)

    return apply_with_passthrough(docs, [id_column, text_column], deduplicate)
