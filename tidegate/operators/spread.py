"""Joins for skewed data, where a single key may account for much of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.execution import broadcast_if_small, parallelism
from tidegate.storage.scratch import materialize


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df` on `keys`, salting the join key to distribute it across tasks.

    `keys` must be non-null and unique in `lookup_df`. Each lookup row is replicated only for the
    salts that occur for its key, so small groups incur no extra cost.
    """
    n_salts = 4 * parallelism(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def binned_range_join(
    df: DataFrame, ranges_df: DataFrame, key: str, position_col: str
) -> DataFrame:
    """Join rows to materialized ranges on `key`, with `position_col` between `first` and `last`.

    Each key's positions are split into roughly as many bins as it has ranges. Joining on the bin
    avoids a cross join within each key. If the ranges can be broadcast, `df` isn't shuffled.
    """
    bin_width = F.expr(
        "max(last) div (count(*) + 2) - min(first) div (count(*) + 2) + 1 AS _width"
    )
    widths_df = broadcast_if_small(materialize(ranges_df.groupBy(key).agg(bin_width)))
    bins = F.expr("explode(sequence(first div _width, last div _width))")
    range_bins_df = broadcast_if_small(
        ranges_df.join(widths_df, key).withColumn("_cell", bins).drop("_width")
    )
    binned_df = df.join(widths_df, key).withColumn(
        "_cell", F.expr(f"`{position_col}` div _width")
    )
    joined_df = binned_df.join(range_bins_df, [key, "_cell"]).filter(
        f"`{position_col}` BETWEEN first AND last"
    )
    return joined_df.drop("_cell", "_width", "first", "last")
