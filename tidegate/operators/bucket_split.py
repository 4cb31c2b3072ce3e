"""Compute a balanced partition layout for data that is skewed by `name`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.execution import create_lookup_df
from tidegate.storage.scratch import materialize

_PREFIX_LENGTHS_PER_PASS = 8


def split_buckets(records: DataFrame, max_percent: int = 2) -> DataFrame:
    """Split each name's bucket by increasingly long `deviceId` prefixes until none is oversized.

    A bucket is oversized if it holds more than `max_percent` of all records and multiple devices.
    A null id is treated as empty. An id no longer than a bucket's prefix (`id_start`) stays in
    that bucket.
    """
    devices = materialize(
        records.groupBy("name", F.coalesce("deviceId", F.lit("")).alias("id")).agg(
            F.count("*").alias("n_rows")
        )
    )
    n_records = devices.agg(F.zeroifnull(F.sum("n_rows"))).first()[0]
    prefixes_by_name = defaultdict(list)
    for name, prefix in _find_oversized_buckets(
        devices, n_records * max_percent // 100
    ):
        prefixes_by_name[name].append(prefix)

    prefix_lookup = create_lookup_df(
        records.sparkSession,
        list(prefixes_by_name.items()),
        "name string, starts array<string>",
    )
    max_length_sql = (
        "array_max(transform(filter(starts, s -> startswith(id, s)), s -> length(s)))"
    )
    return (
        devices.join(prefix_lookup, "name", "left")
        .groupBy(
            "name", F.expr(f"left(id, coalesce({max_length_sql} + 1, 0)) AS id_start")
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_devices"))
    )


def _find_oversized_buckets(
    devices: DataFrame, max_rows: int
) -> Sequence[tuple[str, str]]:
    """Return (name, prefix) of oversized buckets, including each device's longest such prefix.

    Buckets with the same prefix length are disjoint, so fewer than 100 / `max_percent` are
    oversized at each length. Each pass checks several lengths, and the next pass skips lengths at
    which the ids in every remaining bucket still share a prefix.
    """
    results, min_length = [], 0
    while True:
        max_length = min_length + _PREFIX_LENGTHS_PER_PASS - 1
        oversized = (
            devices.withColumn(
                "length", F.explode(F.lit(list(range(min_length, max_length + 1))))
            )
            .filter("length <= length(id)")
            .groupBy("name", F.expr("left(id, length) AS id_start"))
            .agg(
                F.sum("n_rows").alias("n"),
                F.min("id").alias("least"),
                F.max("id").alias("most"),
            )
            .filter(f"n > {max_rows} AND least <> most")
            .collect()
        )
        results += [(bucket.name, bucket.id_start) for bucket in oversized]
        pending = [bucket for bucket in oversized if len(bucket.id_start) == max_length]
        if not pending:
            return results
        prefixes = [(bucket.name, bucket.id_start) for bucket in pending]
        pending_lookup = create_lookup_df(
            devices.sparkSession, prefixes, "name string, id_start string"
        )
        devices = materialize(
            devices.withColumn("id_start", F.left("id", F.lit(max_length))).join(
                pending_lookup, ["name", "id_start"], "left_semi"
            )
        )
        min_length = max(
            max_length + 1, min(_common_prefix_length(b.least, b.most) for b in pending)
        )


def _common_prefix_length(first: str, second: str) -> int:
    mismatches = (
        idx for idx, (a, b) in enumerate(zip(first, second, strict=False)) if a != b
    )
    return next(mismatches, min(len(first), len(second)))
