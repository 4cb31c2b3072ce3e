"""Detect a stream's hot keys (heavy hitters) using a fixed number of counters.

Uses the Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable Summaries"
(PODS 2012). With k counters, a key's count is underestimated by at most 1/(k+1) of all messages,
regardless of message order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegate.execution import create_local_df
from tidegate.storage.ledger import Plan
from tidegate.streaming.sink import Batch, Sink

_EMPTY_STATE = {"counters": [], "n_keyed": 0}


class HotKeySink(Sink):
    """Tracks approximate counts for the non-null string column `key` in the commit log."""

    def __init__(self, spark: SparkSession, state_path: str, n_counters: int = 400):
        super().__init__(spark, state_path)
        self.n_counters = n_counters

    def read(self, min_share: float) -> DataFrame:
        """Return all keys with at least `min_share` of messages, and possibly some just below."""
        summary = self._ledger.last_plan() or _EMPTY_STATE
        n_keyed = summary["n_keyed"]
        min_count = n_keyed * (min_share - 1 / (self.n_counters + 1))
        hot_keys = [
            (key, count, n_keyed)
            for key, count in summary["counters"]
            if count >= min_count
        ]
        schema = "hot_key string, approx_messages bigint, n_keyed bigint"
        return create_local_df(self.spark, hot_keys, schema)

    def _prepare(self, batch: Batch, previous_plan: Plan | None) -> Plan:
        previous_plan = previous_plan or _EMPTY_STATE
        keys_df = batch.rows.selectExpr("key", "1 AS n")
        counters_df = create_local_df(
            self.spark, previous_plan["counters"], "key string, n bigint"
        )
        merged_df = keys_df.union(counters_df).groupBy("key").agg(F.sum("n").alias("n"))
        top_keys = (
            merged_df.orderBy(F.desc("n"), "key").limit(self.n_counters + 1).collect()
        )
        decrement = top_keys[-1].n if len(top_keys) > self.n_counters else 0
        return {
            "counters": [
                (key, count - decrement) for key, count in top_keys if count > decrement
            ],
            "n_keyed": previous_plan["n_keyed"] + batch.n_messages,
        }

    def _publish(self, plan: Plan) -> None:
        """No-op: all state is stored in the commit log."""

    def _tidy(self, plan: Plan) -> None:
        """No-op: this sink stages no files."""
