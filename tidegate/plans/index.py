"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidegate.plans.audit import delivery, payloads, timing, traffic
from tidegate.plans.ingest import ad_events, device_events, keyed_tables, source_tables
from tidegate.plans.records import name_buckets, text_archives, whole_records
from tidegate.plans.upkeep import erasures, listings, tables

_PLAN_MODULES = (
    ad_events,
    device_events,
    keyed_tables,
    source_tables,
    name_buckets,
    text_archives,
    whole_records,
    delivery,
    payloads,
    timing,
    traffic,
    listings,
    tables,
    erasures,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans by name. Every public function defined in `_PLAN_MODULES` is a plan."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
