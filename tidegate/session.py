"""Build a Spark session configured for ingest jobs.

The library works with any session and never modifies its configuration. This module is only for
applications that need to create their own session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_settings(
    metastore_uri: str | None = None, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the session config, with a Hive catalog if `metastore_uri` is set, else in-memory."""
    settings = dict(DEFAULT_SETTINGS)
    if metastore_uri:
        settings["spark.sql.catalogImplementation"] = "hive"
        settings["spark.hadoop.hive.metastore.uris"] = metastore_uri
    return settings | dict(overrides or {})


def build_session(
    app_name: str = "tidegate",
    *,
    metastore_uri: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a Spark session, or return the existing one."""
    settings = session_settings(metastore_uri, overrides)
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
