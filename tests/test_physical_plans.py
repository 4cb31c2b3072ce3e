"""Tests for physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from tidegate.jobs.archive import write_segments
from tidegate.operators.decode import decode_timestamped
from tidegate.plans.audit import delivery, traffic
from tidegate.plans.upkeep import listings
from tidegate.sources.datasets import read_table
from tidegate.sources.formats import AD_EVENT


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_decoding_parses_valid_payload_once_without_shuffle(spark, data_dir, explain):
    events_df = decode_timestamped(read_table(spark, data_dir, "ad_topic"), AD_EVENT)
    plan = explain(events_df.filter("ad_type > 0").select("uuid", "event_time"))
    assert plan.count("from_json(StructField") == 2
    assert (
        len(
            re.findall(
                r"CASE WHEN \(*RLIKE\(_typed.* THEN from_json\(StructField", plan
            )
        )
        == 1
    )
    assert "ReadSchema: struct<payload:string>" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_offset_gaps_neither_read_payloads_nor_shuffle_messages(
    spark, data_dir, explain
):
    plan = explain(delivery.offset_gaps(spark, data_dir))
    assert not re.search("payload|hashpartitioning|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "report",
    [
        delivery.reconcile_topic_and_table,
        traffic.shard_load_hourly,
        listings.abandoned_files,
        listings.catalog_sync_plan,
        listings.success_marker_audit,
    ],
)
def test_reports_use_partial_aggregation_and_equi_joins(
    spark, data_dir, explain, report
):
    plan = explain(report(spark, data_dir))
    assert "partial_" in plan
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_compaction_plan_for_typical_directories_has_no_join(spark, data_dir, explain):
    plan = explain(listings.compaction_plan(spark, data_dir))
    assert "file_listing" in plan and "Join" not in plan


def test_write_segments_does_not_send_payloads_to_python_workers(
    work, data_dir, monkeypatch
):
    records_df = read_table(work.spark, data_dir, "device_stream")
    arrow_input_columns = set()
    original_map_in_arrow = type(records_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        arrow_input_columns.update(df.columns)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(records_df), "mapInArrow", spy_map_in_arrow)
    write_segments(records_df, work.claim("segments"))
    assert "sequence_no" in arrow_input_columns and "payload" not in arrow_input_columns
