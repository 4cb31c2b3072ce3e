"""Tests for file sizing, partition naming and safe deletion."""

from __future__ import annotations

from collections import defaultdict
from types import SimpleNamespace

import pytest

from tests.compare import assert_same_rows
from tests.disk import data_files, to_local_path
from tidegate.execution import default_setting, create_local_df
from tidegate.storage.partitions import partition_name
from tidegate.storage.replacement import replace_folders
from tidegate.storage.scratch import (
    ScratchSpace,
    get_scratch_id,
    materialize,
    shared_folder,
    temporary_results,
)
from tidegate.storage.table import PartitionedTable

TARGET_FILE_BYTES = 100_000


def test_skewed_partitions_produce_files_near_target_size(work):
    # The "hot" partition compresses poorly, "copies" compresses very well, and the rest are tiny.
    df = work.spark.range(0, 40_000, numPartitions=4).selectExpr(
        "if(id % 4 = 1, repeat('x', 400), sha2(string(id), 256)) AS text",
        "CASE WHEN id < 200 THEN string(id % 10) WHEN id % 4 = 1 THEN 'copies' ELSE 'hot' END AS k",
    )
    table = PartitionedTable(
        work.spark,
        work.claim("t"),
        "text string",
        ["k"],
        target_bytes=TARGET_FILE_BYTES,
    )
    table.append(df)

    file_sizes = defaultdict(list)
    for path, size in data_files(table.path).items():
        file_sizes[path.partition("/")[0]].append(size)
    assert len(file_sizes["k=hot"]) > 10
    assert all(max(sizes) <= 1.5 * TARGET_FILE_BYTES for sizes in file_sizes.values())
    assert all(
        len(sizes) <= 1 + 2 * sum(sizes) / TARGET_FILE_BYTES
        for sizes in file_sizes.values()
    )
    assert_same_rows(table.read(), df)


def test_special_partition_values_round_trip_through_paths_and_catalog(work):
    values = [
        "05",
        "5",
        "a/b",
        "a=b",
        "50%",
        "it's",
        "a b",
        "[x]*",
        "${env}",
        "\\",
        None,
    ]
    df = create_local_df(work.spark, list(enumerate(values)), "n int, k string")
    path = work.claim("odd [path]")
    table = PartitionedTable.declare(
        work.spark, work.name, path, df.drop("k").schema, ["k"]
    )
    table.append(df)
    assert table.partitions() == sorted(
        partition_name(["k"], [value]) for value in values
    )
    assert_same_rows(table.read(), df)
    assert_same_rows(PartitionedTable.named(work.spark, work.name).catalog.read(), df)


def test_table_supports_non_default_file_system(work, tmp_path):
    hadoop_conf = work.spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.lake.link./tables", tmp_path.as_uri())
    table = PartitionedTable(work.spark, "viewfs://lake/tables/t", "n int", ["k"])
    df = create_local_df(work.spark, [(1, "a"), (2, "b")], table.schema)
    table.append(df)
    table.mark(["k=a"])
    assert_same_rows(table.read(table.marked()), [(1, "a")])
    assert len(data_files(str(tmp_path))) == 2

    table.publish(
        table.stage_append(df, table.stored_files(table.partitions()), raw_bytes={})
    )
    assert_same_rows(table.read(), df.union(df))
    assert len(data_files(str(tmp_path))) == 2


def test_scratch_space_deletes_only_paths_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "part-00000.parquet").touch()
    scratch = ScratchSpace(spark, str(tmp_path))
    owned_path = scratch.new_path("rows")
    scratch.make_folder(owned_path)
    with pytest.raises(FileExistsError):
        scratch.claim("theirs")

    for path in (
        f"{scratch.root}/theirs",
        f"{owned_path}/../theirs",
        scratch.root,
        owned_path,
    ):
        assert not scratch.discard_published(path)
        scratch.discard(path)
    assert [path.name for path in tmp_path.rglob("*")] == [
        "theirs",
        "part-00000.parquet",
    ]


def test_drop_deletes_only_partitions_created_entirely_by_current_run(spark, tmp_path):
    (tmp_path / "k=their_folder").mkdir()
    table = PartitionedTable(spark, str(tmp_path), "n int", ["k"])
    table.append(
        create_local_df(
            spark, enumerate(["own", "their_file", "their_folder"]), table.schema
        )
    )
    (tmp_path / "k=their_file" / "_notes").touch()

    table.drop(table.partitions())
    assert table.partitions() == []
    retired_partitions = sorted(path.name for path in tmp_path.glob("_retired/*/*"))
    assert retired_partitions == ["k=their_file", "k=their_folder"]


def test_replace_folders_resumes_after_interrupted_non_atomic_rename(spark, tmp_path):
    scratch = ScratchSpace(spark, str(tmp_path / "_staging"))
    staging_path = scratch.new_path("rows")
    moved, copied, pending = (
        f"part-{get_scratch_id(staging_path)}-{n}" for n in range(3)
    )
    for folder, names in (
        (tmp_path, [moved, copied]),
        (to_local_path(staging_path), [copied, pending]),
    ):
        for name in names:
            scratch.touch(f"{folder}/k=a/{name}")
    replace_folders(scratch, staging_path, str(tmp_path), ["k=a"])
    assert scratch.names(f"{tmp_path}/k=a") == [moved, copied, pending]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"


def test_default_setting_respects_user_value_and_resets_on_exit(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 99):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
    with default_setting(spark, "spark.sql.pivotMaxValues", 99):
        assert spark.conf.get("spark.sql.pivotMaxValues") == "99"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_unachievable_target_file_size_is_logged(work, caplog):
    table = PartitionedTable(
        work.spark, work.claim("t"), "text string", ["k"], target_bytes=100
    )
    table.append(
        work.spark.range(1).selectExpr("sha2('row', 512) AS text", "'wide' AS k")
    )
    assert table.read().count() == 1
    assert "k=wide has files of" in caplog.text


def test_temporary_results_are_deleted_on_release_and_exit(spark):
    with temporary_results(spark) as scratch:
        assert materialize(spark.range(3)).count() == 3
        scratch.release(scratch.materialize(spark.range(3)))
        assert len(scratch.names(scratch.root)) == 1
    assert not scratch.exists(scratch.root)
    assert scratch.name not in materialize(spark.range(3)).inputFiles()[0]
