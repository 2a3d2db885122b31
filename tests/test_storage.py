"""Tests for stored tables, versioned folders and temporary paths."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, udf, when

from kerbline import storage
from kerbline.errors import MissingInputError
from kerbline.operators.execution import create_local_df, map_concurrently, materialise
from kerbline.sources.stored import (
    StoredTable,
    UpsertTable,
    VersionedFolder,
    list_superseded_folders,
    write_parquet,
)
from tests.compare import values


def test_intermediate_results_use_session_checkpoint_dir(spark):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://store.example/shared/"}, sparkContext=None
    )
    assert storage.new_temp_path(session, "x").startswith(
        "hdfs://store.example/shared/kerbline/x-"
    )
    assert "/kerbline/intermediate-" in materialise(spark.range(3)).inputFiles()[0]


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        storage.new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_encoded_path_segments_are_unique_and_prevent_path_traversal():
    names = ["..", ".", "", "_a", "@_a", "a/b", "a%2Fb", "a*", "c:d"]
    segments = [storage.encode_path_segment(name) for name in names]
    assert len(set(segments)) == len(names)
    assert not any(
        segment[0] in "._" or set(segment) & set("/*:") for segment in segments
    )


def test_failed_replacement_keeps_current_version(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        versioned_folder.current()
    with versioned_folder.replacing() as first_version:
        storage.write_text(spark, f"{first_version}/note", "one")
    with pytest.raises(OSError), versioned_folder.replacing() as second_version:
        storage.write_text(spark, f"{second_version}/note", "two")
        raise OSError("disk full")
    assert storage.read_text(spark, f"{versioned_folder.current()}/note") == "one"


def test_table_writes_are_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.append(spark.range(2, 3))
    with pytest.raises(Exception, match="lost"):
        fail_on_last_row = when(col("id") < 8, col("id")).otherwise(raise_error("lost"))
        table.append(spark.range(9).select(fail_on_last_row.alias("id")))
    assert values(snapshot_df) == [(0,), (1,)]
    assert values(table.read()) == [(0,), (1,), (2,)]


def test_upsert_keeps_latest_version_after_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key", ["version"], max_segments=2)
    for rows in (
        [("a", 2, "new"), ("a", 0, "oldest")],
        [("b", 1, "old")],
        [("a", 1, "late")],
        [("b", 2, None)] * 2,
    ):
        table.upsert(
            create_local_df(spark, rows, "key string, version long, note string")
        )
    assert values(table.read()) == [("a", 2, "new"), ("b", 2, None)]
    assert values(table.read(create_local_df(spark, [("a",)], "key string"))) == [
        ("a", 2, "new")
    ]
    assert len(StoredTable(spark, str(tmp_path)).segments()) == 2

    superseded = list_superseded_folders(spark, str(tmp_path))
    assert len(superseded) == 3
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_partitioned_write_uses_concurrent_writers_keeps_all_rows_and_restores_conf(
    spark, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    max_writers_udf = udf(lambda: TaskContext.get().getLocalProperty(conf_key))

    def write_partitioned(name, num_partitions):
        df = spark.range(0, 200, 1, 1).select(
            "id",
            (col("id") % num_partitions).alias("part"),
            max_writers_udf().alias("open"),
        )
        return values(write_parquet(df, str(tmp_path / name), ["part"]))

    partition_counts = {"few": 3, "more_than_stay_open": 70}
    expected = {
        name: [(row_id, row_id % num_partitions, "64") for row_id in range(200)]
        for name, num_partitions in partition_counts.items()
    }
    assert map_concurrently(spark, write_partitioned, partition_counts) == expected
    with pytest.raises(Exception, match="already exists"):
        write_partitioned("few", 3)
    assert spark.conf.get(conf_key) == original_value
