"""Tests that small-file compaction preserves all rows, even when interrupted, and skips large files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from promolake.sources import inputs
from promolake.sources.catalog import Catalog
from promolake.sources.csv_files import csv_table
from promolake.sources.files import HadoopFileSystem
from promolake.sources.small_files import list_table_files, compact_small_files
from promolake.sources.warehouse import Table
from promolake.streaming import archive
from promolake.streaming.sinks import run_streams
from tests.helpers import (
    ONE_FILE_PER_BATCH,
    assert_same_rows,
    to_local_path,
    delete_last_commits,
    reopen_warehouse,
)

UNPARTITIONED_TABLE = Table("plain", "raw")
PARTITIONED_TABLE = Table("parted", "raw", ("part",))
CSV_TABLE = csv_table("text", "raw")
TARGET_FILE_BYTES = 40_000


@pytest.fixture
def rows(spark):
    def make_rows(start: int, end: int):
        note = F.concat(F.lit(' a "b",\n'), F.sha2(F.col("id").cast("string"), 256))
        part = F.when(F.col("id") % 2 == 0, "one two")
        return spark.range(start, end, numPartitions=1).withColumns(
            {"note": note, "part": part}
        )

    return make_rows


def get_file_sizes(warehouse, table) -> dict[tuple, int]:
    return {
        (file.path, file.modified_at): file.n_bytes
        for file in list_table_files(warehouse, table).collect()
    }


def append_batches(warehouse, table, make_rows, boundaries):
    for start, end in zip(boundaries, boundaries[1:]):
        warehouse.append(table, make_rows(start, end), f"from-{start}")


@pytest.mark.parametrize(
    "table",
    [UNPARTITIONED_TABLE, PARTITIONED_TABLE, CSV_TABLE],
    ids=lambda table: table.name,
)
def test_compaction_skips_large_files_and_keeps_appends_idempotent(
    warehouse, rows, table
):
    append_batches(warehouse, table, rows, [0, 2000, 2010, 2020, 2030])
    sizes_before = get_file_sizes(warehouse, table)
    large_files = {
        file for file, size in sizes_before.items() if size >= TARGET_FILE_BYTES // 2
    }

    compact_small_files(warehouse, table, TARGET_FILE_BYTES)
    sizes_after = get_file_sizes(warehouse, table)
    assert (
        large_files == sizes_before.keys() & sizes_after.keys()
        and len(sizes_after) == 2 * len(large_files) > 0
    )
    assert len(warehouse.superseded(table)) == len(sizes_before) - len(large_files)
    compact_small_files(warehouse, table, TARGET_FILE_BYTES)
    assert get_file_sizes(warehouse, table) == sizes_after

    reopened = reopen_warehouse(warehouse)
    append_batches(reopened, table, rows, [2020, 2030, 2040])
    assert_same_rows(reopened.read(table), rows(0, 2040).toArrow())
    compact_small_files(reopened, table, TARGET_FILE_BYTES)
    assert_same_rows(warehouse.read(table), rows(0, 2040).toArrow())


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_compaction_write_stage_has_no_sort(spark, warehouse, rows, monkeypatch, table):
    append_batches(warehouse, table, rows, [0, 10, 20])
    scratch_table = warehouse.qualified("twin")
    original_write = warehouse.continue_with
    plans = []
    rows(0, 0).write.saveAsTable(
        scratch_table, partitionBy=list(table.partition_by) or None
    )

    def explain_and_write(table, merged, kept):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {scratch_table} SELECT * FROM {{merged}}",
                merged=merged,
            ).first()[0]
        )
        original_write(table, merged, kept)

    monkeypatch.setattr(warehouse, "continue_with", explain_and_write)
    settings_before = spark.conf.getAll
    compact_small_files(warehouse, table, TARGET_FILE_BYTES)
    (write_stage,) = [plan.partition("Exchange")[0] for plan in plans]
    assert "WriteFiles" in write_stage and "Sort" not in write_stage
    assert spark.conf.getAll == settings_before
    assert_same_rows(warehouse.read(table), rows(0, 20).toArrow())


def test_changing_target_size_does_not_lose_or_duplicate_rows(warehouse, rows):
    warehouse.append(UNPARTITIONED_TABLE, rows(0, 3000).repartition(15), "first")
    append_batches(warehouse, UNPARTITIONED_TABLE, rows, [3000, 4000])
    compact_small_files(warehouse, UNPARTITIONED_TABLE, TARGET_FILE_BYTES)
    compacted_sizes = get_file_sizes(warehouse, UNPARTITIONED_TABLE)
    assert (
        2 < len(compacted_sizes) < 10
        and max(compacted_sizes.values()) <= 2 * TARGET_FILE_BYTES
    )

    append_batches(warehouse, UNPARTITIONED_TABLE, rows, [4000, 4001, 4002])
    for target_bytes in (TARGET_FILE_BYTES // 4, 100 * TARGET_FILE_BYTES):
        compact_small_files(warehouse, UNPARTITIONED_TABLE, target_bytes)
        assert_same_rows(
            reopen_warehouse(warehouse).read(UNPARTITIONED_TABLE),
            rows(0, 4002).toArrow(),
        )
    assert len(get_file_sizes(warehouse, UNPARTITIONED_TABLE)) == 1


@pytest.mark.parametrize(
    "step",
    [(HadoopFileSystem, "create_text"), (Catalog, "publish_view")],
    ids=lambda step: step[1],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, warehouse, rows, monkeypatch, step
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    append_batches(warehouse, UNPARTITIONED_TABLE, rows, [0, 2000, 2010, 2020])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, raise_interrupt)
        compact_small_files(warehouse, UNPARTITIONED_TABLE, TARGET_FILE_BYTES)
    assert_same_rows(
        spark.table(warehouse.qualified(UNPARTITIONED_TABLE.name)),
        rows(0, 2020).toArrow(),
    )

    reopened = reopen_warehouse(warehouse)
    append_batches(reopened, UNPARTITIONED_TABLE, rows, [2020, 2030])
    compact_small_files(reopened, UNPARTITIONED_TABLE, TARGET_FILE_BYTES)
    assert_same_rows(reopened.read(UNPARTITIONED_TABLE), rows(0, 2030).toArrow())
    assert len(get_file_sizes(reopened, UNPARTITIONED_TABLE)) == 2


def test_deleting_superseded_files_preserves_rows(warehouse, rows):
    append_batches(warehouse, PARTITIONED_TABLE, rows, [0, 2000, 2010, 2020])
    compact_small_files(warehouse, PARTITIONED_TABLE, TARGET_FILE_BYTES)
    for path in warehouse.superseded(PARTITIONED_TABLE):
        to_local_path(path).unlink()
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), rows(0, 2020).toArrow())


def test_compaction_rejects_full_refresh_table(warehouse, rows):
    warehouse.replace(UNPARTITIONED_TABLE, rows(0, 2))
    with pytest.raises(ValueError, match="not appended to"):
        compact_small_files(warehouse, UNPARTITIONED_TABLE)


def test_archive_preserves_messages_after_compaction_and_replay(
    spark, warehouse, awkward_dir
):
    def archive_messages():
        run_streams(
            archive.build_archive_job(
                warehouse,
                inputs.MESSAGES.stream(spark, awkward_dir, ONE_FILE_PER_BATCH),
            )
        )

    archive_messages()
    compact_small_files(warehouse, archive.MESSAGE_ARCHIVE)
    delete_last_commits(warehouse)
    archive_messages()
    assert len(get_file_sizes(warehouse, archive.MESSAGE_ARCHIVE)) == 1
    assert_same_rows(
        warehouse.read(archive.MESSAGE_ARCHIVE),
        pq.read_table(inputs.MESSAGES.path(awkward_dir)),
    )


def test_hourly_partitioning_separates_hours_and_splits_skewed_hour(
    spark, as_on_a_cluster
):
    epoch_seconds = F.when(F.col("id") < 600, 3599).when(
        F.col("id") > 600, (F.col("id") - 700) * 60
    )
    messages = (
        spark.range(800)
        .select("id", F.timestamp_seconds(epoch_seconds))
        .toDF("message_id", "received_at")
    )
    hour_count = F.count_distinct(F.floor(F.unix_seconds("received_at") / 3600))
    partition_stats = (
        archive.in_hourly_files(messages, 100)
        .groupBy(F.spark_partition_id())
        .agg(hour_count, F.count("*"))
        .collect()
    )
    assert all(
        n_hours <= 1 and n_messages < 150 for _, n_hours, n_messages in partition_stats
    )
    assert sum(n_messages for *_, n_messages in partition_stats) == 800


def test_compaction_query_returns_messages_and_file_counts(spark, small_dir):
    messages = pq.read_table(inputs.MESSAGES.path(small_dir))
    n_hours = len({(ts.date(), ts.hour) for ts in messages["received_at"].to_pylist()})
    result = archive.compact_appended_tables(spark, small_dir)
    assert_same_rows(result.drop("files_before", "files_after"), messages)
    assert_same_rows(
        result.select("files_before", "files_after").distinct(), [(n_hours, 1)]
    )
