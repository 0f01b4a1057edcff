"""Compact the small files left by appends, without reading or moving large files.

A file is small if it is under half the target size. Small files are ordered by modification time and
packed into groups of the target size. Each group is written as one file in the table's next version
directory. The table's view is then switched atomically to that version plus the large files of earlier ones.

Rows are written directly from the shuffle, in no guaranteed order. Sorting would buffer the whole
group uncompressed in one task, at ten times the file size or more.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.operators.joins import lookup_join
from promolake.session import ConfigurationError, checkpoint_reliably
from promolake.sources.files import list_data_files
from promolake.sources.warehouse import Table, Warehouse

TARGET_FILE_BYTES = 128 << 20

_MAX_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def list_table_files(warehouse: Warehouse, table: Table) -> DataFrame:
    """List the `path`, `n_bytes`, `modified_at` and version `folder` of each active file in an append-only table."""
    listings = [
        list_data_files(warehouse.spark, f"{warehouse.root(table)}/{version_dir}")
        .filter(F.col("n_bytes") >= min_bytes)
        .withColumn("folder", F.lit(version_dir))
        for version_dir, min_bytes in warehouse.appended_folders(table).items()
    ]
    return reduce(DataFrame.union, listings)


def compact_small_files(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact an append-only table's small files. No-op if the file count cannot be reduced.

    The input to each compacted file is under 1.5 times `target_bytes`. This must be the table's only
    active writer. Concurrent readers see every row exactly once, even if compaction is interrupted.
    """
    if target_bytes < 1:
        raise ConfigurationError("The target file size must be positive")
    threshold_bytes = target_bytes // 2
    files = checkpoint_reliably(list_table_files(warehouse, table))
    small_files = _assign_compaction_groups(
        files.filter(F.col("n_bytes") < threshold_bytes),
        len(table.partition_by),
        target_bytes,
    )
    n_small_files, n_groups = small_files.agg(
        F.count("*"), F.count_distinct("run")
    ).first()
    if n_groups == n_small_files:
        return

    file_groups = small_files.select(
        F.col("path").alias("_path"), F.col("run").alias("_run")
    )
    compacted = (
        lookup_join(
            _read_small_files(warehouse, table, threshold_bytes), file_groups, ["_path"]
        )
        .repartitionById(n_groups, "_run")
        .drop(*file_groups.columns)
    )
    min_bytes_by_dir = warehouse.appended_folders(table)
    large_file_dirs = (
        files.filter(F.col("n_bytes") >= threshold_bytes)
        .select("folder")
        .distinct()
        .collect()
    )
    retained_dirs = {
        name: max(min_bytes_by_dir[name], threshold_bytes)
        for (name,) in sorted(large_file_dirs)
    }
    with _skip_partition_sort(warehouse.spark):
        warehouse.continue_with(table, compacted, retained_dirs)


@contextmanager
def _skip_partition_sort(spark: SparkSession) -> Iterator[None]:
    """Skip Spark's implicit sort by partition columns on write; each compaction group is within one partition."""
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS_SETTING, None)
    # Spark falls back to sorting as soon as a task has this many files open.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, "2")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_MAX_CONCURRENT_WRITERS_SETTING)
        else:
            spark.conf.set(_MAX_CONCURRENT_WRITERS_SETTING, previous_value)


def _assign_compaction_groups(
    files: DataFrame, partition_depth: int, target_bytes: int
) -> DataFrame:
    """Add each file's byte offset within its partition as `start`, and its table-wide, 0-based group id as `run`.

    The windows process only one row per file, a listing the driver already holds to plan any scan of the table.
    """
    partition_path = F.regexp_extract(
        "path", f"((?:/[^/]+){{{partition_depth}}})/[^/]+$", 1
    )
    offset_window = Window.partitionBy(partition_path).orderBy("modified_at", "path")
    files = files.withColumn(
        "start", F.sum("n_bytes").over(offset_window) - F.col("n_bytes")
    )
    group_window = Window.orderBy(
        partition_path, F.floor(F.col("start") / target_bytes)
    )
    return files.withColumn("run", F.dense_rank().over(group_window) - 1)


def _read_small_files(
    warehouse: Warehouse, table: Table, threshold_bytes: int
) -> DataFrame:
    """Read the table's files under `threshold_bytes`, adding `_path`. Spark prunes the rest without opening them."""
    schema = warehouse.read(table).schema
    scans = [
        warehouse.spark.read.load(
            f"{warehouse.root(table)}/{version_dir}",
            table.file_format,
            schema,
            **table.options,
        )
        .filter(F.col("_metadata.file_size").between(min_bytes, threshold_bytes - 1))
        .select(*schema.names, F.col("_metadata.file_path").alias("_path"))
        for version_dir, min_bytes in warehouse.appended_folders(table).items()
    ]
    return reduce(DataFrame.union, scans)
