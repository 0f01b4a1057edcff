"""Raw archive of all campaign messages, from which any live table can be rebuilt."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.operators.joins import lookup_join
from promolake.session import checkpoint_reliably
from promolake.sources import inputs
from promolake.sources.small_files import (
    TARGET_FILE_BYTES,
    list_table_files,
    compact_small_files,
)
from promolake.sources.warehouse import Table, Warehouse
from promolake.streaming.sinks import build_append_sink, run_streams

MESSAGE_ARCHIVE = Table("message_archive", "raw")

_MESSAGES_PER_FILE = 1_000_000


def build_archive_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Build a stream that appends every message unchanged, including retries. Backlogs are split into hourly files."""
    return build_append_sink(warehouse, MESSAGE_ARCHIVE, messages, in_hourly_files)


def in_hourly_files(
    messages: DataFrame, messages_per_file: int = _MESSAGES_PER_FILE
) -> DataFrame:
    """Repartition messages by UTC arrival hour, splitting high-volume hours across several partitions."""
    messages_with_hour = messages.withColumn(
        "hour", F.floor(F.unix_seconds("received_at") / 3600)
    )
    files_per_hour = messages_with_hour.groupBy("hour").agg(
        F.ceil(F.count("*") / messages_per_file).alias("n_files")
    )
    files_per_hour = checkpoint_reliably(
        files_per_hour.withColumn(
            "files_so_far", F.sum("n_files").over(Window.orderBy("hour"))
        )
    )
    n_files = files_per_hour.agg(F.sum("n_files")).first()[0] or 1
    partition_id = (
        F.col("files_so_far") - 1 - F.pmod(F.xxhash64("message_id"), F.col("n_files"))
    )
    return (
        lookup_join(messages_with_hour, files_per_hour, ["hour"])
        .repartitionById(n_files, partition_id.cast("int"))
        .select(*messages.columns)
    )


def compact_appended_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Archive messages in hourly files, compact them, and return the archive with before and after file counts."""
    warehouse = Warehouse.temporary(spark)
    run_streams(build_archive_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    file_counts = {"files_before": list_table_files(warehouse, MESSAGE_ARCHIVE).count()}
    compact_small_files(warehouse, MESSAGE_ARCHIVE, target_bytes)
    file_counts["files_after"] = list_table_files(warehouse, MESSAGE_ARCHIVE).count()
    return warehouse.read(MESSAGE_ARCHIVE).withColumns(
        {name: F.lit(n).cast("bigint") for name, n in file_counts.items()}
    )
