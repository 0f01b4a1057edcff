"""Read CSV deliveries as numbered lines and write CSV exports in a common dialect."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.functions.periods import utc_day
from promolake.functions.text import parse_date
from promolake.operators.joins import broadcast_if_small
from promolake.session import checkpoint_reliably
from promolake.sources.inputs import BATCH_SIZE_OPTIONS
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_KEYS = ["file_name", "split_start", "split_length", "task_no"]

# RFC 4180 quoting with a header. By default Spark would escape quotes with a backslash, trim whitespace,
# and treat a NUL character near a quote as an escape character.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "lineSep": "\n",
    # Fields may contain line breaks, which makes files unsplittable, so keep each file small.
    "multiLine": "true",
    "maxRecordsPerFile": "1000000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def csv_table(name: str, zone: str) -> Table:
    """Define a CSV table with a header in each file. Null and '' are both written as an empty field."""
    return Table(name, zone, file_format="csv", options=_CSV_OPTIONS)


def partition_for_export(df: DataFrame, single_file: bool) -> DataFrame:
    """Repartition to one partition if `single_file` is set. Use it only for small exports: one task writes all rows."""
    return df.repartition(1) if single_file else df


def export_csv(
    warehouse: Warehouse, table: Table, df: DataFrame, single_file: bool = False
) -> str | None:
    """Overwrite a CSV export and return its directory. If `df` is empty, write nothing and return None."""
    if df.isEmpty():
        log.info("No rows for %s; nothing was written", table.name)
        return None
    warehouse.replace(table, partition_for_export(df, single_file))
    output_dir = warehouse.location(table)
    log.info("Exported %s to %s", table.name, output_dir)
    return output_dir


def read_delivery_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files as numbered lines. Other files aren't read; each yields one row with a null line."""
    # Pin the partition count: by default, splits depend on the executor count, which may change between the two passes.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    lines = with_line_numbers(
        _with_split_metadata(
            spark.read.text(input_dir, pathGlobFilter=f"*{CSV_SUFFIX}")
        )
    )
    files = spark.read.format("binaryFile").load(input_dir).select(*_file_columns())
    return lines.unionByName(
        files.filter(~F.col("file_name").endswith(CSV_SUFFIX)), allowMissingColumns=True
    )


def stream_delivery_lines(
    spark: SparkSession,
    input_dir: str,
    batch_size: Mapping[str, str] = BATCH_SIZE_OPTIONS,
) -> DataFrame:
    """Stream the lines of CSV files arriving in a directory. Call `with_line_numbers` on each micro-batch."""
    return _with_split_metadata(
        spark.readStream.options(**batch_size).text(
            input_dir, pathGlobFilter=f"*{CSV_SUFFIX}"
        )
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Return file_name, delivered_on, line_no and line_text for each line. No-op if `line_no` already exists.

    Large files are read in splits. A first pass keeps only the line count of each split. A line's number is
    then its position in its split plus the line count of the preceding splits, which avoids sorting the file.
    """
    if "line_no" in lines.columns:
        return lines
    lines = lines.withColumns(
        {"task_no": F.spark_partition_id(), "read_no": F.monotonically_increasing_id()}
    )
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_line_no = F.zeroifnull(F.sum("n_lines").over(preceding_splits)) + 1
    split_offsets = checkpoint_reliably(
        lines.groupBy(*_SPLIT_KEYS)
        .agg(F.count("*").alias("n_lines"), F.min("read_no").alias("first_read_no"))
        .select(*_SPLIT_KEYS, (first_line_no - F.col("first_read_no")).alias("shift"))
    )
    offset = F.coalesce(
        "shift",
        F.raise_error("The files were split differently when their lines were counted"),
    )
    return lines.join(broadcast_if_small(split_offsets), _SPLIT_KEYS, "left").select(
        "file_name",
        "delivered_on",
        (F.col("read_no") + offset).alias("line_no"),
        "line_text",
    )


def _with_split_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        *_file_columns(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_length"),
        F.col("value").alias("line_text"),
    )


def _file_columns() -> list[Column]:
    """Return the file name and delivery date, parsed from the name with the modification date as a fallback."""
    file_name = F.col("_metadata.file_name")
    date_from_name = parse_date(
        F.regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    )
    delivered_on = F.coalesce(
        date_from_name, utc_day("_metadata.file_modification_time")
    )
    return [file_name.alias("file_name"), delivered_on.alias("delivered_on")]
