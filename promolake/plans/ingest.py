"""Weekly ingestion of delivered CSV lines into typed Parquet in the raw zone.

Each line has exactly one outcome: skipped (headers, empty lines, non-CSV files), accepted, or
rejected with a reason. A malformed line never affects other lines. Lines are validated once and stored
in one table partitioned by outcome, so landed records and quarantined lines are committed atomically.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions import csv_line
from promolake.functions.rows import evaluate_once
from promolake.operators.joins import lookup_join
from promolake.operators.partitions import get_partition_values
from promolake.schema import RECORD_SCHEMA
from promolake.session import checkpoint_reliably
from promolake.sources import inputs
from promolake.sources.csv_files import CSV_SUFFIX
from promolake.sources.warehouse import Table, View, Warehouse

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
REJECTION_COLUMNS = ("file_name", "line_no", "reason", "bad_column", "line_text")

_LINE_POSITION_COLUMNS = ("file_name", "delivered_on", "line_no")
_FILE_KEYS = ["delivered_on", "file_name"]
_HEADER_PATTERN = (
    r"(?i)\A\uFEFF?" + ",".join(f'"?{name}"?' for name in RECORD_SCHEMA) + r"\z"
)
_SKIPPED_FILES_SQL = (
    f"SELECT DISTINCT delivered_on, file_name FROM {{0}} WHERE outcome = '{SKIPPED}'"
    f" AND NOT endswith(file_name, '{CSV_SUFFIX}')"
)


def build_outcome_query(outcome: str, *columns: str) -> str:
    """Build the SQL template for a view of the stored lines with the given outcome."""
    return f"SELECT {', '.join(columns)} FROM {{0}} WHERE outcome = '{outcome}'"


# Full-refresh outputs, holding only the latest ingest.
INGESTED_LINES = Table("ingested_lines", "raw", ("outcome",), lanes=None)
LANDED_CAMPAIGNS = View(
    "landed_campaigns",
    (INGESTED_LINES,),
    build_outcome_query(ACCEPTED, "file_name", *RECORD_SCHEMA),
)
REJECTED_LINES = View(
    "rejected_lines",
    (INGESTED_LINES,),
    build_outcome_query(REJECTED, *REJECTION_COLUMNS),
)
SKIPPED_FILES = View("skipped_files", (INGESTED_LINES,), _SKIPPED_FILES_SQL)

# Incremental outputs, accumulated across all delivery loads.
DELIVERED_LINES = Table(
    "delivered_lines", "raw", ("delivered_on", "load_no", "outcome"), lanes=None
)
LANDED_DELIVERIES = View(
    "landed_deliveries",
    (DELIVERED_LINES,),
    build_outcome_query(ACCEPTED, *_LINE_POSITION_COLUMNS, *RECORD_SCHEMA),
)
REJECTED_DELIVERY_LINES = View(
    "rejected_delivery_lines",
    (DELIVERED_LINES,),
    build_outcome_query(REJECTED, "delivered_on", *REJECTION_COLUMNS),
)
SKIPPED_DELIVERY_FILES = View(
    "skipped_delivery_files", (DELIVERED_LINES,), _SKIPPED_FILES_SQL
)
DELIVERY_RECEIPTS = Table("delivery_receipts", "quality")


def is_csv_file() -> Column:
    return F.col("file_name").endswith(CSV_SUFFIX)


def is_record_line() -> Column:
    """Return a predicate matching the non-empty, non-header lines of CSV files."""
    return is_csv_file() & ~F.col("line_no").eqNullSafe(1) & (F.col("line_text") != "")


def validate_lines(lines: DataFrame, numbers_required: bool = False) -> DataFrame:
    """Return each line's position and `outcome`, with the typed record if accepted, or reason and raw text if rejected.

    On a CSV file's first line, `header_differs` flags a mismatch with the schema's column names or order.
    """
    text, record = F.col("line_text"), F.col("record")
    is_accepted = record.isNotNull()
    is_rejected = is_record_line() & record.isNull()
    fields = {name: record[name] for name in RECORD_SCHEMA}
    string_default = F.when(is_accepted, "")
    fields |= {
        name: F.coalesce(record[name], string_default)
        for name, dtype in RECORD_SCHEMA.items()
        if dtype == "string"
    }
    error_fields = zip(
        REJECTION_COLUMNS[2:], [*csv_line.get_parse_error(text, numbers_required), text]
    )
    parsed_record = F.when(
        is_record_line(), csv_line.typed_record(text, numbers_required)
    )
    return lines.select(
        *_LINE_POSITION_COLUMNS, text, evaluate_once(parsed_record).alias("record")
    ).select(
        *_LINE_POSITION_COLUMNS,
        F.when(is_accepted, ACCEPTED)
        .when(is_rejected, REJECTED)
        .otherwise(SKIPPED)
        .alias("outcome"),
        *[value.alias(name) for name, value in fields.items()],
        *[F.when(is_rejected, value).alias(name) for name, value in error_fields],
        F.when(
            (F.col("line_no") == 1) & is_csv_file(), ~text.rlike(_HEADER_PATTERN)
        ).alias("header_differs"),
    )


def parse_accepted_records(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed records, preceded by file_name, delivered_on and line_no. Empty strings stay ''."""
    return (
        validate_lines(lines.filter(is_record_line()))
        .filter(F.col("outcome") == ACCEPTED)
        .select(*_LINE_POSITION_COLUMNS, *RECORD_SCHEMA)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_accepted_records` rejects, with the first applicable reason."""
    reason, bad_column = csv_line.get_parse_error(F.col("line_text"))
    return lines.filter(is_record_line() & reason.isNotNull()).select(
        "file_name",
        "line_no",
        reason.alias("reason"),
        bad_column.alias("bad_column"),
        "line_text",
    )


def build_file_receipts(validated_lines: DataFrame) -> DataFrame:
    """Build an audit record per file: line counts by outcome, first rejected line and header mismatch flag."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (ACCEPTED, REJECTED)
    ]
    return validated_lines.groupBy(*_FILE_KEYS).agg(
        F.count("line_no").alias("n_lines"),
        F.count(F.when(F.col("outcome") == SKIPPED, F.col("line_no"))).alias(
            "n_skipped"
        ),
        *counts,
        F.min(F.when(F.col("outcome") == REJECTED, F.col("line_no"))).alias(
            "first_rejected_line"
        ),
        F.bool_or("header_differs").alias("header_differs"),
    )


def run_ingest(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Atomically overwrite the landed records and quarantined lines, and return the landed records."""
    warehouse.replace(INGESTED_LINES, validate_lines(lines))
    warehouse.refresh(REJECTED_LINES)
    _log_skipped_files(warehouse, SKIPPED_FILES)
    return warehouse.read(LANDED_CAMPAIGNS)


def ingest_new_deliveries(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Ingest the files that have no receipt yet, and return the records of all deliveries.

    Files are keyed by name and delivery date. Each load writes new partitions under its delivery dates,
    so existing records, rejected lines and receipts are unchanged, and reruns are idempotent.
    """
    load_no = 1
    if warehouse.exists(DELIVERED_LINES):
        # The previous load may have failed before writing its receipts.
        load_no += _write_receipts(warehouse)
        lines = lookup_join(
            lines,
            warehouse.read(DELIVERY_RECEIPTS).select(*_FILE_KEYS),
            _FILE_KEYS,
            "left_anti",
        )
    _land_deliveries(warehouse, lines, load_no)
    _write_receipts(warehouse)
    warehouse.refresh(REJECTED_DELIVERY_LINES)
    _log_skipped_files(warehouse, SKIPPED_DELIVERY_FILES)
    return warehouse.read(LANDED_DELIVERIES)


def compute_delivery_totals(landed_records: DataFrame) -> DataFrame:
    return landed_records.groupBy("delivered_on").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.sum("clicks").alias("total_clicks"),
    )


def weekly_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files and return the landed table: one row per accepted line."""
    return run_ingest(
        Warehouse.temporary(spark), inputs.DELIVERY_LINES.read(spark, data_dir)
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines that fail validation, so that the sender can correct them."""
    return rejected_lines(inputs.DELIVERY_LINES.read(spark, data_dir))


def delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each delivered file, reconciling its line count by outcome."""
    return build_file_receipts(
        validate_lines(inputs.DELIVERY_LINES.read(spark, data_dir))
    )


def refresh_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery last, and return the external table's totals 'before' and 'after' that load."""
    warehouse = Warehouse.temporary(spark)
    lines = inputs.DELIVERY_LINES.read(spark, data_dir)
    delivered_on = F.col("delivered_on")
    delivery_dates = sorted(
        filter(None, get_partition_values(lines, "delivered_on")), reverse=True
    )
    latest_date = next(
        (
            day
            for day in delivery_dates
            if not parse_accepted_records(lines.filter(delivered_on == day)).isEmpty()
        ),
        None,
    )
    totals_before = checkpoint_reliably(
        compute_delivery_totals(
            _land_deliveries(
                warehouse,
                lines.filter(~delivered_on.eqNullSafe(latest_date)),
                load_no=1,
            )
        )
    )
    totals_after = compute_delivery_totals(
        _land_deliveries(
            warehouse, lines.filter(delivered_on.eqNullSafe(latest_date)), load_no=2
        )
    )
    return totals_before.select(F.lit("before").alias("stage"), "*").union(
        totals_after.select(F.lit("after"), "*")
    )


def _land_deliveries(warehouse: Warehouse, lines: DataFrame, load_no: int) -> DataFrame:
    validated_lines = validate_lines(lines).withColumn("load_no", F.lit(load_no))
    warehouse.replace_partitions(DELIVERED_LINES, validated_lines, label=str(load_no))
    return warehouse.read(LANDED_DELIVERIES)


def _write_receipts(warehouse: Warehouse) -> int:
    """Write the latest load's receipts if they are missing, and return its load number."""
    load_no = int(warehouse.version(DELIVERED_LINES).label)
    loaded_lines = warehouse.read(DELIVERED_LINES).filter(F.col("load_no") == load_no)
    warehouse.append(
        DELIVERY_RECEIPTS, build_file_receipts(loaded_lines), f"load-{load_no}"
    )
    return load_no


def _log_skipped_files(warehouse: Warehouse, skipped_view: View) -> None:
    if n_files := warehouse.read(skipped_view).count():
        log.warning(
            "Skipped %d files that aren't CSV; %s names them",
            n_files,
            warehouse.qualified(skipped_view.name),
        )
