"""Header-based CSV ingestion that tolerates schema drift: reordered, missing or extra columns.

Line skipping and type casting follow the weekly ingest. Unknown columns are ignored and missing ones are null.
A file is rejected entirely if its header is missing, malformed or lacks campaign_id.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.functions import csv_line
from promolake.functions.rows import evaluate_once
from promolake.functions.text import normalise
from promolake.operators.joins import lookup_join
from promolake.plans.ingest import (
    ACCEPTED,
    REJECTED,
    REJECTION_COLUMNS,
    is_csv_file,
    is_record_line,
    build_outcome_query,
)
from promolake.schema import RECORD_SCHEMA
from promolake.sources.warehouse import Table, View, Warehouse

log = logging.getLogger(__name__)

FILE_LAYOUTS = Table("file_layouts", "quality")
LINES_BY_HEADER = Table("lines_by_header", "raw", ("outcome",), lanes=None)
LANDED_BY_HEADER = View(
    "landed_by_header",
    (LINES_BY_HEADER,),
    build_outcome_query(
        ACCEPTED, "line_id", "file_name", "header_differs", *RECORD_SCHEMA
    ),
)
REJECTED_LINES = View(
    "rejected_by_header",
    (LINES_BY_HEADER,),
    build_outcome_query(REJECTED, *REJECTION_COLUMNS),
)


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return each CSV file's schema differences and 1-based column positions (`places`, 0 if missing)."""
    is_header = F.col("line_no") == 1
    header = F.min_by("line_text", F.when(is_header, F.col("line_id")))
    header_fields = F.when(
        csv_line.is_well_formed(header), csv_line.cell_array(header)
    ).otherwise(F.array())
    normalised_names = F.transform(
        header_fields,
        lambda field: normalise(
            F.replace(F.coalesce(field, F.lit("")), F.lit("\ufeff"))
        ),
    )
    actual_names = F.col("names")
    expected_names = F.lit(list(RECORD_SCHEMA))
    headers = (
        lines.filter(is_csv_file())
        .groupBy("file_name")
        .agg(normalised_names.alias("names"))
    )
    return headers.select(
        "file_name",
        F.size(actual_names).alias("n_fields"),
        F.transform(
            expected_names,
            lambda name: F.array_position(actual_names, name).cast("int"),
        ).alias("places"),
        (actual_names != expected_names).alias("header_differs"),
        F.array_except(expected_names, actual_names).alias("missing_columns"),
        F.array_except(actual_names, expected_names).alias("unknown_columns"),
    )


def ingest_by_header(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the file layout report, landed records and quarantined lines, and return the landed records.

    `lines` must have a `line_id`. If a file name has several first lines, the lowest `line_id` is the header.
    """
    layouts = warehouse.replace(FILE_LAYOUTS, file_layouts(lines))
    if n_files := layouts.filter("header_differs").count():
        log.warning(
            "%d files have another header; see %s",
            n_files,
            warehouse.qualified(FILE_LAYOUTS.name),
        )
    position_columns = [
        F.col("places")[index].alias(f"{name}_at")
        for index, name in enumerate(RECORD_SCHEMA)
    ]
    flat_layouts = layouts.select(
        "file_name", "n_fields", "header_differs", *position_columns
    )
    warehouse.replace(
        LINES_BY_HEADER,
        _validate_lines(
            lookup_join(lines.filter(is_record_line()), flat_layouts, ["file_name"])
        ),
    )
    warehouse.refresh(REJECTED_LINES)
    return warehouse.read(LANDED_BY_HEADER)


def _validate_lines(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    is_valid = F.isnull("reason")
    raw_fields = {
        name: F.get("cells", F.col(f"{name}_at") - 1) for name in RECORD_SCHEMA
    }
    defaults = {
        name: F.when(F.col(f"{name}_at") > 0, "" if dtype == "string" else None)
        for name, dtype in RECORD_SCHEMA.items()
    }
    reason = (
        F.when(F.col("campaign_id_at") == 0, "bad_header")
        .when(F.isnull("cells"), "bad_quoting")
        .when(F.size("cells") != F.col("n_fields"), "field_count")
        .when(F.isnotnull("bad_column"), "bad_number")
    )
    typed_fields = {
        name: F.coalesce(raw_fields[name], defaults[name]).try_cast(dtype)
        for name, dtype in RECORD_SCHEMA.items()
    }
    return (
        lines.withColumn(
            "cells",
            evaluate_once(
                F.when(csv_line.is_well_formed(text), csv_line.cell_array(text))
            ),
        )
        .withColumn("bad_column", csv_line.first_bad_number(raw_fields, required=False))
        .withColumn("reason", reason)
        .select(
            *("line_id", "file_name", "line_no", "header_differs", "reason"),
            *[
                F.when(is_valid, value).alias(name)
                for name, value in typed_fields.items()
            ],
            F.when(F.col("reason") == "bad_number", F.col("bad_column")).alias(
                "bad_column"
            ),
            F.when(~is_valid, text).alias("line_text"),
            F.when(is_valid, ACCEPTED).otherwise(REJECTED).alias("outcome"),
        )
    )
