"""Schema inference for delivered files and change detection between weekly deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.functions import csv_line
from promolake.functions.rows import evaluate_once, concat_matching_names
from promolake.functions.text import FLOAT_PATTERN, parse_date, parse_integer
from promolake.operators.partitions import get_partition_values
from promolake.plans.ingest import parse_accepted_records, is_record_line
from promolake.schema import RECORD_SCHEMA
from promolake.session import checkpoint_reliably, create_local_dataframe
from promolake.sources import inputs


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (null, bigint, double, date or string) that fits all values, per file and column.

    Malformed lines and repeated headers are excluded because they carry no type information.
    """
    line_text = F.col("line_text")
    cell = F.col("cell")
    cell_type = (
        F.when(cell.isNull(), "null")
        .when(
            cell.rlike(FLOAT_PATTERN),
            F.when(parse_integer(cell, "bigint").isNull(), "double").otherwise(
                "bigint"
            ),
        )
        .when(parse_date(cell).isNotNull(), "date")
        .otherwise("string")
    )
    type_counts = (
        lines.filter(is_record_line() & csv_line.has_record_shape(line_text))
        .select(
            "file_name", evaluate_once(csv_line.split_cells(line_text)).alias("cells")
        )
        .filter(~F.col("cells.campaign_id").endswith("Campaign_ID").eqNullSafe(True))
        .select("file_name", F.posexplode(F.array("cells.*")).alias("place", "cell"))
        .groupBy(
            "file_name",
            (F.col("place") + 1).alias("column_no"),
            cell_type.alias("kind"),
        )
        .count()
    )

    def count_cells(*dtypes: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*dtypes), F.col("count")).otherwise(0))

    def all_cells_match(*dtypes: str) -> Column:
        return F.bool_and(F.col("kind").isin("null", *dtypes))

    return type_counts.groupBy("file_name", "column_no").agg(
        F.when(all_cells_match(), "null")
        .when(all_cells_match("bigint"), "bigint")
        .when(all_cells_match("bigint", "double"), "double")
        .when(all_cells_match("date"), "date")
        .otherwise("string")
        .alias("inferred_type"),
        F.sum("count").alias("n_cells"),
        count_cells("null").alias("n_empty"),
        count_cells("bigint", "double").alias("n_numbers"),
        count_cells("date").alias("n_dates"),
    )


def diff_deliveries(records: DataFrame) -> DataFrame:
    """Return the campaigns added, removed or changed in each delivery relative to the previous one.

    Each delivery is deduplicated to the last line per campaign. This leaves one row per campaign
    and delivery, so window partitions stay small regardless of the number of duplicates.
    """
    fields = [name for name in RECORD_SCHEMA if name != "campaign_id"]
    latest_records = checkpoint_reliably(
        records.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "delivered_on")
        .agg(F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("now"))
    )
    # Small enough to broadcast: one row per delivery date.
    delivery_dates = sorted(get_partition_values(latest_records, "delivered_on"))
    calendar = create_local_dataframe(
        records.sparkSession,
        list(zip(delivery_dates, [None, *delivery_dates], [*delivery_dates[1:], None])),
        "delivered_on date, previous_delivery date, next_delivery date",
    )

    campaign_window = Window.partitionBy("campaign_id").orderBy("delivered_on")
    campaign_history = (
        latest_records.join(F.broadcast(calendar), "delivered_on")
        .withColumns(
            {
                "before": F.lag("now").over(campaign_window),
                "was_listed": F.lag("delivered_on").over(campaign_window)
                == F.col("previous_delivery"),
                "is_dropped": ~F.lead("delivered_on")
                .over(campaign_window)
                .eqNullSafe(F.col("next_delivery")),
            }
        )
        .withColumn(
            "differing",
            concat_matching_names(
                {
                    name: ~F.col("now")[name].eqNullSafe(F.col("before")[name])
                    for name in fields
                }
            ),
        )
    )

    upsert_event = (
        F.col("delivered_on"),
        F.when(
            F.col("was_listed"), F.when(F.col("differing") != "", "changed")
        ).otherwise("added"),
        F.when(F.col("was_listed"), F.col("differing")),
    )
    delete_event = (
        F.col("next_delivery"),
        F.when(F.col("is_dropped"), "removed"),
        F.lit(None),
    )
    changes = F.stack(F.lit(2), *upsert_event, *delete_event).alias(
        "delivered_on", "change_type", "changed_columns"
    )
    return (
        campaign_history.select("campaign_id", changes)
        .filter(F.col("change_type").isNotNull())
        .select("delivered_on", "campaign_id", "change_type", "changed_columns")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect drift from the declared schema."""
    return infer_column_types(inputs.DELIVERY_LINES.read(spark, data_dir))


def weekly_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns added, removed or changed in each weekly delivery."""
    return diff_deliveries(
        parse_accepted_records(inputs.DELIVERY_LINES.read(spark, data_dir))
    )
