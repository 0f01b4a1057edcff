"""Cast, filter, normalise and deduplicate raw records.

The batch and streaming pipelines share these functions.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from promolake.dimensions import AUDIENCE, DIMENSIONS
from promolake.functions import text
from promolake.functions.measures import as_ratio, has_valid_measures
from promolake.schema import MEASURES, RECORD_SCHEMA
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

CLEANED_CAMPAIGNS = Table("cleaned_campaigns", "clean")

NAME_COLUMNS = (
    "company",
    "campaign_type",
    "target_audience",
    "channel_used",
    "location",
    "language",
    "customer_segment",
)


def cast_record_types(records: DataFrame) -> DataFrame:
    """Parse cost, duration and date, and widen the stream's 32-bit rates to double. No rows are dropped."""
    return records.withColumns(
        {
            "acquisition_cost": text.parse_cost("acquisition_cost"),
            "duration": text.parse_duration("duration"),
            "date": text.parse_date(F.col("date")),
            "conversion_rate": F.col("conversion_rate").cast("double"),
            "roi": F.col("roi").cast("double"),
        }
    )


def filter_and_normalise(records: DataFrame) -> DataFrame:
    """Filter to records with valid measures, normalise the name columns and express the conversion rate as a ratio."""
    normalised_names = {name: text.normalise(name) for name in NAME_COLUMNS}
    rate = as_ratio(F.col("conversion_rate"))
    return records.filter(has_valid_measures()).withColumns(
        {**normalised_names, "conversion_rate": rate}
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Remove duplicate records.

    Predefined category names are encoded as ids for the shuffle. Gender and age group are derived afterwards.
    """
    # Category columns compress best when adjacent. `distinct` would reorder them, so it is only used for streams.
    category_columns = [dim.record_column for dim in DIMENSIONS]
    encoded = _swap_names_and_ids(
        records.select(
            *category_columns,
            *[name for name in RECORD_SCHEMA if name not in category_columns],
        )
    )
    deduplicated = (
        encoded.distinct()
        if encoded.isStreaming
        else encoded.groupBy(*encoded.columns).agg({})
    )

    audience = F.col("target_audience")
    derived_columns = {
        "gender": AUDIENCE.derive(text.gender, audience),
        "age_group": AUDIENCE.derive(text.age_group, audience),
    }
    return (
        _swap_names_and_ids(deduplicated)
        .select(*RECORD_SCHEMA)
        .withColumns(derived_columns)
    )


def clean_without_dedup(records: DataFrame) -> DataFrame:
    """Apply every cleaning rule except deduplication, avoiding a shuffle. Extra columns pass through."""
    return filter_and_normalise(cast_record_types(records))


def clean(records: DataFrame) -> DataFrame:
    return deduplicate_records(clean_without_dedup(records))


def null_count_columns() -> list[Column]:
    return [F.count_if(F.col(name).isNull()).alias(name) for name in RECORD_SCHEMA]


def audit_records(records: DataFrame) -> DataFrame:
    """Count raw rows by company and outcome: 'kept', 'duplicate', or the first failed measure check."""
    rejection_reasons = [
        F.when(F.col(name).isNull(), f"{name}_null").when(
            F.col(name) < 0, f"{name}_negative"
        )
        for name in MEASURES
    ]
    rejected_counts = (
        records.select(
            text.normalise("company").alias("company"),
            F.coalesce(*rejection_reasons).alias("outcome"),
        )
        .filter(F.col("outcome").isNotNull())
        .groupBy("company", "outcome")
        .agg(F.count("*").alias("n_rows"))
    )
    valid_counts = (
        clean_without_dedup(records)
        .groupBy(*RECORD_SCHEMA)
        .count()
        .groupBy("company")
        .agg(F.count("*").alias("kept"), F.sum(F.col("count") - 1).alias("duplicate"))
        .unpivot("company", ["kept", "duplicate"], "outcome", "n_rows")
        .filter(F.col("n_rows") > 0)
    )
    return valid_counts.unionByName(rejected_counts)


def run_cleaning(warehouse: Warehouse, raw_records: DataFrame) -> DataFrame:
    """Overwrite and return the cleaned table, logging null counts collected during the same scan."""
    records = cast_record_types(raw_records)
    observation = Observation()
    cleaned = warehouse.replace(
        CLEANED_CAMPAIGNS,
        deduplicate_records(
            filter_and_normalise(records.observe(observation, *null_count_columns()))
        ),
    )
    # If every row is filtered out, Spark removes both the scan and the observation from the final plan.
    null_counts = (
        records.agg(*null_count_columns()).first().asDict()
        if cleaned.isEmpty()
        else observation.get
    )
    log.info("Nulls after typing and before filtering: %s", null_counts)
    log.info("Cleaned schema:\n%s", cleaned.schema.treeString())
    return cleaned


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records and return the stored table, with one row per distinct cleaned record."""
    return run_cleaning(
        Warehouse.temporary(spark), inputs.RAW_CAMPAIGNS.read(spark, data_dir)
    )


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the null count of each raw column, after type casting and before filtering."""
    return cast_record_types(inputs.RAW_CAMPAIGNS.read(spark, data_dir)).agg(
        *null_count_columns()
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning keeps or drops, by company and reason."""
    return audit_records(inputs.RAW_CAMPAIGNS.read(spark, data_dir))


def _swap_names_and_ids(records: DataFrame) -> DataFrame:
    """Replace predefined category names with their id strings and vice versa. Applying it twice restores any input."""
    for dim in DIMENSIONS:
        id_to_name = {
            str(member_id): name.lower()
            for member_id, name in enumerate(dim.listed, start=1)
        }
        name_to_id = {name: member_id for member_id, name in id_to_name.items()}
        # `replace` would generate a branch per name, and the JVM does not JIT-compile very long methods.
        swap_map = F.create_map(
            *[
                F.lit(item)
                for pair in (name_to_id | id_to_name).items()
                for item in pair
            ]
        )
        value = F.col(dim.record_column)
        records = records.withColumn(
            dim.record_column, F.coalesce(F.try_element_at(swap_map, value), value)
        )
    return records
