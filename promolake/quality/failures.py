"""Queries for the rows and values that fail a data quality check. An empty result means the check passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.dimensions import DIMENSIONS
from promolake.functions.rows import concat_matching_names
from promolake.functions.text import normalise
from promolake.operators.joins import broadcast_if_small
from promolake.operators.members import (
    count_categories,
    find_unknown_categories,
    with_member_names,
)
from promolake.quality.suites import REQUIRED_FACT_COLUMNS
from promolake.sources import inputs

MAX_EDIT_DISTANCE = 2


def find_incomplete_facts(facts: DataFrame) -> DataFrame:
    """Return fact rows with nulls in required columns, along with the names of those columns."""
    null_conditions = {name: F.col(name).isNull() for name in REQUIRED_FACT_COLUMNS}
    n_missing = sum(is_missing.cast("int") for is_missing in null_conditions.values())
    return facts.filter(n_missing > 0).select(
        "campaign_id",
        "date",
        concat_matching_names(null_conditions).alias("missing_columns"),
        n_missing.alias("n_missing"),
    )


def find_duplicate_campaigns(facts: DataFrame) -> DataFrame:
    """Return duplicated campaign ids. `n_versions` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        facts.filter(F.col("campaign_id").isNotNull())
        .groupBy(*facts.columns)
        .count()
        .groupBy("campaign_id")
        .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_versions"))
        .filter(F.col("n_records") > 1)
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return key combinations that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def find_unaccepted_values(records: DataFrame) -> DataFrame:
    """Return normalised category values outside their dimension's accepted values, with record counts."""
    value = F.col("value")
    failing_column = F.coalesce(
        *[
            F.when(
                (F.col("dimension") == dimension.name)
                & dimension.listed_id(value).isNull(),
                dimension.record_column,
            )
            for dimension in DIMENSIONS
        ]
    )
    return (
        count_categories(records)
        .select(
            failing_column.alias("column_name"), value.alias("bad_value"), "n_records"
        )
        .dropna()
    )


def find_orphan_references(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per fact row and foreign key that has no match in its dimension."""
    missing_ids = [
        F.when(F.col(dimension.name_column).isNull(), F.col(dimension.id_column)).alias(
            dimension.name
        )
        for dimension in DIMENSIONS
    ]
    return (
        with_member_names(facts, members, DIMENSIONS)
        .unpivot(["campaign_id", "date"], missing_ids, "dimension", "missing_id")
        .filter(F.col("missing_id").isNotNull())
    )


def suggest_members(
    records: DataFrame, members: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest member within `max_edits` Levenshtein distance, if any, for each unknown category value.

    Only distinct values are compared, and only with members whose length is within `max_edits` of the value's.
    """
    normalised_name = normalise("member_name")
    candidate_lengths = F.sequence(
        F.length(normalised_name) - max_edits, F.length(normalised_name) + max_edits
    )
    candidates = members.select(
        F.col("dimension").alias("member_of"),
        "member_id",
        "member_name",
        F.explode(candidate_lengths).alias("fits_length"),
    )
    distance = F.levenshtein("value", normalised_name, max_edits)
    is_fuzzy_match = (
        (F.col("dimension") == F.col("member_of"))
        & (F.length("value") == F.col("fits_length"))
        & (distance >= 0)
    )
    return (
        find_unknown_categories(records, members)
        .join(broadcast_if_small(candidates), is_fuzzy_match, "left")
        .groupBy("dimension", "value", "n_records")
        .agg(
            F.min(
                F.struct(distance.alias("distance"), "member_id", "member_name")
            ).alias("best")
        )
        .select(
            "dimension",
            F.col("value").alias("bad_value"),
            "n_records",
            F.col("best.member_id").alias("suggested_id"),
            F.col("best.member_name").alias("suggested_name"),
            "best.distance",
        )
    )


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null in a required column."""
    return find_incomplete_facts(inputs.FACTS.read(spark, data_dir))


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign ids that occur more than once in the fact table."""
    return find_duplicate_campaigns(inputs.FACTS.read(spark, data_dir))


def dq_unique_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (campaign_id, date) pairs, which violate the grain of the time-partitioned mart."""
    return find_duplicate_keys(
        inputs.FACTS.read(spark, data_dir), "campaign_id", "date"
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category values in the raw records that are not among the accepted values."""
    return find_unaccepted_values(inputs.RAW_CAMPAIGNS.read(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that reference a missing dimension member."""
    return find_orphan_references(
        inputs.FACTS.read(spark, data_dir), inputs.MEMBERS.read(spark, data_dir)
    )


def unmapped_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dimension member for each unmapped category value in the raw records."""
    return suggest_members(
        inputs.RAW_CAMPAIGNS.read(spark, data_dir), inputs.MEMBERS.read(spark, data_dir)
    )
