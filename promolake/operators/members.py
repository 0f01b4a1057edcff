"""Lookups between category ids and names using the stored dimension members.

`members` has one row per (dimension, member_id), with its member_name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.dimensions import DIMENSIONS, Dimension
from promolake.functions.text import normalise
from promolake.operators.joins import with_lookup_columns
from promolake.session import create_local_dataframe
from promolake.sources import inputs


def build_seed_members(spark: SparkSession) -> DataFrame:
    """Return the predefined members of every dimension with their fixed ids."""
    rows = [
        (dim.name, member_id, name)
        for dim in DIMENSIONS
        for member_id, name in enumerate(dim.listed, start=1)
    ]
    return create_local_dataframe(spark, rows, inputs.MEMBERS.ddl)


def with_member_names(
    facts: DataFrame, members: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add name columns for the requested dimensions only. Null or unknown ids yield a null name."""
    if not dimensions:
        return facts
    lookups = {dim.name_column: (dim.name, F.col(dim.id_column)) for dim in dimensions}
    return with_lookup_columns(facts, members.select(*inputs.MEMBERS.columns), lookups)


def with_member_ids(records: DataFrame, members: DataFrame) -> DataFrame:
    """Add the six id columns by trimmed, case-insensitive name. Uses the lowest matching id, or null if unmatched."""
    member_ids = members.groupBy(
        "dimension", normalise("member_name").alias("name")
    ).agg(F.min("member_id").alias("id"))
    lookups = {
        dim.id_column: (dim.name, normalise(dim.record_column)) for dim in DIMENSIONS
    }
    return with_lookup_columns(records, member_ids, lookups)


def count_categories(records: DataFrame) -> DataFrame:
    """Count records per (dimension, value) in one scan. Values are normalised, and nulls form their own group."""
    stacked_values = F.stack(
        F.lit(len(DIMENSIONS)),
        *[
            expr
            for dim in DIMENSIONS
            for expr in (F.lit(dim.name), normalise(dim.record_column))
        ],
    )
    unpivoted = records.select(stacked_values.alias("dimension", "value"))
    return unpivoted.groupBy("dimension", "value").agg(F.count("*").alias("n_records"))


def find_unknown_categories(records: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `count_categories` rows whose value is not null, empty or a known member name."""
    known_values = members.select("dimension", normalise("member_name").alias("value"))
    return (
        count_categories(records)
        .filter(F.col("value") != "")
        .join(known_values, ["dimension", "value"], "left_anti")
    )
