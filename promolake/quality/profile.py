"""Data profiling for the raw records. Each profile is computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.measures import is_finite
from promolake.functions.text import normalise
from promolake.schema import MEASURES
from promolake.sources import inputs

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
PERCENTILES = (5, 25, 50, 75, 95, 99)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, exact null count and approximate distinct count."""

    def profile_column(position: int, name: str, dtype: str) -> Column:
        # Hash first so that the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("n_nulls"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = F.array(
        *[
            profile_column(position, name, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def estimate_measure_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of each measure's finite values, per normalised channel."""
    probabilities = [percentile / 100 for percentile in percentiles]
    pct = F.lit(list(percentiles))[F.col("place")]

    def summarise_measure(name: str) -> Column:
        value = F.when(is_finite(F.col(name)), F.col(name).cast("double"))
        estimates = F.percentile_approx(value, probabilities, QUANTILE_ACCURACY)
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n_values"),
            estimates.alias("estimates"),
        )

    return (
        records.groupBy(normalise("channel_used").alias("channel_used"))
        .agg(F.array(*map(summarise_measure, MEASURES)).alias("summaries"))
        .select("channel_used", F.inline("summaries"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .select("channel_used", "measure", pct.alias("pct"), "n_values", "estimate")
    )


def find_frequent_locations(records: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return normalised locations that account for at least `min_percent` percent of records with a location.

    Location has low cardinality, so exact counts with map-side aggregation cost no more than a
    sketch. The total reuses the same shuffle.
    """
    counts = (
        records.filter(F.col("location").isNotNull())
        .groupBy(normalise("location").alias("location"))
        .agg(F.count("*").alias("approx_rows"))
    )
    return counts.filter(
        F.col("approx_rows") * 100
        >= counts.agg(F.sum("approx_rows")).scalar() * min_percent
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and approximate distinct count of each column in the raw records."""
    return profile_columns(spark.read.parquet(inputs.RAW_CAMPAIGNS.path(data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the five measures for each channel in the raw records."""
    return estimate_measure_quantiles(inputs.RAW_CAMPAIGNS.read(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations that account for at least 1% of the raw records with a location."""
    return find_frequent_locations(inputs.RAW_CAMPAIGNS.read(spark, data_dir))
