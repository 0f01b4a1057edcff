"""Location reports. Data can be heavily skewed by location, so no location is fully sorted in a single task."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.functions.periods import month_start
from promolake.operators.joins import lookup_join
from promolake.operators.ordering import with_running_total
from promolake.plans.cleaning import clean, filter_and_normalise
from promolake.quality.profile import SKETCH_PRECISION
from promolake.session import checkpoint_reliably
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

CAMPAIGN_SKETCHES = Table("campaign_sketches", "marts")


def get_top_campaigns(records: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the top campaigns by ROI for each location. Spark applies a per-partition top-k before the final shuffle."""
    rank_window = Window.partitionBy("location").orderBy(
        F.desc("best_roi"), "campaign_id"
    )
    return (
        filter_and_normalise(records)
        .filter(F.col("campaign_id").isNotNull())
        .groupBy("location", "campaign_id")
        .agg(F.max("roi").alias("best_roi"))
        .select(
            "location",
            F.row_number().over(rank_window).alias("rank_no"),
            "campaign_id",
            "best_roi",
        )
        .filter(F.col("rank_no") <= top_k)
    )


def compute_rolling_clicks(cleaned: DataFrame, days: int = 28) -> DataFrame:
    """Compute daily clicks and rolling totals by location. The window runs on one pre-aggregated row per day."""
    window = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    clicks_col = f"clicks_{days}d"
    impressions_col = f"impressions_{days}d"
    return (
        cleaned.filter(F.col("date").isNotNull())
        .groupBy("location", "date")
        .agg(
            F.sum("clicks").alias("day_clicks"),
            F.sum("impressions").alias("day_impressions"),
        )
        .withColumns(
            {
                clicks_col: F.sum("day_clicks").over(window),
                impressions_col: F.sum("day_impressions").over(window),
            }
        )
        .withColumn(f"click_through_{days}d", F.try_divide(clicks_col, impressions_col))
        .drop("day_impressions")
    )


def compute_cost_quartiles(costs: DataFrame) -> DataFrame:
    """Compute exact `q1` and `q3` by location, defined as the costs at ranks ceil(n/4) and ceil(3n/4)."""

    def compute_quartile(quartile: int) -> Column:
        reaches_quartile = F.col("running_total") * 4 >= F.col("group_total") * quartile
        return F.min(F.when(reaches_quartile, F.col("acquisition_cost"))).alias(
            f"q{quartile}"
        )

    frequencies = costs.groupBy("location", "acquisition_cost").count()
    cumulative_counts = with_running_total(
        frequencies, ["location"], ["acquisition_cost"], "count"
    )
    return cumulative_counts.groupBy("location").agg(
        compute_quartile(1), compute_quartile(3)
    )


def find_cost_outliers(facts: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return facts whose cost is more than `iqr_multiplier` IQRs below Q1 or above Q3 for their location."""
    cost = F.col("acquisition_cost")
    q1 = F.col("q1")
    q3 = F.col("q3")
    costs = facts.filter(cost.isNotNull()).select(
        "campaign_id", "location", "acquisition_cost"
    )
    side = F.when(cost - q3 > (q3 - q1) * iqr_multiplier, "high").when(
        q1 - cost > (q3 - q1) * iqr_multiplier, "low"
    )
    return (
        lookup_join(
            costs, checkpoint_reliably(compute_cost_quartiles(costs)), ["location"]
        )
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
    )


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of campaign IDs (at most 8 KiB) for each location and month."""
    return (
        facts.dropna(subset=["campaign_id", "date"])
        .groupBy("location", month_start("date").alias("month_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("campaign_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_campaign_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct campaigns per location by month, by year and overall ('all')."""
    periods = F.array(
        F.date_format("month_date", "yyyy-MM"),
        F.date_format("month_date", "yyyy"),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("location", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_campaigns"),
        )
    )


def top_campaigns_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by ROI for each location in the raw records."""
    return get_top_campaigns(inputs.RAW_CAMPAIGNS.read(spark, data_dir))


def location_rolling_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 28-day clicks and click-through rate by location."""
    return compute_rolling_clicks(clean(inputs.RAW_CAMPAIGNS.read(spark, data_dir)))


def location_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns whose acquisition cost is an outlier for their location."""
    return find_cost_outliers(inputs.FACTS.read(spark, data_dir))


def approx_campaign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly sketches and use them to estimate distinct campaigns by location and period."""
    sketches = build_monthly_sketches(inputs.FACTS.read(spark, data_dir))
    return estimate_campaign_counts(
        Warehouse.temporary(spark).replace(CAMPAIGN_SKETCHES, sketches)
    )
