"""Channel reports: cost efficiency, growth, daily spend and correlations between measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.dimensions import CAMPAIGN_TYPE, CHANNEL
from promolake.functions.measures import is_finite
from promolake.functions.periods import month_start
from promolake.operators.members import with_member_names
from promolake.plans.staging import read_star
from promolake.sources import inputs

MAX_CAMPAIGN_DAYS = 366
CORRELATION_MEASURES = (
    "acquisition_cost",
    "clicks",
    "conversion_rate",
    "duration",
    "engagement_score",
    "impressions",
    "roi",
)


def compute_cost_efficiency(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute cost per click and cost per conversion by channel and campaign type, as ratios of sums."""
    valid_facts = facts.filter(
        "clicks >= 0 AND impressions >= 0 AND acquisition_cost >= 0"
    ).filter(F.col("conversion_rate").between(0, 1))
    cost = F.sum("acquisition_cost")
    conversions = F.sum(F.col("clicks") * F.col("conversion_rate"))
    return (
        with_member_names(valid_facts, members, [CHANNEL, CAMPAIGN_TYPE])
        .groupBy("channel_type", "campaign_type_name")
        .agg(
            F.count("*").alias("n_rows"),
            cost.alias("total_cost"),
            F.try_divide(F.sum("clicks"), F.sum("impressions")).alias(
                "click_through_rate"
            ),
            F.try_divide(cost.cast("double"), F.sum("clicks")).alias("cost_per_click"),
            conversions.alias("conversions"),
            F.try_divide(cost.cast("double"), conversions).alias("cost_per_conversion"),
        )
    )


def compute_month_over_month(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compare each channel's monthly clicks with prior periods and other channels. Windows run on monthly totals only."""
    monthly = (
        with_member_names(
            facts.filter("date IS NOT NULL AND clicks >= 0"), members, [CHANNEL]
        )
        .groupBy(month_start("date").alias("month_date"), "channel_type")
        .agg(F.sum("clicks").alias("total_clicks"))
    )
    clicks = F.col("total_clicks")
    month_window = Window.partitionBy("channel_type").orderBy(
        F.year("month_date") * 12 + F.month("month_date")
    )
    ytd_window = Window.partitionBy("channel_type", F.year("month_date")).orderBy(
        "month_date"
    )

    def lag_clicks(months: int) -> Column:
        return F.sum(clicks).over(month_window.rangeBetween(-months, -months))

    return monthly.withColumns(
        {
            "previous_month_clicks": lag_clicks(1),
            "previous_year_clicks": lag_clicks(12),
            "growth": F.try_divide(clicks - lag_clicks(1), lag_clicks(1)),
            "month_share": F.try_divide(
                clicks, F.sum(clicks).over(Window.partitionBy("month_date"))
            ),
            "year_to_date_clicks": F.sum(clicks).over(ytd_window),
        }
    )


def compute_active_spend(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute active campaigns and spend by day and channel, prorating each cost evenly over the campaign's duration.

    Campaigns are pre-aggregated by start date, duration and channel, so the exploded row count
    is bounded by the date range rather than the size of the fact table.
    """
    valid_facts = facts.filter(
        F.col("date").isNotNull() & F.col("duration").between(1, MAX_CAMPAIGN_DAYS)
    )
    cost = F.greatest("acquisition_cost", F.lit(0))
    return (
        with_member_names(valid_facts, members, [CHANNEL])
        .groupBy("date", "duration", "channel_type")
        .agg(
            F.count("*").alias("n_rows"),
            (F.sum(cost).cast("double") / F.col("duration")).alias("daily_cost"),
        )
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.col("duration") - 1)))
        .groupBy(F.date_add("date", "day_no").alias("active_on"), "channel_type")
        .agg(
            F.sum("n_rows").alias("active_rows"),
            F.sum(F.when(F.col("day_no") == 0, F.col("n_rows")).otherwise(0)).alias(
                "started_rows"
            ),
            F.sum("daily_cost").alias("spend"),
        )
    )


def compute_correlations(facts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures by channel, using rows where both are finite."""
    finite_measures = facts.select(
        "channel_id",
        *[
            F.when(is_finite(F.col(name)), F.col(name).cast("double")).alias(name)
            for name in CORRELATION_MEASURES
        ]
    )

    def correlate_pair(measure_a: str, measure_b: str) -> Column:
        a = F.when(F.isnotnull(measure_b), F.col(measure_a))
        b = F.when(F.isnotnull(measure_a), F.col(measure_b))
        # Compare min and max: merging partial aggregates can give a constant column a tiny nonzero variance.
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        pearson = F.try_divide(
            F.covar_pop(measure_a, measure_b), F.stddev_pop(a) * F.stddev_pop(b)
        )
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.count(a).alias("n_pairs"),
            F.when(both_vary, pearson).alias("correlation"),
        )

    pairs = F.array(
        *[correlate_pair(*names) for names in combinations(CORRELATION_MEASURES, 2)]
    )
    return (
        finite_measures.groupBy("channel_id")
        .agg(pairs.alias("pairs"))
        .select("channel_id", F.inline("pairs"))
    )


def channel_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per click and cost per conversion by channel and campaign type."""
    return compute_cost_efficiency(*read_star(spark, data_dir))


def channel_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly clicks per channel month over month, year over year and across channels."""
    return compute_month_over_month(*read_star(spark, data_dir))


def daily_active_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active campaign counts and spend by day and channel."""
    return compute_active_spend(*read_star(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of duration, cost, reach, engagement, conversion rate and ROI by channel."""
    return compute_correlations(inputs.FACTS.read(spark, data_dir))
