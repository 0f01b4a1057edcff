"""Dashboard datasets: a pre-aggregated cube, drill-through detail and a sampled extract."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.dimensions import CHANNEL, COMPANY, CUSTOMER_SEGMENT
from promolake.functions.periods import month_start
from promolake.operators.joins import join_null_safe
from promolake.operators.members import with_member_names
from promolake.plans.staging import read_star
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

CUBE = Table("dashboard_cube", "marts")

FILTER_COLUMNS = ("month_date", "company_name", "channel_type", "customer_segment_type")
DETAIL_COLUMNS = (
    "campaign_id",
    "date",
    "location",
    "acquisition_cost",
    "conversion_rate",
    "roi",
    "clicks",
    "impressions",
)
ROWS_PER_STRATUM = 100


def cube(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Compute totals and exact campaign counts for all 16 grouping sets. `rolled_up` is a bitmask of omitted filters.

    A naive cube would shuffle every campaign 16 times for the distinct count. A campaign in a single
    finest-grain cell counts once in every grouping set, so those campaigns are counted before the
    cube, and only campaigns that span multiple cells keep their IDs.
    """
    enriched_facts = with_member_names(
        facts, members, [COMPANY, CHANNEL, CUSTOMER_SEGMENT]
    )
    additive_measures = (
        "n_rows",
        "clicks",
        "impressions",
        "acquisition_cost",
        "roi",
        "n_roi",
    )
    sums = [F.sum(name).alias(name) for name in additive_measures]
    per_campaign = (
        enriched_facts.withColumns(
            {
                "month_date": month_start("date"),
                "n_rows": F.lit(1),
                "n_roi": F.col("roi").isNotNull().cast("int"),
            }
        )
        .groupBy(*FILTER_COLUMNS, "campaign_id")
        .agg(*sums)
        .withColumn(
            "spans_cells", F.count("*").over(Window.partitionBy("campaign_id")) > 1
        )
    )
    return (
        per_campaign.groupBy(
            *FILTER_COLUMNS,
            F.when(F.col("spans_cells"), F.col("campaign_id")).alias("spanning_id"),
        )
        .agg(
            *sums,
            F.count(F.when(~F.col("spans_cells"), F.col("campaign_id"))).alias(
                "n_confined"
            ),
        )
        .cube(*FILTER_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (F.sum("n_confined") + F.count_distinct("spanning_id")).alias(
                "total_campaigns"
            ),
            *sums,
        )
        .select(
            "rolled_up",
            *FILTER_COLUMNS,
            "n_rows",
            "total_campaigns",
            F.col("clicks").alias("total_clicks"),
            F.col("impressions").alias("total_impressions"),
            F.col("acquisition_cost").cast("decimal(28,2)").alias("total_cost"),
            F.try_divide("roi", "n_roi").alias("avg_roi"),
        )
    )


def write_cube(warehouse: Warehouse, facts: DataFrame, members: DataFrame) -> DataFrame:
    return warehouse.replace(CUBE, cube(facts, members))


def drill_through(
    facts: DataFrame,
    members: DataFrame,
    company: str,
    channel: str,
    first_day: datetime.date,
    last_day: datetime.date,
) -> DataFrame:
    """Return the fact rows for a company and channel (exact name match) within an inclusive date range.

    A name usually maps to one ID. Its min and max IDs are collected first so a range filter can be pushed to the scan.
    """
    name_filters = {COMPANY: company, CHANNEL: channel}
    id_cols = [
        F.when(
            (F.col("dimension") == dimension.name) & (F.col("member_name") == name),
            F.col("member_id"),
        )
        for dimension, name in name_filters.items()
    ]
    for dimension, bounds in zip(
        name_filters,
        members.agg(*[F.array(F.min(col), F.max(col)) for col in id_cols]).first(),
    ):
        facts = facts.filter(F.col(dimension.id_column).between(*bounds))
    return (
        with_member_names(
            facts.filter(F.col("date").between(first_day, last_day)),
            members,
            list(name_filters),
        )
        .filter((F.col("company_name") == company) & (F.col("channel_type") == channel))
        .select(*DETAIL_COLUMNS)
    )


def stratified_sample(
    df: DataFrame, strata: list[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per stratum and add each row's sampling `weight`.

    Selects the rows with the smallest sample keys. Keys depend only on row content and the seed, so the
    sample is stable under task retries and reordering. Spark applies a per-partition top-k before the shuffle.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    sample_rank = F.row_number().over(
        Window.partitionBy(*strata).orderBy("_ticket", *df.columns)
    )
    sampled = (
        row_counts.withColumn(
            "_hash", F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
        )
        .withColumn(
            "_ticket",
            F.explode(
                _smallest_sample_keys(F.col("_hash"), F.col("_copies"), sample_size)
            ),
        )
        .withColumn("_place", sample_rank)
        .filter(F.col("_place") <= sample_size)
    )
    weights = df.groupBy(*strata).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    return join_null_safe(sampled, weights, strata).select(*df.columns, "weight")


def build_extract(
    facts: DataFrame, rows_per_stratum: int = ROWS_PER_STRATUM
) -> DataFrame:
    projected = facts.select(
        month_start("date").alias("month_date"),
        "channel_id",
        "campaign_id",
        "engagement_score",
        "roi",
    )
    return stratified_sample(projected, ["month_date", "channel_id"], rows_per_stratum)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the aggregates for every combination of month, company, channel and segment filters."""
    return write_cube(Warehouse.temporary(spark), *read_star(spark, data_dir))


def campaign_drill_through(
    spark: SparkSession,
    data_dir: str,
    company: str = "TechCorp",
    channel: str = "Email",
    first_day: datetime.date = datetime.date(2023, 1, 1),
    last_day: datetime.date = datetime.date(2023, 3, 31),
) -> DataFrame:
    """Return the underlying fact rows for one dashboard cell."""
    return drill_through(
        *read_star(spark, data_dir), company, channel, first_day, last_day
    )


def dashboard_extract_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of the facts, stratified by month and channel and small enough for a BI tool."""
    return build_extract(inputs.FACTS.read(spark, data_dir))


def _smallest_sample_keys(
    row_hash: Column, n_copies: Column, sample_size: int
) -> Column:
    """Generate the smallest `sample_size` of `n_copies` independent exponential sample keys for a row.

    Spacings between exponential order statistics are also exponential (Renyi, 1953), so the cost
    is bounded by `sample_size` no matter how many duplicates the row has.
    """

    def add_spacing(acc: Column, i: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(row_hash, i), 11) + 1) / float(
            1 << 53
        )
        return acc - F.log(uniform) / (n_copies - i)

    ranks = F.sequence(F.lit(0), F.least(n_copies, F.lit(sample_size)) - 1)
    return F.transform(
        ranks,
        lambda rank: F.aggregate(F.sequence(F.lit(0), rank), F.lit(0.0), add_spacing),
    )
