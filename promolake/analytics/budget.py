"""ROI-based allocation of a reduced budget across each company's campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators.joins import lookup_join
from promolake.operators.ordering import with_running_total
from promolake.session import checkpoint_reliably
from promolake.sources import inputs

BUDGET_PERCENT = 80


def allocate_budget_by_roi(
    facts: DataFrame, budget_percent: int = BUDGET_PERCENT
) -> DataFrame:
    """Compute each company's cumulative cost in descending ROI order and flag rows within budget as funded.

    Rows tied on ROI share a cumulative cost and funding decision, so the running total is over distinct ROI values.
    """
    candidates = facts.filter(
        (F.col("acquisition_cost") > 0) & F.col("roi").isNotNull() & ~F.isnan("roi")
    ).select("campaign_id", "company_id", "roi", "acquisition_cost")
    cost_by_roi = candidates.groupBy("company_id", "roi").agg(
        F.sum("acquisition_cost").alias("cost")
    )
    decisions = with_running_total(
        cost_by_roi, ["company_id"], [F.desc("roi")], "cost"
    ).select(
        "company_id",
        "roi",
        F.col("running_total").cast("decimal(28,2)").alias("cumulative_cost"),
        (F.col("running_total") * 100 <= F.col("group_total") * budget_percent).alias(
            "funded"
        ),
    )
    return lookup_join(
        candidates, checkpoint_reliably(decisions), ["company_id", "roi"]
    )


def budget_cutoff(
    spark: SparkSession, data_dir: str, budget_percent: int = BUDGET_PERCENT
) -> DataFrame:
    """Flag the campaigns each company would still fund, highest ROI first, after a budget cut (20 percent by default)."""
    return allocate_budget_by_roi(inputs.FACTS.read(spark, data_dir), budget_percent)
