"""Marginal cost and return of each call attempt, used to decide when to stop contacting a client."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.rows import cumulative_share
from promolake.models.deposit_features import get_labelled_calls
from promolake.sources import inputs


def aggregate_by_attempt(calls: DataFrame) -> DataFrame:
    """Aggregate deposits and talk time by attempt number, with the cumulative share of each.

    Calls whose attempt number is null or below 1 are grouped under a null `attempt_no` and accumulated last.
    """
    attempt_no = F.when(F.col("campaign") >= 1, F.col("campaign"))
    order_by = [F.asc_nulls_last("attempt_no")]
    return (
        get_labelled_calls(calls)
        .groupBy(attempt_no.alias("attempt_no"))
        .agg(
            F.count("*").alias("n_calls"),
            F.sum("label").alias("n_deposits"),
            F.sum(F.greatest("duration", F.lit(0))).alias("talk_seconds"),
        )
        .withColumns(
            {
                "deposit_rate": F.col("n_deposits") / F.col("n_calls"),
                "seconds_per_deposit": F.try_divide("talk_seconds", "n_deposits"),
                "share_of_talk": cumulative_share("talk_seconds", order_by),
                "share_of_deposits": cumulative_share("n_deposits", order_by),
            }
        )
    )


def deposit_attempt_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit rate and talk time per deposit for each attempt number."""
    return aggregate_by_attempt(inputs.DEPOSIT_CALLS.read(spark, data_dir))
