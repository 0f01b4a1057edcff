"""Feature drift between planned calls and the answered calls used to train the deposit models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.models.deposit_features import CLIENT_FEATURES, prepare_calls
from promolake.sources import inputs

# Conventional population stability index (PSI) threshold above which drift should be investigated.
DRIFT_THRESHOLD = 0.1

# Added to every count to keep the PSI finite when a value occurs in only one population.
_SMOOTHING = 0.5


def compute_feature_drift(calls: DataFrame) -> DataFrame:
    """Compute each client feature's population stability index between answered and planned calls.

    `unseen_calls` counts planned calls whose feature value never occurs in answered calls. The index is
    null if either population is empty.
    """
    counts = (
        prepare_calls(calls)
        .filter(F.col("label").isNotNull() | F.col("y").isNull())
        .unpivot("label", list(CLIENT_FEATURES), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(
            F.count("label").alias("answered"),
            F.count_if(F.col("label").isNull()).alias("planned"),
        )
    )
    # Small enough to broadcast: one row for each of the ten features.
    totals = counts.groupBy("feature").agg(
        F.count("*").alias("n_values"),
        F.sum("answered").alias("n_answered"),
        F.sum("planned").alias("n_planned"),
    )
    expected, actual = (
        (F.col(population) + _SMOOTHING)
        / (F.col(f"n_{population}") + F.col("n_values") * _SMOOTHING)
        for population in ("answered", "planned")
    )
    has_both_populations = (F.col("n_answered") > 0) & (F.col("n_planned") > 0)
    return (
        counts.join(F.broadcast(totals), "feature")
        .groupBy(*totals.columns)
        .agg(
            F.sum(F.when(F.col("answered") == 0, F.col("planned")).otherwise(0)).alias(
                "unseen_calls"
            ),
            F.when(
                has_both_populations,
                F.sum((actual - expected) * F.log(actual / expected)),
            ).alias("stability_index"),
        )
        .withColumn("drifted", F.col("stability_index") > DRIFT_THRESHOLD)
    )


def deposit_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each client feature between answered and planned calls."""
    return compute_feature_drift(inputs.DEPOSIT_CALLS.read(spark, data_dir))
