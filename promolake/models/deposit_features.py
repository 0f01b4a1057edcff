"""Analysis of the client features associated with term deposit subscriptions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.functions.text import normalise
from promolake.models.additive import INTERCEPT, fit_logistic, holdout_split
from promolake.sources import inputs

TEXT_FEATURES = (
    "job",
    "marital",
    "education",
    "credit",
    "housing",
    "loan",
    "contact",
    "day_of_week",
    "poutcome",
)

# Features known before a call. Call duration is excluded to avoid target leakage.
CLIENT_FEATURES = (*TEXT_FEATURES, "age")


def deposit_label() -> Column:
    """Return 1 if the client subscribed, 0 if they declined, and null for a planned call or any other response."""
    return F.when(normalise("y") == "yes", 1).when(normalise("y") == "no", 0)


def prepare_calls(calls: DataFrame) -> DataFrame:
    """Add `label` and `data_split` to every call, and convert the client features to normalised strings."""
    values = {name: normalise(name) for name in TEXT_FEATURES}
    values["age"] = (F.floor(F.col("age") / 10) * 10).cast("string")
    features = {
        name: F.coalesce(value, F.lit("unknown")) for name, value in values.items()
    }
    prepared = calls.withColumns({**features, "label": deposit_label()})
    return prepared.withColumn(
        "data_split", holdout_split("call_id", F.col("label").isNotNull())
    )


def get_labelled_calls(calls: DataFrame) -> DataFrame:
    return prepare_calls(calls).filter(F.col("label").isNotNull())


def count_by_feature(calls: DataFrame) -> DataFrame:
    """Count labelled calls and deposits per feature value in one scan, and join the per-feature totals."""
    counts = (
        get_labelled_calls(calls)
        .unpivot("label", list(CLIENT_FEATURES), "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(F.count("*").alias("n_calls"), F.sum("label").alias("n_deposits"))
    )
    # Small enough to broadcast: one row for each of the ten features.
    totals = counts.groupBy("feature").agg(
        F.sum("n_calls").alias("all_calls"), F.sum("n_deposits").alias("all_deposits")
    )
    return counts.join(F.broadcast(totals), "feature")


def compute_rates_by_feature(calls: DataFrame) -> DataFrame:
    """Compute the deposit rate for each feature value, and its lift over the overall rate."""
    rate = F.col("n_deposits") / F.col("n_calls")
    lift = F.try_divide(rate, F.col("all_deposits") / F.col("all_calls"))
    return count_by_feature(calls).select(
        "feature",
        "feature_value",
        "n_calls",
        "n_deposits",
        rate.alias("deposit_rate"),
        lift.alias("lift"),
    )


def rank_features(calls: DataFrame) -> DataFrame:
    """Rank the features by their mutual information with the label."""
    n_calls = F.col("n_calls")
    total_calls = F.col("all_calls")

    def mutual_info_term(class_count: Column, class_total: Column) -> Column:
        pointwise_mi = F.log2((class_count / n_calls) / (class_total / total_calls))
        return F.when(
            class_count > 0, class_count / total_calls * pointwise_mi
        ).otherwise(0.0)

    positive_term = mutual_info_term(F.col("n_deposits"), F.col("all_deposits"))
    negative_term = mutual_info_term(
        n_calls - F.col("n_deposits"), total_calls - F.col("all_deposits")
    )
    rank_window = Window.orderBy(
        F.round("information_bits", 9).desc(), "feature"
    )  # Unpartitioned: only ten rows.
    return (
        count_by_feature(calls)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_values"),
            F.sum(positive_term + negative_term).alias("information_bits"),
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
    )


def compute_odds_ratios(calls: DataFrame) -> DataFrame:
    """Compute the adjusted odds ratio of each feature value. The result is empty if either class is missing."""
    weights = fit_logistic(get_labelled_calls(calls), CLIENT_FEATURES)
    is_fitted = not weights.filter(F.col("feature") != INTERCEPT).isEmpty()
    return weights.filter(F.lit(is_fitted)).select(
        "feature",
        "feature_value",
        F.col("n_rows").alias("n_calls"),
        F.exp("weight").alias("odds_ratio"),
    )


def deposit_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deposit rate for each value of each client feature."""
    return compute_rates_by_feature(inputs.DEPOSIT_CALLS.read(spark, data_dir))


def deposit_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the client features by their mutual information with the deposit label."""
    return rank_features(inputs.DEPOSIT_CALLS.read(spark, data_dir))


def deposit_driver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deposit odds ratios for the client features using L2-regularised logistic regression."""
    return compute_odds_ratios(inputs.DEPOSIT_CALLS.read(spark, data_dir))
