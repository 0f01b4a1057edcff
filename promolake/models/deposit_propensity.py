"""Deposit propensity scoring and call list prioritisation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.rows import cumulative_share
from promolake.models.additive import fit_logistic, with_probability
from promolake.models.deposit_features import (
    CLIENT_FEATURES,
    get_labelled_calls,
    prepare_calls,
)
from promolake.models.evaluation import evaluate_classifier
from promolake.operators.ordering import with_row_number
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

PROPENSITY_MODEL = Table("deposit_propensity_model", "models")
CALL_LIST = Table("deposit_call_list", "marts")


def train_propensity(warehouse: Warehouse, calls: DataFrame) -> dict:
    """Fit the model on the training split, save it, and return its metrics on the test split."""
    train_df = prepare_calls(calls).filter(F.col("data_split") == "train")
    warehouse.replace(PROPENSITY_MODEL, fit_logistic(train_df, CLIENT_FEATURES))
    metrics = evaluate_classifier(
        score_calls(warehouse, calls).filter(F.col("data_split") == "test")
    )
    log.info("Deposit propensity on the test calls: %s", metrics)
    return metrics


def score_calls(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Score calls with the stored model."""
    scored = with_probability(
        prepare_calls(calls), warehouse.read(PROPENSITY_MODEL), CLIENT_FEATURES, "score"
    )
    return scored.select("call_id", "data_split", "label", "score")


def compute_cumulative_gains(scored: DataFrame, n_groups: int = 10) -> DataFrame:
    """Compute cumulative gains over equal-sized groups of labelled calls, ordered by descending score.

    The scores are well calibrated where `mean_score` is close to `deposit_rate`.
    """
    ranked = with_row_number(
        scored.select("call_id", "label", "score"),
        [F.desc("score"), "call_id"],
        "rank_no",
    )
    group_no = (
        F.floor(F.try_divide((F.col("rank_no") - 1) * n_groups, F.lit(ranked.count())))
        + 1
    )
    return (
        ranked.groupBy(group_no.cast("int").alias("group_no"))
        .agg(
            F.count("*").alias("n_calls"),
            F.sum("label").alias("n_deposits"),
            F.avg("score").alias("mean_score"),
            F.avg("label").alias("deposit_rate"),
        )
        .withColumns(
            {
                f"share_of_{name}": cumulative_share(f"n_{name}", ["group_no"])
                for name in ("calls", "deposits")
            }
        )
    )


def build_call_list(calls: DataFrame, top_percent: int = 10) -> DataFrame:
    """Rank clients with a planned call by descending score and return the first `top_percent` percent, rounded up.

    The model is trained on all labelled calls. Each client is scored on their latest planned call.
    """
    weights = fit_logistic(get_labelled_calls(calls), CLIENT_FEATURES)
    planned_calls = prepare_calls(
        calls.filter(F.col("y").isNull() & F.col("client_id").isNotNull())
    )
    candidates = (
        with_probability(planned_calls, weights, CLIENT_FEATURES, "score")
        .groupBy("client_id")
        .agg(
            F.max("call_id").alias("call_id"),
            F.max_by("score", "call_id").alias("score"),
        )
    )
    ranked = with_row_number(candidates, [F.desc("score"), "client_id"], "rank_no")
    return ranked.filter(
        (F.col("rank_no") - 1) * 100 < ranked.count() * top_percent
    ).select("rank_no", *candidates.columns)


def write_call_list(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    return warehouse.replace(CALL_LIST, build_call_list(calls))


def deposit_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the propensity model on historical calls and score every call."""
    warehouse = Warehouse.temporary(spark)
    calls = inputs.DEPOSIT_CALLS.read(spark, data_dir)
    train_propensity(warehouse, calls)
    return score_calls(warehouse, calls)


def deposit_gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gains by score decile on the test split."""
    return compute_cumulative_gains(
        deposit_propensity_scores(spark, data_dir).filter(F.col("data_split") == "test")
    )


def deposit_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 10% of clients with a planned call, ranked by propensity score."""
    return write_call_list(
        Warehouse.temporary(spark), inputs.DEPOSIT_CALLS.read(spark, data_dir)
    )
