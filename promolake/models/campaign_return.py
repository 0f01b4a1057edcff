"""Campaign ROI prediction from six categorical features that are known before launch."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.measures import is_finite
from promolake.models.additive import (
    CATEGORY_FEATURES,
    fit_linear,
    holdout_split,
    with_category_features,
    with_prediction,
)
from promolake.models.evaluation import evaluate_regression
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RETURN_MODEL = Table("campaign_return_model", "models")


def train_return_model(warehouse: Warehouse, facts: DataFrame) -> dict:
    """Fit the model on the training split, store it, and return its metrics on the test split."""
    train_df = (
        _prepare_facts(facts)
        .filter(F.col("data_split") == "train")
        .withColumnRenamed("roi", "label")
    )
    warehouse.replace(RETURN_MODEL, fit_linear(train_df, CATEGORY_FEATURES))
    test_predictions = predict_returns(warehouse, facts).filter(
        F.col("data_split") == "test"
    )
    metrics = evaluate_regression(test_predictions, "roi", "predicted_roi")
    log.info("Campaign return on the test rows: %s", metrics)
    return metrics


def predict_returns(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Score past or planned campaigns with the stored model."""
    predictions = with_prediction(
        _prepare_facts(facts),
        warehouse.read(RETURN_MODEL),
        CATEGORY_FEATURES,
        "predicted_roi",
    )
    return predictions.select("campaign_id", "data_split", "roi", "predicted_roi")


def campaign_roi_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the campaign ROI model and score every fact row."""
    warehouse = Warehouse.temporary(spark)
    facts = inputs.FACTS.read(spark, data_dir)
    train_return_model(warehouse, facts)
    return predict_returns(warehouse, facts)


def _prepare_facts(facts: DataFrame) -> DataFrame:
    is_labelled = F.col("campaign_id").isNotNull() & is_finite(F.col("roi"))
    return with_category_features(facts).withColumn(
        "data_split", holdout_split("campaign_id", is_labelled)
    )
