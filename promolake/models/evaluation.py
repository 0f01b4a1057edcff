"""Model evaluation metrics for held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.ordering import with_running_total


def evaluate_classifier(scored: DataFrame) -> dict:
    """Return the row count, mean `label`, mean `score` and exact ROC AUC. Undefined metrics are None."""
    label = F.col("label").cast("double")
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = scored.groupBy("score").agg(
        F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives")
    )
    n_rows = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("running_total") - negatives / 2))
    metrics = with_running_total(counts_by_score, [], ["score"], negatives).agg(
        F.zeroifnull(n_rows).cast("bigint").alias("n_rows"),
        (F.sum(positives) / n_rows).alias("mean_label"),
        (F.sum(F.col("score") * (positives + negatives)) / n_rows).alias("mean_score"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
    )
    return metrics.first().asDict()


def evaluate_regression(
    predictions: DataFrame, label_column: str, prediction_column: str
) -> dict:
    """Return the row count, the RMSE, and the baseline RMSE of always predicting the mean."""
    error = F.col(prediction_column) - F.col(label_column)
    metrics = predictions.agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.stddev_pop(label_column).alias("rmse_of_mean"),
    )
    return metrics.first().asDict()
