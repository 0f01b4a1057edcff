"""Score each streamed campaign's probability of a high conversion rate, using a model trained on the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.models.additive import (
    CATEGORY_FEATURES,
    fit_logistic,
    with_category_features,
    with_probability,
)
from promolake.operators.members import with_member_ids
from promolake.plans.campaign_marts import HIGH_CONVERSION_RATE
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse
from promolake.streaming.sinks import build_append_sink, run_streams

CONVERSION_MODEL = Table("conversion_model", "models")
CONVERSION_SCORES = Table("conversion_scores", "live")

# A channel's effect may vary by customer segment, so include their interaction as a feature.
_FEATURES = (*CATEGORY_FEATURES, "channel_and_segment")


def train_conversion_model(warehouse: Warehouse, facts: DataFrame) -> None:
    """Fit and store a logistic model that predicts a high conversion rate, using all facts with a rate in [0, 1].

    Sample weights sum to 1 per campaign, so that a frequently reported campaign cannot dominate the fit.
    Each row with a null campaign id has a weight of 1.
    """
    rate = F.col("conversion_rate")
    n_rows = F.col("count")
    label = (rate > HIGH_CONVERSION_RATE).cast("int").alias("label")
    grouped = (
        facts.filter(rate.between(0, 1))
        .groupBy("campaign_id", *CATEGORY_FEATURES, label)
        .count()
    )
    n_campaign_rows = F.when(F.isnull("campaign_id"), 1).otherwise(
        F.sum(n_rows).over(Window.partitionBy("campaign_id"))
    )
    examples = _with_features(grouped.withColumn("votes", n_rows / n_campaign_rows))
    warehouse.replace(
        CONVERSION_MODEL, fit_logistic(examples, _FEATURES, F.col("votes"))
    )


def build_scoring_job(
    warehouse: Warehouse, messages: DataFrame, members: DataFrame
) -> DataStreamWriter:
    """Build a job that appends a score for each message, using the model stored when the job starts."""
    featurized = _with_features(with_member_ids(messages, members))
    scored = with_probability(
        featurized, warehouse.read(CONVERSION_MODEL), _FEATURES, "score"
    )
    return build_append_sink(
        warehouse,
        CONVERSION_SCORES,
        scored.select("message_id", "campaign_id", "score"),
    )


def stream_conversion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored facts, then score each message's probability of a conversion rate above five percent."""
    warehouse = Warehouse.temporary(spark)
    train_conversion_model(warehouse, inputs.FACTS.read(spark, data_dir))
    run_streams(
        build_scoring_job(
            warehouse,
            inputs.MESSAGES.stream(spark, data_dir),
            inputs.MEMBERS.read(spark, data_dir),
        )
    )
    return warehouse.read(CONVERSION_SCORES)


def _with_features(df: DataFrame) -> DataFrame:
    interaction = F.concat_ws("/", "channel_id", "customer_segment_id")
    return with_category_features(df).withColumn("channel_and_segment", interaction)
