"""Event-time monitoring of the message feed for retries, late arrivals and invalid measures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.functions.measures import has_valid_measures
from promolake.functions.periods import to_micros, utc_day, utc_hour
from promolake.functions.text import normalise
from promolake.operators.joins import lookup_join
from promolake.schema import MEASURES, RECORD_SCHEMA
from promolake.sources import inputs
from promolake.sources.warehouse import DETAIL_SALT_BUCKETS, Table, Warehouse
from promolake.streaming.sinks import (
    append_batch,
    cached,
    build_foreach_batch_sink,
    merge_batch_idempotently,
    run_streams,
    read_affected_partitions,
)

HOURLY_ACTIVITY = Table("hourly_activity", "live", ("sent_on",))
QUALITY_ALERTS = Table("quality_alerts", "live", ("sent_on",))
SEEN_REPORTS = Table("seen_reports", "state", ("sent_on",), lanes=DETAIL_SALT_BUCKETS)
COMPACTED = ((SEEN_REPORTS, SEEN_REPORTS),)

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)
ALERT_WINDOW = "6 hours"
ALERT_THRESHOLD_PERCENT = 10

_HOURLY_KEYS = ("window_start", "channel_used", "sent_on")
_ACTIVITY_METRICS = ("n_messages", "n_reports", "n_campaigns", "late_reports")


def deduplicate_reports(messages: DataFrame) -> DataFrame:
    """Deduplicate on sent_at and the record columns, keeping the earliest arrival and summing `n_messages`."""
    return (
        messages.groupBy("sent_at", *RECORD_SCHEMA)
        .agg(
            F.min("received_at").alias("received_at"),
            F.sum("n_messages").alias("n_messages"),
        )
        .withColumns(
            {"window_start": utc_hour("sent_at"), "sent_on": utc_day("sent_at")}
        )
    )


def aggregate_hourly_metrics(reports: DataFrame) -> DataFrame:
    is_late = F.unix_micros("received_at") - F.unix_micros("sent_at") > to_micros(
        LATE_ARRIVAL_THRESHOLD
    )
    return (
        reports.withColumn("channel_used", normalise("channel_used"))
        .groupBy(*_HOURLY_KEYS)
        .agg(
            F.sum("n_messages"),
            F.count("*"),
            F.count_distinct("campaign_id"),
            F.count_if(is_late),
        )
        .toDF(*_HOURLY_KEYS, *_ACTIVITY_METRICS)
    )


def hourly_activity_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Maintain exact counts of messages, reports, campaigns and late reports per hour and channel.

    All four metrics are additive across campaigns within an hour. Each batch therefore needs only the
    stored reports for its own campaigns and hours, and applies the resulting deltas to the totals.
    """

    def sum_metrics(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy(*_HOURLY_KEYS).agg(
            *[F.sum(name).alias(name) for name in _ACTIVITY_METRICS]
        )

    def compute_deltas(reports: DataFrame) -> DataFrame:
        if not warehouse.exists(SEEN_REPORTS):
            return aggregate_hourly_metrics(reports)
        join_keys = ["campaign_id", "window_start"]
        stored_reports = read_affected_partitions(warehouse, SEEN_REPORTS, reports)
        previous_reports = lookup_join(
            stored_reports,
            reports.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        previous_metrics = aggregate_hourly_metrics(
            deduplicate_reports(previous_reports)
        )
        updated_metrics = aggregate_hourly_metrics(
            deduplicate_reports(previous_reports.unionByName(reports))
        )
        return updated_metrics.union(
            previous_metrics.withColumns(
                {name: -F.col(name) for name in _ACTIVITY_METRICS}
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_reports(batch_df.withColumn("n_messages", F.lit(1)))
        ) as reports:
            merge_batch_idempotently(
                warehouse,
                HOURLY_ACTIVITY,
                compute_deltas(reports),
                sum_metrics,
                batch_id,
            )
            append_batch(warehouse, SEEN_REPORTS, reports, batch_id)

    return build_foreach_batch_sink(warehouse, HOURLY_ACTIVITY, messages, process_batch)


def quality_alerts_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Maintain counts of messages that the cleaning rules would drop, per sliding window and company."""

    def aggregate_alerts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("window_start", "company", "sent_on")
            .agg(
                F.sum("n_messages").alias("n_messages"),
                F.sum("n_invalid").alias("n_invalid"),
            )
            .withColumn(
                "alert",
                F.col("n_invalid") * 100
                > F.col("n_messages") * ALERT_THRESHOLD_PERCENT,
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by hour so that only the counts are expanded into the six overlapping windows.
        counts = (
            batch_df.groupBy(
                utc_hour("sent_at").alias("hour"), normalise("company").alias("company")
            )
            .agg(
                F.count("*").alias("n_messages"),
                F.count_if(~has_valid_measures()).alias("n_invalid"),
            )
            .withColumn(
                "window_start", F.window("hour", ALERT_WINDOW, "1 hour")["start"]
            )
            .select(
                "window_start",
                "company",
                "n_messages",
                "n_invalid",
                utc_day("window_start").alias("sent_on"),
            )
        )
        merge_batch_idempotently(
            warehouse, QUALITY_ALERTS, counts, aggregate_alerts, batch_id
        )

    return build_foreach_batch_sink(
        warehouse,
        QUALITY_ALERTS,
        messages.select("sent_at", "company", *MEASURES),
        process_batch,
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reports, retries and late arrivals by event-time hour and channel."""
    warehouse = Warehouse.temporary(spark)
    run_streams(hourly_activity_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(HOURLY_ACTIVITY).drop("sent_on")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages per company in sliding six-hour windows, and flag invalid rates above 10%."""
    warehouse = Warehouse.temporary(spark)
    run_streams(quality_alerts_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(QUALITY_ALERTS).drop("sent_on")
