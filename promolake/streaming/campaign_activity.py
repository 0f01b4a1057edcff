"""Streaming campaign activity: daily growth and sessionised update bursts.

Each micro-batch is pre-aggregated to one row per campaign and period, then appended. The views aggregate
to the same grain before applying window functions, so a campaign's window partition is bounded by the
number of periods, regardless of its message volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.functions.periods import to_micros, period_number, utc_day
from promolake.functions.rows import latest_message_struct
from promolake.sources import inputs
from promolake.sources.warehouse import Table, View, Warehouse
from promolake.streaming.sinks import build_changelog_sink, run_streams

BURST_GAP = timedelta(minutes=30)

DAILY_TOTALS = Table("daily_totals", "state")
CLICK_GROWTH = View(
    "click_growth",
    (DAILY_TOTALS,),
    """
    WITH days AS (
        SELECT campaign_id, sent_on, max(struct(sent_at, message_id, clicks, impressions)) AS closing
        FROM {0} GROUP BY campaign_id, sent_on
    )
    SELECT campaign_id, sent_on, closing.*,
           bigint(closing.clicks) - lag(closing.clicks, 1, 0) OVER in_order AS new_clicks,
           bigint(closing.impressions) - lag(closing.impressions, 1, 0) OVER in_order AS new_impressions
    FROM days WINDOW in_order AS (PARTITION BY campaign_id ORDER BY sent_on)
    """,
)

SHORT_BURSTS = Table("short_bursts", "state")
UPDATE_BURSTS = View(
    "update_bursts",
    (SHORT_BURSTS,),
    f"""
    WITH periods AS (
        SELECT campaign_id, min(first_sent_at) AS began, max(last_sent_at) AS ended, sum(n_messages) AS n_messages
        FROM {{0}}
        GROUP BY campaign_id, unix_micros(first_sent_at) - pmod(unix_micros(first_sent_at), {to_micros(BURST_GAP)})
    ), pauses AS (
        SELECT *, unix_micros(began) - unix_micros(max(ended) OVER earlier) AS pause FROM periods
        WINDOW earlier AS (PARTITION BY campaign_id ORDER BY began ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), numbered AS (
        SELECT *, count_if(pause > {to_micros(BURST_GAP)}) OVER (PARTITION BY campaign_id ORDER BY began) AS burst_no
        FROM pauses
    )
    SELECT campaign_id, min(began) AS first_sent_at, max(ended) AS last_sent_at, sum(n_messages) AS n_messages
    FROM numbered GROUP BY campaign_id, burst_no
    """,
)

COMPACTION_TARGETS = ((DAILY_TOTALS, CLICK_GROWTH), (SHORT_BURSTS, UPDATE_BURSTS))

_REPORT_COLUMNS = ("sent_at", "message_id", "clicks", "impressions")


def daily_totals(reports: DataFrame) -> DataFrame:
    """Return the latest running totals for each campaign and UTC day."""
    by_campaign_day = reports.groupBy(
        "campaign_id", utc_day("sent_at").alias("sent_on")
    )
    return by_campaign_day.agg(
        latest_message_struct(_REPORT_COLUMNS).alias("last")
    ).select("campaign_id", "sent_on", "last.*")


def click_growth_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Maintain daily growth. A late message that supersedes a day's stored totals corrects that day and the next."""
    reports = messages.filter(
        (F.col("clicks") >= 0) & (F.col("impressions") >= 0)
    ).select("campaign_id", *_REPORT_COLUMNS)
    return build_changelog_sink(warehouse, CLICK_GROWTH, reports, daily_totals)


def short_bursts(messages: DataFrame) -> DataFrame:
    """Aggregate messages per campaign into tumbling windows of `BURST_GAP`, which cannot span two bursts."""
    return (
        messages.groupBy(
            "campaign_id", period_number("sent_at", BURST_GAP).alias("period")
        )
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("n_messages"),
        )
        .drop("period")
    )


def update_bursts_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Maintain update bursts. Unlike `session_window`, this exposes open bursts and lets a late message merge two."""
    return build_changelog_sink(
        warehouse,
        UPDATE_BURSTS,
        messages.select("campaign_id", "sent_at"),
        short_bursts,
    )


def stream_click_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each campaign's running totals into daily click and impression deltas."""
    warehouse = Warehouse.temporary(spark)
    run_streams(click_growth_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(CLICK_GROWTH).drop("sent_at", "message_id")


def stream_update_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each campaign's messages with a 30-minute gap to identify campaigns that flood the topic."""
    warehouse = Warehouse.temporary(spark)
    run_streams(update_bursts_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(UPDATE_BURSTS)
