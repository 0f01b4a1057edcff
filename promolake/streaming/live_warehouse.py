"""Streaming jobs that update the cleaned table, fact table and channel mart from campaign messages.

Each micro-batch appends at most one row per message, regardless of table size. `COMPACTED` pairs
each append-only table with the view of its current rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.dimensions import CHANNEL
from promolake.functions.measures import is_finite
from promolake.functions.periods import month_start
from promolake.functions.rows import latest_message_struct
from promolake.operators.joins import lookup_join
from promolake.operators.members import with_member_ids
from promolake.plans.cleaning import clean, clean_without_dedup
from promolake.plans.staging import read_star
from promolake.schema import FACT_SCHEMA, MEASURES, RECORD_SCHEMA
from promolake.sources import inputs
from promolake.sources.buckets import bucketed_table, campaign_bucket
from promolake.sources.warehouse import Table, View, Warehouse
from promolake.streaming.sinks import (
    append_batch,
    cached,
    build_changelog_sink,
    build_foreach_batch_sink,
    merge_batch_idempotently,
    run_streams,
    read_affected_partitions,
)

_LATEST_REPORTS_SQL = """
    SELECT latest.* FROM (
        SELECT max_by(struct(*), struct(sent_at, message_id)) AS latest
        FROM {0} WHERE message_id IS NOT NULL GROUP BY campaign_id
    )"""

CLEANED_MESSAGES = Table("cleaned_messages", "state")
LIVE_CLEANED = View(
    "live_cleaned_campaigns", (CLEANED_MESSAGES,), "SELECT DISTINCT * FROM {0}"
)

# Initial facts have a null message_id and are stored in separate files, so all three scans can skip irrelevant files.
FACT_REPORTS = Table("fact_reports", "state")
LIVE_FACTS = View(
    "live_facts",
    (FACT_REPORTS,),
    f"""
    SELECT * FROM {{0}} AS initial WHERE message_id IS NULL AND NOT EXISTS (
        SELECT 1 FROM {{0}} WHERE message_id IS NOT NULL AND campaign_id = initial.campaign_id
    )
    UNION ALL {_LATEST_REPORTS_SQL}""",
)

CHANNEL_REPORTS = bucketed_table("channel_reports", "state")
LATEST_REPORTS = View("latest_channel_reports", (CHANNEL_REPORTS,), _LATEST_REPORTS_SQL)
CHANNEL_SUBTOTALS = Table("channel_sums", "state")
LIVE_CHANNEL_MART = Table("live_channel_mart", "live")

COMPACTED = (
    (CLEANED_MESSAGES, LIVE_CLEANED),
    (FACT_REPORTS, LIVE_FACTS),
    (CHANNEL_REPORTS, LATEST_REPORTS),
)

_GROUP_KEYS = ("month_date", "channel_type")
_COUNT_COLUMNS = ("engagement_score", "clicks", "impressions")
_RATE_COLUMNS = ("conversion_rate", "roi")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each campaign by sent_at, breaking ties by highest message_id."""
    value_columns = [name for name in reports.columns if name != "campaign_id"]
    return (
        reports.groupBy("campaign_id")
        .agg(latest_message_struct(value_columns).alias("last"))
        .select("campaign_id", "last.*")
    )


def cleaning_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Append each batch's distinct cleaned records. The view deduplicates across batches with no lateness limit."""
    return build_changelog_sink(
        warehouse, LIVE_CLEANED, messages.select(*RECORD_SCHEMA), clean
    )


def fact_upsert_job(
    warehouse: Warehouse,
    messages: DataFrame,
    initial_facts: DataFrame,
    members: DataFrame,
) -> DataStreamWriter:
    """Upsert each campaign's latest valid report into the fact table, seeded with `initial_facts` on first use.

    Each row stores its report's sent_at and message_id, so older or replayed reports never overwrite it.
    """
    null_message_columns = {
        "sent_at": F.lit(None).cast("timestamp"),
        "message_id": F.lit(None).cast("bigint"),
    }
    warehouse.append(
        FACT_REPORTS, initial_facts.withColumns(null_message_columns), "initial"
    )

    def build_fact_updates(batch: DataFrame) -> DataFrame:
        return get_latest_reports(
            with_member_ids(clean_without_dedup(batch), members).select(
                *FACT_SCHEMA, *null_message_columns
            )
        )

    return build_changelog_sink(warehouse, LIVE_FACTS, messages, build_fact_updates)


def channel_mart_job(warehouse: Warehouse, messages: DataFrame) -> DataStreamWriter:
    """Incrementally update the monthly channel mart from each campaign's latest valid report.

    A newer report may move its campaign to another group. Each batch looks up the latest stored
    reports for its campaigns and applies the net delta to the stored subtotals.
    """
    reports = clean_without_dedup(messages).select(
        "campaign_id",
        "sent_at",
        "message_id",
        month_start("date").alias("month_date"),
        CHANNEL.listed_name(F.col("channel_used")).alias("channel_type"),
        *MEASURES,
        campaign_bucket().alias("campaign_bucket"),
    )

    def compute_batch_deltas(latest: DataFrame) -> DataFrame:
        if not warehouse.exists(CHANNEL_REPORTS):
            return _build_signed_deltas(latest, 1)
        stored = read_affected_partitions(warehouse, CHANNEL_REPORTS, latest)
        previous = get_latest_reports(
            lookup_join(
                stored, latest.select("campaign_id"), ["campaign_id"], "left_semi"
            )
        )
        return _sum_deltas(
            _build_signed_deltas(
                get_latest_reports(previous.unionByName(latest)), 1
            ).union(_build_signed_deltas(previous, -1))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(get_latest_reports(batch)) as latest:
            merge_batch_idempotently(
                warehouse,
                CHANNEL_SUBTOTALS,
                compute_batch_deltas(latest),
                _sum_deltas,
                batch_id,
            )
            append_batch(warehouse, CHANNEL_REPORTS, latest, batch_id)
        warehouse.replace(
            LIVE_CHANNEL_MART, _build_channel_mart(warehouse.read(CHANNEL_SUBTOTALS))
        )

    return build_foreach_batch_sink(warehouse, CHANNEL_REPORTS, reports, process_batch)


def stream_clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch cleaning rules to the stream and return the deduplicated records."""
    warehouse = Warehouse.temporary(spark)
    run_streams(cleaning_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(LIVE_CLEANED)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a copy of the stored facts. message_id is null for rows that were not upserted."""
    warehouse = Warehouse.temporary(spark)
    run_streams(
        fact_upsert_job(
            warehouse,
            inputs.MESSAGES.stream(spark, data_dir),
            *read_star(spark, data_dir),
        )
    )
    return warehouse.read(LIVE_FACTS).select(*FACT_SCHEMA, "message_id")


def stream_monthly_channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monthly channel mart, where each campaign's latest report supersedes earlier ones."""
    warehouse = Warehouse.temporary(spark)
    run_streams(channel_mart_job(warehouse, inputs.MESSAGES.stream(spark, data_dir)))
    return warehouse.read(LIVE_CHANNEL_MART)


def _build_signed_deltas(reports: DataFrame, sign: int) -> DataFrame:
    """Convert reports to signed subtotal deltas, encoded so that additions and retractions cancel exactly.

    Each rate is stored as a decimal mantissa times a unit (a power of 10^10).
    For zero, NaN and infinity, the unit is the rate itself.
    """
    deltas = {
        "n_campaigns": F.lit(sign),
        **{name: sign * F.col(name) for name in _COUNT_COLUMNS},
    }
    for name in _RATE_COLUMNS:
        rate = F.col(name)
        is_finite_nonzero = is_finite(rate) & (rate != 0)
        unit = F.when(
            is_finite_nonzero, F.pow(1e10, F.floor(F.log10(F.abs(rate)) / 10))
        ).otherwise(rate)
        mantissa = F.when(is_finite_nonzero, sign * rate / unit).otherwise(sign)
        deltas |= {name: mantissa.cast("decimal(38,15)"), f"{name}_unit": unit}
    return reports.select(
        *_GROUP_KEYS, *[delta.alias(name) for name, delta in deltas.items()]
    )


def _sum_deltas(terms: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_campaigns", *_COUNT_COLUMNS, *_RATE_COLUMNS)
    ]
    return terms.groupBy(*_GROUP_KEYS, *[f"{name}_unit" for name in _RATE_COLUMNS]).agg(
        *sum_exprs
    )


def _build_channel_mart(subtotals: DataFrame) -> DataFrame:
    def build_avg_expr(name: str) -> Column:
        total = F.sum(
            F.col(name) * F.col(f"{name}_unit") if name in _RATE_COLUMNS else name
        )
        return (total / F.sum("n_campaigns")).alias(f"avg_{name}")

    return (
        subtotals.filter(F.col("n_campaigns") > 0)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("n_campaigns").alias("total_campaigns"),
            *map(build_avg_expr, ("conversion_rate", "engagement_score", "roi")),
            *[F.sum(name).alias(f"total_{name}") for name in ("clicks", "impressions")],
        )
    )
