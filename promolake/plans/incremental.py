"""Incremental loads that apply a new export without rebuilding the warehouse.

Facts support three load strategies, each partitioned to avoid rewriting most files:
upsert by campaign, overwrite month partitions, and append new campaigns. Each commits
atomically and is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.measures import has_valid_measures
from promolake.functions.periods import month_start
from promolake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    lookup_join,
)
from promolake.operators.members import find_unknown_categories
from promolake.operators.ordering import with_running_total
from promolake.operators.partitions import partition_filter, get_partition_values
from promolake.plans.cleaning import clean, clean_without_dedup
from promolake.plans.monthly_marts import BY_CHANNEL
from promolake.plans.staging import read_star
from promolake.plans.star import fact_rows
from promolake.schema import FACT_SCHEMA
from promolake.session import checkpoint_reliably
from promolake.sources import inputs
from promolake.sources.buckets import bucketed_table, campaign_bucket
from promolake.sources.warehouse import DETAIL_SALT_BUCKETS, Table, Warehouse

FACTS_BY_CAMPAIGN = bucketed_table("facts_by_campaign", "star")
FACTS_BY_MONTH = Table(
    "facts_by_month", "star", ("month_date",), lanes=DETAIL_SALT_BUCKETS
)
FACTS_BY_LOAD = Table(
    "facts_by_load", "star", ("load_no", "month_date"), lanes=DETAIL_SALT_BUCKETS
)
INCREMENTAL_MEMBERS = Table("growing_members", "star")
STORED_CHANNEL_MART = Table("stored_channel_mart", "marts", ("month_date",))
FACTS_WITHOUT_ID = Table("facts_without_id", "quarantine")
FACTS_WITHOUT_DATE = Table("facts_without_date", "quarantine")

DEDUP_ORDER_COLUMNS = (
    "date",
    "impressions",
    *[
        name
        for name in FACT_SCHEMA
        if name not in ("campaign_id", "date", "impressions")
    ],
)


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return each campaign's latest row by date, breaking ties by highest impressions, then other columns in order."""
    latest = facts.groupBy("campaign_id").agg(
        F.max(F.struct(*DEDUP_ORDER_COLUMNS)).alias("newest")
    )
    return latest.select("campaign_id", "newest.*").select(*FACT_SCHEMA)


def upsert_facts(
    warehouse: Warehouse, initial_facts: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Upsert each incoming campaign's latest row in place of its existing rows, rewriting only affected buckets.

    Returns the full table with the action taken on each row: 'updated', 'inserted' or 'kept'.
    `initial_facts` seeds the table on first use. Incoming rows with a null campaign id are quarantined.
    """
    existing = warehouse.ensure(
        FACTS_BY_CAMPAIGN,
        initial_facts.withColumns(
            {"action": F.lit("kept"), "campaign_bucket": campaign_bucket()}
        ),
    )
    has_id = F.col("campaign_id").isNotNull()
    quarantine_rows(warehouse, FACTS_WITHOUT_ID, incoming.filter(~has_id))

    latest = checkpoint_reliably(
        get_latest_facts(incoming.filter(has_id)).withColumn(
            "campaign_bucket", campaign_bucket()
        )
    )
    in_affected_bucket = partition_filter(
        "campaign_bucket", get_partition_values(latest, "campaign_bucket")
    )
    affected_facts = existing.filter(in_affected_bucket).drop("action")
    unchanged_facts = lookup_join(
        affected_facts, latest.select("campaign_id"), ["campaign_id"], "left_anti"
    )
    existing_ids = (
        affected_facts.select("campaign_id")
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    merged = (
        latest.join(existing_ids, "campaign_id", "left")
        .fillna({"action": "inserted"})
        .unionByName(unchanged_facts.withColumn("action", F.lit("kept")))
    )
    action = F.when(in_affected_bucket, F.col("action")).otherwise("kept")
    return warehouse.replace_partitions(FACTS_BY_CAMPAIGN, merged).select(
        *FACT_SCHEMA, action.alias("action")
    )


def reload_months(
    warehouse: Warehouse, initial_facts: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Overwrite each month partition that has incoming rows.

    Returns every stored month with its totals and origin: 'replaced', 'added' or 'untouched'.
    `initial_facts` seeds the table on first use. Incoming rows with a null date are quarantined.
    """
    warehouse.ensure(FACTS_BY_MONTH, _with_month(initial_facts))
    has_date = F.col("date").isNotNull()
    quarantine_rows(warehouse, FACTS_WITHOUT_DATE, incoming.filter(~has_date))

    partitions_before = warehouse.version(FACTS_BY_MONTH).partitions
    facts = warehouse.replace_partitions(
        FACTS_BY_MONTH, _with_month(incoming.filter(has_date))
    )
    partitions_after = warehouse.version(FACTS_BY_MONTH).partitions

    partition = F.concat(F.lit("month_date="), F.col("month_date").cast("string"))
    origin = (
        F.when(
            partition.isin(
                [name for name in partitions_after if name not in partitions_before]
            ),
            "added",
        )
        .when(
            partition.isin(
                [
                    name
                    for name in partitions_before
                    if partitions_before[name] != partitions_after[name]
                ]
            ),
            "replaced",
        )
        .otherwise("untouched")
    )
    # Aggregate separately, or the distinct count would shuffle the sums per campaign id. Both have one row per month.
    by_month = facts.groupBy("month_date")
    campaign_counts = by_month.agg(F.count_distinct("campaign_id").alias("n_campaigns"))
    sums = by_month.agg(
        F.count("*").alias("n_rows"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("acquisition_cost").alias("total_cost"),
    )
    totals = join_null_safe(campaign_counts, F.broadcast(sums), ["month_date"])
    return totals.select(
        "month_date",
        origin.alias("origin"),
        "n_rows",
        "n_campaigns",
        "total_clicks",
        "total_cost",
    )


def filter_new_campaigns(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows whose campaign id is non-null and not in `existing`.

    Ids above the high-water mark (the maximum existing id) are new and need no join. The rest are compared
    by id alone, so full rows are joined only to late-arriving ids, regardless of the existing table's size.
    """
    campaign_id = F.col("campaign_id")
    max_id = existing.agg(F.max(campaign_id)).first()[0]
    if max_id is None:
        return incoming.filter(campaign_id.isNotNull())

    late_candidates = incoming.filter(campaign_id <= max_id)
    late_ids = checkpoint_reliably(_find_new_campaign_ids(late_candidates, existing))
    if not fits_broadcast(late_ids):
        # Checkpoint because a salted join reads its input twice.
        late_candidates = checkpoint_reliably(late_candidates)
    return incoming.filter(campaign_id > max_id).union(
        lookup_join(late_candidates, late_ids, ["campaign_id"], "left_semi")
    )


def append_new_campaigns(
    warehouse: Warehouse,
    initial_facts: DataFrame,
    members: DataFrame,
    incoming: DataFrame,
) -> DataFrame:
    """Append facts for new campaigns, and recompute the channel mart for the affected months.

    Returns the stored mart, with `refreshed` true for those months. The mart is written first: if the
    job fails between the writes, the next run still treats the facts as new and completes both.
    """
    existing = warehouse.ensure(
        FACTS_BY_LOAD, _with_month(initial_facts).withColumn("load_no", F.lit(0))
    )
    mart = warehouse.ensure(
        STORED_CHANNEL_MART, BY_CHANNEL.compute(existing.select(*FACT_SCHEMA), members)
    )

    new_facts = checkpoint_reliably(
        _with_month(filter_new_campaigns(incoming, existing))
    )
    months = get_partition_values(new_facts, "month_date")
    is_refreshed = partition_filter("month_date", months)
    if months:
        affected_facts = (
            existing.filter(is_refreshed)
            .select(*FACT_SCHEMA)
            .union(new_facts.select(*FACT_SCHEMA))
        )
        mart = warehouse.replace_partitions(
            STORED_CHANNEL_MART, BY_CHANNEL.compute(affected_facts, members)
        )
        load_no = int(warehouse.version(FACTS_BY_LOAD).label or 0) + 1
        warehouse.replace_partitions(
            FACTS_BY_LOAD,
            new_facts.withColumn("load_no", F.lit(load_no)),
            label=str(load_no),
        )
    return mart.select(
        *BY_CHANNEL.keys, *BY_CHANNEL.measures, is_refreshed.alias("refreshed")
    )


def add_members(
    warehouse: Warehouse, initial_members: DataFrame, records: DataFrame
) -> DataFrame:
    """Assign each new category in the valid records the next surrogate key of its dimension.

    Returns all members, with `is_new` true for those added by this load. Existing ids never change.
    """
    members = (
        warehouse.read(INCREMENTAL_MEMBERS).drop("is_new")
        if warehouse.exists(INCREMENTAL_MEMBERS)
        else initial_members
    )
    new_categories = find_unknown_categories(
        records.filter(has_valid_measures()), members
    ).select("dimension", "value")
    max_ids = members.groupBy("dimension").agg(F.max("member_id").alias("last_id"))
    new_members = (
        with_running_total(new_categories, ["dimension"], ["value"], F.lit(1))
        .join(broadcast_if_small(max_ids), "dimension", "left")
        .select(
            "dimension",
            (F.zeroifnull("last_id") + F.col("running_total")).alias("member_id"),
            F.col("value").alias("member_name"),
            F.lit(True).alias("is_new"),
        )
    )
    return warehouse.replace(
        INCREMENTAL_MEMBERS,
        members.withColumn("is_new", F.lit(False)).unionByName(new_members),
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed export into a copy of the stored facts by campaign id."""
    # Duplicates do not affect which row is latest, so skip deduplication to avoid a shuffle.
    incoming = fact_rows(
        clean_without_dedup(inputs.RAW_CAMPAIGNS.read(spark, data_dir))
    )
    return upsert_facts(
        Warehouse.temporary(spark), inputs.FACTS.read(spark, data_dir), incoming
    )


def month_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the month partitions covered by the landed export in a copy of the stored facts."""
    incoming = fact_rows(clean(inputs.RAW_CAMPAIGNS.read(spark, data_dir)))
    return reload_months(
        Warehouse.temporary(spark), inputs.FACTS.read(spark, data_dir), incoming
    )


def monthly_mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed export's new campaigns to a copy of the stored facts, and refresh the channel mart."""
    incoming = fact_rows(clean(inputs.RAW_CAMPAIGNS.read(spark, data_dir)))
    return append_new_campaigns(
        Warehouse.temporary(spark), *read_star(spark, data_dir), incoming
    )


def dimension_add_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed export's new categories to a copy of the stored dimension members."""
    members = inputs.MEMBERS.read(spark, data_dir)
    records = inputs.RAW_CAMPAIGNS.read(spark, data_dir)
    return add_members(Warehouse.temporary(spark), members, records)


def quarantine_rows(
    warehouse: Warehouse, quarantine_table: Table, invalid_rows: DataFrame
) -> None:
    """Append rows to a quarantine table. Batches are keyed by content hash, so reruns are idempotent."""
    invalid_rows = checkpoint_reliably(invalid_rows)
    content_hash = invalid_rows.agg(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))
    ).first()[0]
    warehouse.append(quarantine_table, invalid_rows, f"rows-{content_hash or 0}")


def _find_new_campaign_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return campaign ids found only in `incoming`. Uses one aggregation, as an anti join would also sort both sides."""
    # Selecting distinct ids lets Catalyst eliminate any upstream full-row deduplication.
    incoming_ids = (
        incoming.select("campaign_id").distinct().withColumn("is_stored", F.lit(False))
    )
    all_ids = incoming_ids.union(existing.select("campaign_id", F.lit(True)))
    flagged_ids = all_ids.groupBy("campaign_id").agg(
        F.max("is_stored").alias("is_stored")
    )
    return flagged_ids.filter(~F.col("is_stored")).select("campaign_id")


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month_date", month_start("date"))
