"""Tests for shuffle size and edge-case IDs in incremental loads. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from promolake.operators.joins import BROADCAST_LIMIT_SETTING
from promolake.plans import cleaning, incremental, star
from promolake.schema import FACT_SCHEMA
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    settings,
    get_shuffle_bytes,
)

LEAST, GREATEST = -(2**63), 2**63 - 1


def add_missing_fact_columns(df):
    """Select the fact columns, filling any missing ones with typed nulls."""
    missing_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in FACT_SCHEMA.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns).select(*FACT_SCHEMA)


def make_facts_with_ids(spark, ids):
    return add_missing_fact_columns(
        create_local_dataframe(
            spark, [(campaign_id,) for campaign_id in ids], "campaign_id bigint"
        )
    )


@pytest.fixture
def export(spark, small_dir):
    return star.fact_rows(cleaning.clean(inputs.RAW_CAMPAIGNS.read(spark, small_dir)))


@pytest.mark.parametrize(
    "setup", [{}, CLUSTER_LIKE_SETTINGS], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "stored", [[], [None], [5, 5, None, 9], [LEAST], [GREATEST]], ids=str
)
def test_filter_new_campaigns_keeps_duplicates_and_drops_null_ids(spark, setup, stored):
    incoming_ids = [None, None, LEAST, 3, 3, 5, 5, 9, 10, 10, GREATEST]
    with settings(spark, setup):
        new_facts = incremental.filter_new_campaigns(
            make_facts_with_ids(spark, incoming_ids), make_facts_with_ids(spark, stored)
        )
        assert_same_rows(
            new_facts.select("campaign_id"),
            [
                (campaign_id,)
                for campaign_id in incoming_ids
                if campaign_id not in (None, *stored)
            ],
        )


def test_filter_new_campaigns_handles_empty_export(spark):
    assert incremental.filter_new_campaigns(
        make_facts_with_ids(spark, []), make_facts_with_ids(spark, [1])
    ).isEmpty()


def test_shuffles_only_new_rows_when_stored_ids_exceed_broadcast_limit(spark, export):
    ids = sorted({row.campaign_id for row in export.collect()} - {None})
    stored_ids = ids[10 : len(ids) // 2]
    expected = export.filter(~F.col("campaign_id").isin(stored_ids))
    with settings(spark, CLUSTER_LIKE_SETTINGS | {BROADCAST_LIMIT_SETTING: "1000"}):
        new_facts = incremental.filter_new_campaigns(
            export, make_facts_with_ids(spark, stored_ids)
        )
        assert_same_rows(new_facts, expected.toArrow())
        assert get_shuffle_bytes(new_facts) == get_shuffle_bytes(expected)


def test_salted_join_scans_export_only_once(spark, as_on_a_cluster, export):
    new_facts = incremental.filter_new_campaigns(
        export, make_facts_with_ids(spark, [GREATEST])
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_executed_plan(new_facts).count("FileScan") == 1


def test_monthly_totals_are_not_shuffled_per_campaign(warehouse, export):
    monthly_totals = incremental.reload_months(warehouse, export, export)
    distinct_keys = (
        warehouse.read(incremental.FACTS_BY_MONTH)
        .select("month_date", "campaign_id")
        .distinct()
    )
    assert get_shuffle_bytes(monthly_totals) < 1.2 * get_shuffle_bytes(distinct_keys)


def test_monthly_totals_include_duplicates_and_null_month(spark, warehouse):
    def make_facts(*rows):
        return add_missing_fact_columns(
            create_local_dataframe(
                spark, rows, "campaign_id bigint, clicks int, date date"
            )
        )

    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    stored = make_facts((1, 2, None), (1, 2, None), (2, 9, may), (None, None, june))
    incoming = make_facts(
        (3, 1, may), (3, 1, may), (None, 5, may), (3, None, july), (4, 7, None)
    )
    incoming = incoming.withColumn(
        "acquisition_cost", F.lit(1.5).cast(FACT_SCHEMA["acquisition_cost"])
    )
    expected = [
        (None, "untouched", 2, 1, 4, None),
        (may, "replaced", 3, 1, 7, Decimal("4.50")),
        (june, "untouched", 1, 0, None, None),
        (july, "added", 1, 1, None, Decimal("1.50")),
    ]
    assert_same_rows(incremental.reload_months(warehouse, stored, incoming), expected)


def test_reload_months_handles_empty_source_and_target(spark, warehouse):
    assert incremental.reload_months(
        warehouse, make_facts_with_ids(spark, []), make_facts_with_ids(spark, [])
    ).isEmpty()
