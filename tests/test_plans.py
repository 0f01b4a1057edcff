"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from promolake.operators import joins
from promolake.plans import (
    campaign_marts,
    cleaning,
    history,
    ingest,
    monthly_marts,
    serving,
    star,
)
from promolake.plans.staging import (
    register_star_tables,
    publish_staged_facts,
    read_star,
)
from promolake.queries import all_queries
from promolake.schema import MEASURES
from promolake.sources import inputs
from tests.helpers import get_executed_plan, settings

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan: str, table: str) -> set[str]:
    (schema,) = re.findall(rf"FileScan .*{table}.*ReadSchema: struct<(.*)>", plan)
    return set(re.findall(r"(\w+):", schema))


def test_cleaning_pushes_down_filters_and_facts_add_no_shuffle(spark, small_dir):
    plan = get_executed_plan(
        star.fact_rows(cleaning.clean(inputs.RAW_CAMPAIGNS.read(spark, small_dir)))
    )
    assert all(f"GreaterThanOrEqual({name},0" in plan for name in MEASURES)
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_ingest_parses_each_line_once_without_shuffle(spark, small_dir):
    plan = get_executed_plan(
        ingest.parse_accepted_records(
            inputs.DELIVERY_LINES.read(spark, small_dir)
        ).filter("clicks > 0")
    )
    assert plan.count("from_csv(") == 1 and count_shuffles(plan) == 0


def test_validation_returns_accepted_and_rejected_lines_in_one_scan(spark, small_dir):
    plan = get_executed_plan(
        ingest.validate_lines(inputs.DELIVERY_LINES.read(spark, small_dir))
    )
    assert (
        plan.count("FileScan") == plan.count("from_csv(") == 1
        and count_shuffles(plan) == 0
    )


def test_staging_does_not_shuffle_facts(spark, small_dir):
    plan = get_executed_plan(QUERIES["stg_fact_campaign"](spark, small_dir))
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "inline_entries, n_joins", [(joins.INLINE_ENTRIES, 0), (10, 2)]
)
def test_mart_reads_only_required_columns_and_dimensions(
    spark, small_dir, monkeypatch, inline_entries, n_joins
):
    monkeypatch.setattr(joins, "INLINE_ENTRIES", inline_entries)
    plan = get_executed_plan(QUERIES["campaign_effectiveness_roi"](spark, small_dir))
    assert get_scanned_columns(plan, "campaign_facts") == {
        "campaign_type_id",
        "company_id",
        "roi",
    }
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == n_joins


def test_published_mart_prunes_unused_joins_and_subtotals(spark, warehouse, small_dir):
    monthly_marts.run_monthly_marts(
        warehouse, *register_star_tables(warehouse, small_dir)
    )
    plan = get_executed_plan(monthly_marts.BY_SEGMENT.published(warehouse))
    expected = {
        "campaign_id",
        "date",
        "customer_segment_id",
        "roi",
        "acquisition_cost",
        "clicks",
    }
    assert get_scanned_columns(plan, "campaign_facts") == expected
    assert plan.count("Join") == 1 and "rangepartitioning" not in plan


def test_month_filter_prunes_partitions(spark, warehouse, small_dir):
    facts_df = campaign_marts.write_staged_facts_by_month(
        warehouse, *read_star(spark, small_dir)
    )
    files = facts_df.filter("month_date = DATE '2023-04-01'").inputFiles()
    assert files and all("month_date=2023-04-01" in path for path in files)


@pytest.mark.parametrize(
    "name", ["top_campaigns_per_location", "dashboard_extract_sample"]
)
def test_top_n_applies_partial_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


@pytest.mark.parametrize(
    "name, unique",
    [
        ("warehouse_test_suite", ["campaign_id"]),
        ("mart_test_suite", ["campaign_id", "date"]),
    ],
)
def test_row_and_key_checks_scan_once_each_without_row_expansion(
    spark, small_dir, name, unique
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    scans = re.findall(
        r"FileScan .*DataFilters: (.*)campaign_facts.*ReadSchema: struct<(.*)>", plan
    )
    assert [len(re.findall(r"\w+:", columns)) for _, columns in scans] == [
        8,
        len(unique),
    ]
    assert "isnull(campaign_id" in scans[0][0]
    assert not re.search("stack|to_json|Expand", plan) and count_shuffles(plan) <= 3


def test_drill_through_pushes_down_id_filters(spark, small_dir):
    plan = get_executed_plan(QUERIES["campaign_drill_through"](spark, small_dir))
    (filters,) = re.findall(r"PushedFilters: \[(.*)\]", plan)
    for column in ("company_id", "channel_id"):
        assert (
            f"GreaterThanOrEqual({column},5)" in filters
            and f"LessThanOrEqual({column},5)" in filters
        )


def test_correlations_are_unpivoted_after_aggregation(spark, small_dir):
    plan = get_executed_plan(QUERIES["measure_correlations"](spark, small_dir))
    assert (
        count_shuffles(plan) == 1 and "Generate" not in plan.partition("Exchange ")[2]
    )


def test_history_shuffles_messages_twice_and_does_not_shuffle_runs(spark, small_dir):
    messages = inputs.MESSAGES.read(spark, small_dir)
    assert count_shuffles(get_executed_plan(history.find_runs_per_block(messages))) == 2
    downstream_plan, _, _ = get_executed_plan(
        history.build_version_history(messages)
    ).partition("Scan ExistingRDD")
    assert count_shuffles(downstream_plan) == 0


def test_published_views_have_no_broadcast_hints(spark, warehouse, small_dir):
    tables = register_star_tables(warehouse, small_dir)
    messages = warehouse.attach(inputs.MESSAGES, small_dir)
    for view in (
        publish_staged_facts(warehouse, *tables),
        serving.publish_serving_view(warehouse, *tables, messages),
    ):
        assert "BROADCAST" not in spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
