"""Tests for batch job side effects: table writes, logging and failure recovery."""

import csv
import itertools
import logging

import pyarrow.parquet as pq
import pytest

from promolake.operators.members import build_seed_members
from promolake.plans import (
    batch_run,
    campaign_marts,
    cleaning,
    exports,
    incremental,
    ingest,
    monthly_marts,
    star,
)
from promolake.plans.staging import MONTHLY_MART_COLUMNS, read_star
from promolake.quality.suites import TEST_RESULTS
from promolake.queries import all_queries
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    get_expected_result,
    to_local_path,
    reopen_warehouse,
)


@pytest.fixture
def incoming(spark, awkward_dir):
    return star.fact_rows(cleaning.clean(inputs.RAW_CAMPAIGNS.read(spark, awkward_dir)))


def stop(*_):
    raise InterruptedError


def test_cleaning_logs_null_counts_and_schema(spark, warehouse, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "promolake"):
        cleaning.run_cleaning(warehouse, inputs.RAW_CAMPAIGNS.read(spark, awkward_dir))
    assert (
        str(get_expected_result("null_census", awkward_dir).to_pylist()[0])
        in caplog.text
    )
    assert "acquisition_cost: decimal(18,2)" in caplog.text


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, warehouse, small_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_run, "rebuild_star", stop)
        batch_run.run_batch(
            warehouse, lambda: inputs.DELIVERY_LINES.read(spark, small_dir), "week-1"
        )
    assert not warehouse.exists(TEST_RESULTS) and not warehouse.exists(
        campaign_marts.PERFORMANCE_BY_MONTH
    )

    reopened = reopen_warehouse(warehouse)
    batch_run.run_batch(reopened, stop, "week-1")
    assert not reopened.superseded(ingest.INGESTED_LINES) and not reopened.superseded(
        cleaning.CLEANED_CAMPAIGNS
    )
    assert_same_rows(
        monthly_marts.BY_CHANNEL.published(reopened),
        get_expected_result("batch_end_to_end", small_dir),
    )
    assert reopened.read(TEST_RESULTS).count() == 39
    for mart in (*campaign_marts.CAMPAIGN_MARTS, *monthly_marts.MONTHLY_MARTS):
        assert spark.catalog.getTable(reopened.qualified(mart.name)).tableType == "VIEW"
        assert not mart.published(reopened).isEmpty()


def test_next_run_id_resumes_only_incomplete_runs(
    spark, warehouse, small_dir, monkeypatch
):
    def run_next_batch() -> str:
        run_id = batch_run.next_run_id(warehouse)
        batch_run.run_batch(
            warehouse, lambda: inputs.DELIVERY_LINES.read(spark, small_dir), run_id
        )
        return run_id

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(batch_run, "run_cleaning", stop)
        run_next_batch()
    assert run_next_batch() == "run-1" and batch_run.next_run_id(warehouse) == "run-2"


def test_rejects_path_traversal_in_run_id(warehouse):
    with pytest.raises(ValueError, match="run id"):
        batch_run.run_batch(warehouse, stop, "../elsewhere")


@pytest.mark.parametrize(
    "name, sort_key",
    [
        ("dim_channel", lambda row: (row.channel_id is None, row.channel_id or 0)),
        ("fact_marketing", lambda row: (row.campaign_id is None, row.campaign_id or 0)),
        (
            "subs_by_location_language",
            lambda row: (row.month_date is None, str(row.month_date)),
        ),
        ("marketing_campaign_overview", lambda row: (-row[3], -row[4])),
        ("time_based_campaign_insights", lambda row: (-row[2], -row[3])),
    ],
)
def test_query_results_are_sorted(spark, as_on_a_cluster, awkward_dir, name, sort_key):
    keys = [sort_key(row) for row in all_queries()[name](spark, awkward_dir).collect()]
    assert keys == sorted(keys)


def test_distinct_campaign_count_is_exact_across_bitmap_word_boundaries(spark):
    ids = [
        *range(-130, 131),
        2**63 - 1,
        2**63 - 64,
        -(2**63),
        -(2**63) + 63,
        2**32,
        2**38,
    ]
    rows = [(campaign_id, 15) for campaign_id in ids * 2] + [(None, 15), (None, 30)]
    facts = create_local_dataframe(
        spark, rows, "campaign_id bigint, duration int"
    ).unionByName(
        create_local_dataframe(spark, [], inputs.FACTS.ddl), allowMissingColumns=True
    )
    mart = monthly_marts.BY_DURATION.compute(facts, build_seed_members(spark))
    assert_same_rows(
        mart.select("duration_bucket", "total_campaigns"),
        [("Short", len(ids)), ("Medium", 0)],
    )


def test_upsert_is_idempotent_and_rewrites_only_affected_buckets(
    spark, warehouse, awkward_dir, incoming
):
    facts = inputs.FACTS.read(spark, awkward_dir)
    files_before = set(
        incremental.upsert_facts(warehouse, facts, incoming).inputFiles()
    )
    assert (
        warehouse.read(incremental.FACTS_WITHOUT_ID).count()
        == incoming.filter("campaign_id IS NULL").count()
        > 0
    )

    rerun_df = incremental.upsert_facts(
        reopen_warehouse(warehouse), facts, incoming.filter("campaign_id = 1000")
    )
    assert_same_rows(
        rerun_df.drop("action"),
        get_expected_result("fact_upsert", awkward_dir).drop_columns("action"),
    )
    assert_same_rows(
        rerun_df.filter("action <> 'kept'").select("campaign_id", "action"),
        [(1000, "updated")],
    )
    assert all(
        "campaign_bucket=0/" in path
        for path in set(rerun_df.inputFiles()) - files_before
    )
    assert (
        warehouse.read(incremental.FACTS_WITHOUT_ID).count()
        == incoming.filter("campaign_id IS NULL").count()
    )


def test_upsert_interrupted_at_any_catalog_statement_leaves_table_and_view_readable(
    spark, warehouse, monkeypatch
):
    def upsert(clicks: int) -> None:
        facts = create_local_dataframe(
            spark, [(1, clicks), (2**40, clicks)], "campaign_id bigint, clicks int"
        )
        facts = create_local_dataframe(spark, [], inputs.FACTS.ddl).unionByName(
            facts, allowMissingColumns=True
        )
        incremental.upsert_facts(warehouse, facts, facts)

    upsert(0)
    table = warehouse.refresh(incremental.FACTS_BY_CAMPAIGN)
    original_sql = spark.sql
    view = warehouse.publish_view("all_clicks", f"SELECT clicks FROM {table}")
    for fail_at in itertools.count(1):
        call_counter = itertools.count(1)
        monkeypatch.setattr(
            spark,
            "sql",
            lambda statement: (
                stop() if next(call_counter) == fail_at else original_sql(statement)
            ),
        )
        try:
            upsert(fail_at)
            break
        except InterruptedError:
            for name in (table, view):
                first_row, second_row = spark.table(name).select("clicks").collect()
                assert first_row == second_row
    assert fail_at > 3
    assert_same_rows(spark.table(view), [(fail_at,), (fail_at,)])


def test_month_reload_is_idempotent(spark, warehouse, awkward_dir, incoming):
    facts = inputs.FACTS.read(spark, awkward_dir)
    incremental.reload_months(warehouse, facts, incoming)
    monthly_totals = incremental.reload_months(warehouse, facts, incoming)
    expected = get_expected_result("month_partition_reload", awkward_dir)
    assert_same_rows(monthly_totals.drop("origin"), expected.drop_columns("origin"))
    initial_load_files = [
        path for path in monthly_totals.inputFiles() if "/v000001/" in path
    ]
    assert (
        len(initial_load_files) == expected["origin"].to_pylist().count("untouched") > 0
    )
    assert (
        warehouse.read(incremental.FACTS_WITHOUT_DATE).count()
        == incoming.filter("date IS NULL").count()
        > 0
    )


def test_append_interrupted_after_mart_refresh_is_applied_exactly_once(
    spark, warehouse, awkward_dir, incoming, monkeypatch
):
    facts, members = read_star(spark, awkward_dir)
    replace_partitions = Warehouse.replace_partitions

    def fail_on_fact_write(self, table, *args, **kwargs):
        return (
            stop()
            if table is incremental.FACTS_BY_LOAD
            else replace_partitions(self, table, *args, **kwargs)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_partitions", fail_on_fact_write)
        incremental.append_new_campaigns(warehouse, facts, members, incoming)

    expected = get_expected_result("monthly_mart_incremental_refresh", awkward_dir)
    assert_same_rows(
        incremental.append_new_campaigns(warehouse, facts, members, incoming), expected
    )
    n_facts = warehouse.read(incremental.FACTS_BY_LOAD).count()
    rerun_df = incremental.append_new_campaigns(warehouse, facts, members, incoming)
    assert_same_rows(
        rerun_df.filter("NOT refreshed").drop("refreshed"),
        expected.drop_columns("refreshed"),
    )
    assert warehouse.read(incremental.FACTS_BY_LOAD).count() == n_facts > facts.count()


def test_add_members_is_idempotent(spark, warehouse, awkward_dir):
    members = inputs.MEMBERS.read(spark, awkward_dir)
    records = inputs.RAW_CAMPAIGNS.read(spark, awkward_dir)
    incremental.add_members(warehouse, members, records)
    rerun_df = incremental.add_members(warehouse, members, records)
    assert rerun_df.filter("is_new").isEmpty()
    assert_same_rows(
        rerun_df.drop("is_new"),
        get_expected_result("dimension_add_members", awkward_dir).drop_columns(
            "is_new"
        ),
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_readable_by_stdlib_csv_reader(
    spark, warehouse, awkward_dir, single_file
):
    exports.export_staged_facts(warehouse, *read_star(spark, awkward_dir), single_file)
    paths = list(
        to_local_path(warehouse.location(exports.STAGED_FACTS_CSV)).glob("*.csv")
    )
    assert (len(paths) == 1) == single_file
    locations = []
    for path in paths:
        with open(path, encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file, strict=True)
            assert tuple(reader.fieldnames) == MONTHLY_MART_COLUMNS
            locations += [row["location"] for row in reader]
    expected = get_expected_result("csv_export", awkward_dir)["location"].to_pylist()
    assert sorted(locations) == sorted(location or "" for location in expected)


def test_exported_marts_round_trip(spark, warehouse, awkward_dir):
    exports.export_marts(warehouse, *read_star(spark, awkward_dir), single_file=True)
    for name in ("subs_by_channel", "time_based_campaign_insights"):
        exported_df = warehouse.read(exports.MART_CSV_TABLES[name])
        assert len(exported_df.inputFiles()) == 1
        assert_same_rows(exported_df, get_expected_result(name, awkward_dir))


def test_export_is_skipped_for_empty_input(spark, warehouse, empty_dir):
    assert exports.export_staged_facts(
        warehouse, *read_star(spark, empty_dir)
    ).isEmpty()
    assert not to_local_path(warehouse.root(exports.STAGED_FACTS_CSV)).exists()


def test_sorted_export_row_order_follows_file_names(
    spark, as_on_a_cluster, warehouse, awkward_dir
):
    facts = inputs.FACTS.read(spark, awkward_dir)
    assert_same_rows(
        exports.export_sorted_facts(warehouse, facts).drop("row_no"), facts.toArrow()
    )
    paths = sorted(
        to_local_path(warehouse.location(exports.SORTED_FACTS)).glob("*.parquet")
    )
    row_numbers = [
        row_number
        for path in paths
        for row_number in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(paths) > 3 and row_numbers == list(range(1, facts.count() + 1))
