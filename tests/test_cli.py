import datetime
from decimal import Decimal
from functools import partial

import pytest

from promolake import cli
from promolake.dimensions import DIMENSIONS
from promolake.jobs import JOBS
from promolake.plans import cleaning
from promolake.plans.monthly_marts import BY_CHANNEL
from promolake.schema import MEASURES
from promolake.sources import inputs
from promolake.sources.small_files import list_table_files
from promolake.sources.topics import SERVERS_SETTING
from promolake.streaming import archive, consumer, live_warehouse
from tests import awkward
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    get_expected_result,
    read_input_rows,
    create_warehouse,
    settings,
    run_cases_concurrently,
    write_delivery_files,
)

PIPELINE_COMMANDS = {
    "batch": [
        "ingest-csv",
        "clean",
        "build-star",
        "build-campaign-marts",
        "build-monthly-marts",
    ],
    "stream": ["publish", "drain"],
}
MAINTENANCE_COMMANDS = {"merge-files", "compact", "list-superseded"}
SEPARATELY_TESTED_COMMANDS = {
    "run-batch",
    "run-stream",
    "check-star",
    "archive-messages",
}.union(MAINTENANCE_COMMANDS, *PIPELINE_COMMANDS.values())
PREREQUISITES = {
    "build-dictionary": "run-batch",
    "score-calls": "train-deposit-model",
    "predict-returns": "train-campaign-models",
    "score-messages": "train-campaign-models",
}


def command(warehouse, *words: str) -> int:
    return cli.main(
        [*words, "--warehouse", warehouse.base, "--database", warehouse.database]
    )


@pytest.fixture
def run(warehouse):
    return partial(command, warehouse)


@pytest.fixture
def deliveries(small_dir, tmp_path):
    return write_delivery_files(small_dir, tmp_path / "deliveries")


@pytest.mark.parametrize("jobs", [["run-batch"], PIPELINE_COMMANDS["batch"]])
def test_batch_pipeline_end_to_end(run, warehouse, deliveries, small_dir, jobs):
    assert [run(job, "--deliveries", deliveries) for job in jobs] == [0] * len(jobs)
    assert_same_rows(
        BY_CHANNEL.published(warehouse),
        get_expected_result("batch_end_to_end", small_dir),
    )


@pytest.mark.parametrize("jobs", [["run-stream"], PIPELINE_COMMANDS["stream"]])
def test_streaming_pipeline_end_to_end(run, warehouse, deliveries, small_dir, jobs):
    assert [run(job, "--deliveries", deliveries) for job in jobs] == [0] * len(jobs)
    assert_same_rows(
        consumer.read_drained_records(warehouse),
        get_expected_result("stream_end_to_end", small_dir),
    )


@pytest.fixture(scope="module")
def tables_added(request, spark, small_dir, tmp_path_factory):
    """Run each job in a fresh warehouse and count the rows in every table it creates."""

    def run_job(name: str) -> list[int]:
        warehouse = create_warehouse(spark, base_dir / name)

        def list_tables() -> set[str]:
            catalog_rows = spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
            return {row.tableName for row in catalog_rows if not row.isTemporary}

        if name in PREREQUISITES:
            assert command(warehouse, PREREQUISITES[name], "--data", small_dir) == 0
        tables_before = list_tables()
        assert command(warehouse, name, "--data", small_dir) == 0
        return [
            spark.table(warehouse.qualified(table)).count()
            for table in list_tables() - tables_before
        ]

    base_dir = tmp_path_factory.mktemp("jobs")
    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in SEPARATELY_TESTED_COMMANDS]
)
def test_job_creates_a_non_empty_table(tables_added, name):
    assert any(tables_added[name].result())


def test_clean_combines_batch_and_streaming_sources(run, warehouse, small_dir):
    assert (
        run("land-export", "--data", small_dir)
        == run("drain", "--data", small_dir)
        == 0
    )
    assert run("clean", "--landed", "landed_export", "drained_campaigns") == 0
    n_streamed = cleaning.clean(consumer.read_drained_records(warehouse)).count()
    n_exported = get_expected_result("clean_campaigns", small_dir).num_rows
    assert (
        n_streamed
        and warehouse.read(cleaning.CLEANED_CAMPAIGNS).count()
        == n_exported + n_streamed
    )


def test_new_channel_propagates_to_marts_without_star_rebuild(
    run, warehouse, tmp_path, capsys
):
    def land_export(week: str, *records: tuple[int, str, int]) -> None:
        defaults = {
            "conversion_rate": 0.1,
            "roi": 1.0,
            "impressions": 9,
            "engagement_score": 5,
            "date": "2024-05-06",
        }
        rows = [
            dict(zip(("campaign_id", "channel_used", "clicks"), record), **defaults)
            for record in records
        ]
        assert (
            run(
                "land-export",
                "--data",
                awkward.write_tables(tmp_path / week, {"campaigns_raw": rows}),
            )
            == 0
        )

    source_args = ("--landed", "landed_export")
    land_export("first", (1, "Email", 10), (2, "Email", 20))
    assert run("clean", *source_args) == run("build-star") == 0
    land_export("second", (2, "Email", 25), (3, "Podcast", 7), (4, "Website", 1))
    assert (
        run("add-members", *source_args)
        == run("upsert-facts", *source_args, "--growing-members")
        == 0
    )
    assert (
        run("build-monthly-marts", "--growing-members", "--facts", "facts_by_campaign")
        == 0
    )
    mart = BY_CHANNEL.published(warehouse).select(
        "channel_type", "total_campaigns", "total_clicks"
    )
    assert_same_rows(mart, [("Email", 2, 35), ("podcast", 1, 7), ("Website", 1, 1)])

    assert run("compact") == run("list-superseded") == 0
    superseded_paths = [
        path.removeprefix(warehouse.base) for path in capsys.readouterr().out.split()
    ]
    assert superseded_paths == [
        "/raw/landed_export/v000001",
        "/star/facts_by_campaign/v000001",
    ]


def test_merge_files_compacts_selected_or_all_tables(
    run, warehouse, small_dir, tmp_path
):
    def count_files() -> int:
        return list_table_files(warehouse, archive.MESSAGE_ARCHIVE).count()

    messages = read_input_rows(inputs.MESSAGES, small_dir)[::40]
    feed_dir = awkward.write_tables(tmp_path / "feed", {inputs.MESSAGES.name: messages})
    assert run("archive-messages", "--data", feed_dir) == 0
    assert run("merge-files", "--target-bytes", "0") == cli.BADLY_CONFIGURED
    assert (
        run("merge-files", "--tables", consumer.DRAINED_CAMPAIGNS.name) == 0
        and count_files() > 1
    )
    assert run("merge-files") == 0 and count_files() == 1
    assert warehouse.read(archive.MESSAGE_ARCHIVE).count() == len(messages)


def test_follow_messages_merges_feed_into_existing_facts(
    run, warehouse, small_dir, tmp_path
):
    assert run("clean", "--data", small_dir) == run("build-star") == 0
    message = {
        **read_input_rows(inputs.MESSAGES, small_dir)[0],
        **dict.fromkeys(MEASURES, 1),
    }
    message |= {"campaign_id": -1, "channel_used": " EMAIL"}
    feed_dir = awkward.write_tables(tmp_path / "feed", {"campaign_messages": [message]})
    assert run("follow-messages", "--data", feed_dir) == 0
    live_facts = warehouse.read(live_warehouse.LIVE_FACTS)
    assert (
        live_facts.count()
        == get_expected_result("fact_marketing", small_dir).num_rows + 1
    )
    assert_same_rows(
        live_facts.filter("message_id IS NOT NULL").select("campaign_id", "channel_id"),
        [(-1, 5)],
    )


def test_exit_code_reflects_data_quality_results(run, awkward_dir, tmp_path):
    fact = {dimension.id_column: 1 for dimension in DIMENSIONS}
    fact |= {
        "campaign_id": 1,
        "date": datetime.date(2024, 1, 1),
        "acquisition_cost": Decimal(1),
    }
    members = [
        {"dimension": dim.name, "member_id": 1, "member_name": dim.listed[0]}
        for dim in DIMENSIONS
    ]
    valid_dir = awkward.write_tables(
        tmp_path / "sound", {"campaign_facts": [fact], "dimension_members": members}
    )
    assert run("check-star", "--data", valid_dir) == 0
    assert run("check-star", "--data", awkward_dir) == cli.TESTS_FAILED


def test_missing_inputs_are_reported(run, caplog):
    assert (
        run("clean")
        == run("build-history")
        == cli.main(["clean"])
        == cli.BADLY_CONFIGURED
    )
    assert (
        "landed_campaigns has not been loaded" in caplog.text
        and "campaign_messages.parquet" in caplog.text
    )


def test_broker_without_schema_registry_is_a_config_error(spark, run, caplog):
    with settings(spark, {SERVERS_SETTING: "broker.invalid:9092"}):
        assert run("drain") == cli.BADLY_CONFIGURED
    assert "schemaRegistryUrl is not" in caplog.text


def test_nonexistent_data_dir_is_a_config_error(run, tmp_path, caplog):
    assert run("clean", "--data", str(tmp_path / "nowhere")) == cli.BADLY_CONFIGURED
    assert "nowhere doesn't exist" in caplog.text


def test_query_prints_or_writes_results(spark, small_dir, tmp_path, capsys):
    assert cli.main(["query", "dq_unique", "--data", small_dir]) == 0
    assert "n_versions" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "dq_unique",
                "--data",
                small_dir,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        get_expected_result("dq_unique", small_dir),
    )


def test_query_accepts_parameters(spark, small_dir, tmp_path):
    filter_args = [
        "--company",
        "NexGen Systems",
        "--channel",
        "YouTube",
        "--first-day",
        "2022-06-01",
    ]
    assert (
        cli.main(
            [
                "query",
                "campaign_drill_through",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
                *filter_args,
            ]
        )
        == 0
    )
    expected = query_duckdb(
        small_dir,
        """SELECT campaign_id, date FROM campaign_facts
           WHERE company_id = 2 AND channel_id = 2 AND date BETWEEN '2022-06-01' AND '2023-03-31'""",
    )
    assert expected.num_rows
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select("campaign_id", "date"), expected
    )
