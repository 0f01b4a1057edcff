"""Test that streaming table contents are independent of batch boundaries, message order, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from promolake import jobs
from promolake.plans.staging import read_star
from promolake.run import Run
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse
from promolake.streaming import (
    campaign_activity,
    feed_monitors,
    live_warehouse,
    topic_health,
)
from promolake.streaming.sinks import run_streams
from tests import awkward
from tests.helpers import (
    CLUSTER_LIKE_SETTINGS,
    ONE_FILE_PER_BATCH,
    assert_same_rows,
    get_expected_result,
    read_input_rows,
    to_local_path,
    delete_last_commits,
    create_warehouse,
    reopen_warehouse,
    settings,
    run_cases_concurrently,
)

JOBS = {
    "stream_clean_campaigns": (
        live_warehouse.cleaning_job,
        live_warehouse.LIVE_CLEANED,
    ),
    "stream_fact_upsert": (live_warehouse.fact_upsert_job, live_warehouse.LIVE_FACTS),
    "stream_monthly_channel_mart": (
        live_warehouse.channel_mart_job,
        live_warehouse.LIVE_CHANNEL_MART,
    ),
    "stream_hourly_activity": (
        feed_monitors.hourly_activity_job,
        feed_monitors.HOURLY_ACTIVITY,
    ),
    "stream_quality_alerts": (
        feed_monitors.quality_alerts_job,
        feed_monitors.QUALITY_ALERTS,
    ),
    "stream_click_growth": (
        campaign_activity.click_growth_job,
        campaign_activity.CLICK_GROWTH,
    ),
    "stream_update_bursts": (
        campaign_activity.update_bursts_job,
        campaign_activity.UPDATE_BURSTS,
    ),
    "stream_delivery_report": (
        topic_health.delivery_report_job,
        topic_health.DELIVERY_REPORT,
    ),
}


def assert_table_matches_expected(
    warehouse: Warehouse, name: str, data_dir: str
) -> None:
    expected = get_expected_result(name, data_dir)
    assert_same_rows(
        warehouse.read(JOBS[name][1]).select(*expected.column_names), expected
    )


@pytest.fixture(scope="module")
def after_replays(request, spark, awkward_dir, tmp_path_factory):
    """Return each job's warehouse after unevenly sized batches, with a restart and a replay after each one."""

    def run_job(name: str) -> Warehouse:
        folder = base_dir / name
        warehouse = create_warehouse(spark, folder / "warehouse")
        source = (
            inputs.TOPIC_RECORDS
            if name == "stream_delivery_report"
            else inputs.MESSAGES
        )
        star_tables = (
            read_star(spark, awkward_dir) if name == "stream_fact_upsert" else ()
        )
        rows = read_input_rows(source, awkward_dir)
        for batch_no, batch in enumerate([rows[:150], rows[150:155], rows[155:], []]):
            awkward.write_file(folder, source.name, f"arrival-{batch_no}", batch)
            run_streams(
                JOBS[name][0](
                    reopen_warehouse(warehouse),
                    source.stream(spark, str(folder)),
                    *star_tables,
                )
            )
            delete_last_commits(warehouse)
        return warehouse

    base_dir = tmp_path_factory.mktemp("live")
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_input_with_restarts_and_replays(
    after_replays, awkward_dir, name
):
    assert_table_matches_expected(after_replays[name].result(), name, awkward_dir)


@pytest.fixture(scope="module")
def after_ten_more(request, spark, medium_dir, tmp_path_factory):
    """Load the last ten messages after compaction; return each job's warehouse and the row count written for them."""

    def run_job(name: str) -> tuple[Warehouse, int]:
        folder = base_dir / name
        warehouse = create_warehouse(spark, folder / "warehouse")
        star_tables = (
            read_star(spark, medium_dir) if name == "stream_fact_upsert" else ()
        )

        def process_and_count_written_rows(batch: list[dict]) -> int:
            existing_files = set(to_local_path(warehouse.base).rglob("*.parquet"))
            awkward.write_file(
                folder, inputs.MESSAGES.name, f"arrival-of-{len(batch)}", batch
            )
            run_streams(
                JOBS[name][0](
                    warehouse, inputs.MESSAGES.stream(spark, str(folder)), *star_tables
                )
            )
            new_files = (
                set(to_local_path(warehouse.base).rglob("*.parquet")) - existing_files
            )
            return sum(
                pq.read_metadata(path).num_rows
                for path in new_files
                if not aggregate_tables & set(path.parts)
            )

        assert process_and_count_written_rows(rows[:-10]) > 500
        jobs.compact(Run(warehouse))
        return warehouse, process_and_count_written_rows(rows[-10:])

    base_dir = tmp_path_factory.mktemp("live")
    rows = read_input_rows(inputs.MESSAGES, medium_dir)
    aggregate_tables = {
        live_warehouse.CHANNEL_SUBTOTALS.name,
        live_warehouse.LIVE_CHANNEL_MART.name,
    }
    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize(
    "name",
    [
        "stream_clean_campaigns",
        "stream_fact_upsert",
        "stream_monthly_channel_mart",
        "stream_click_growth",
        "stream_update_bursts",
    ],
)
def test_ten_messages_write_at_most_ten_rows_to_large_table(
    after_ten_more, medium_dir, name
):
    warehouse, n_written = after_ten_more[name].result()
    assert 0 < n_written <= 10
    assert_table_matches_expected(warehouse, name, medium_dir)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_do_not_use_state_store(after_replays, name):
    assert not list(
        to_local_path(after_replays[name].result().base).glob("checkpoints/*/state")
    )


@pytest.mark.parametrize(
    "name, write, table",
    [
        ("stream_hourly_activity", "append", feed_monitors.SEEN_REPORTS),
        (
            "stream_monthly_channel_mart",
            "replace_partitions",
            live_warehouse.CHANNEL_SUBTOTALS,
        ),
        ("stream_monthly_channel_mart", "append", live_warehouse.CHANNEL_REPORTS),
    ],
)
def test_recovers_from_partially_written_batch(
    spark, warehouse, awkward_dir, monkeypatch, name, write, table
):
    messages = inputs.MESSAGES.stream(spark, awkward_dir, ONE_FILE_PER_BATCH)
    original_write = getattr(Warehouse, write)

    def fail_on_second_write(self, target_table, *args):
        if target_table is table and self.exists(table):
            raise InterruptedError
        return original_write(self, target_table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, write, fail_on_second_write)
        run_streams(JOBS[name][0](warehouse, messages))
    assert not spark.streams.active
    run_streams(JOBS[name][0](warehouse, messages))
    assert_table_matches_expected(warehouse, name, awkward_dir)


def test_processing_time_trigger_picks_up_new_files(
    spark, warehouse, awkward_dir, tmp_path
):
    def write_file_atomically(name: str, rows: list[dict]) -> None:
        awkward.write_file(tmp_path, inputs.MESSAGES.name, f"_{name}", rows)
        (hidden_file,) = tmp_path.glob(f"*/_{name}.parquet")
        hidden_file.rename(hidden_file.with_stem(name))

    rows = read_input_rows(inputs.MESSAGES, awkward_dir)
    write_file_atomically("early", rows[:300])
    job = campaign_activity.update_bursts_job(
        warehouse, inputs.MESSAGES.stream(spark, str(tmp_path))
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_streams, job, every="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_file_atomically("late", rows[300:])
            # Wait twice: a trigger that listed the directory just before the file arrived may end the first wait.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    future.result()
    assert_table_matches_expected(warehouse, "stream_update_bursts", awkward_dir)
