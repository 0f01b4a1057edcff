"""Job entry points for the scheduler. Each job runs against a single persistent warehouse.

A job's CLI name is its function name with underscores replaced by hyphens.
"""

from collections.abc import Callable

from promolake.analytics import dashboard, locations
from promolake.models import campaign_return, deposit_propensity, forecast
from promolake.plans import (
    batch_run,
    campaign_marts,
    cleaning,
    dictionary,
    exports,
    header_ingest,
    history,
    incremental,
    ingest,
    monthly_marts,
    remote_landing,
    serving,
    star,
    weekly_load,
)
from promolake.quality import suites
from promolake.run import LIVE_CHANGELOGS, Run
from promolake.sources import inputs, small_files
from promolake.sources.topics import get_configured_topic
from promolake.sources.warehouse import Table
from promolake.streaming import (
    archive,
    campaign_activity,
    consumer,
    feed_monitors,
    live_warehouse,
    producer,
    scoring,
    stream_run,
    topic_health,
)
from promolake.streaming.sinks import run_streams

DEPOSIT_SCORES = Table("deposit_scores", "marts")
PREDICTED_RETURNS = Table("predicted_returns", "marts")
DATA_DICTIONARY = Table("data_dictionary", "marts")
CLICK_OUTLOOK = Table("click_outlook", "marts")


class FailedTestsError(Exception):
    """Raised when at least one data test fails."""


Job = Callable[[Run], None]
JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def run_batch(run: Run) -> None:
    """Run the full batch pipeline, or resume the given run id (by default, the last run if it is incomplete)."""
    batch_run.run_batch(
        run.warehouse, run.lines, run.run_id or batch_run.next_run_id(run.warehouse)
    )


@job
def ingest_csv(run: Run) -> None:
    """Overwrite the landing table with the delivered CSV files, quarantining invalid lines."""
    ingest.run_ingest(run.warehouse, run.lines())


@job
def ingest_by_header(run: Run) -> None:
    """Ingest the delivered CSV files, mapping columns by header name, and report schema drift."""
    lines_df = run.lines()
    header_ingest.ingest_by_header(
        run.warehouse, lines_df.withColumn("line_id", lines_df["line_no"])
    )


@job
def land_deliveries(run: Run) -> None:
    """Append new deliveries and their receipts to the external tables, leaving existing ones unchanged."""
    ingest.ingest_new_deliveries(run.warehouse, run.lines())


@job
def load_week(run: Run) -> None:
    """Incrementally load new and late-arriving files into the facts and marts, and run the data tests."""
    weekly_load.load_new_files(run.warehouse, run.lines())


@job
def build_dictionary(run: Run) -> None:
    """Write the data dictionary describing the star schema and mart columns."""
    run.warehouse.replace(DATA_DICTIONARY, dictionary.data_dictionary(run.warehouse))


@job
def land_export(run: Run) -> None:
    """Copy a Parquet export into the raw zone."""
    run.warehouse.replace(remote_landing.LANDED_EXPORT, run.table(inputs.RAW_CAMPAIGNS))


@job
def clean(run: Run) -> None:
    """Rebuild the cleaned table from the landed records."""
    cleaning.run_cleaning(run.warehouse, run.landed())


@job
def build_star(run: Run) -> None:
    """Rebuild the dimension and fact tables from the cleaned table, and report the data test results."""
    star.rebuild_star(run.warehouse)
    star.check_star(run.warehouse)


@job
def check_star(run: Run) -> None:
    """Run the declared data tests, and exit with status 1 if any fails."""
    has_members_table = run.growing_members or run.is_given(inputs.MEMBERS)
    dimensions = (
        suites.split_by_dimension(run.members())
        if has_members_table
        else star.read_dimensions(run.warehouse)
    )
    if not suites.run_tests(run.warehouse, run.facts(), dimensions):
        raise FailedTestsError(
            f"Data tests failed; see the table {suites.TEST_RESULTS.name}"
        )


@job
def build_campaign_marts(run: Run) -> None:
    """Write the staged facts partitioned by month and publish the five campaign marts."""
    campaign_marts.run_campaign_marts(run.warehouse, *run.star_tables())


@job
def build_monthly_marts(run: Run) -> None:
    """Publish the staged fact view and the five monthly marts."""
    monthly_marts.run_monthly_marts(run.warehouse, *run.star_tables())


@job
def upsert_facts(run: Run) -> None:
    """Upsert the landed export into the fact table by campaign id."""
    incremental.upsert_facts(run.warehouse, run.facts(), run.incoming_facts())


@job
def reload_months(run: Run) -> None:
    """Overwrite the facts for the months covered by the landed export."""
    incremental.reload_months(run.warehouse, run.facts(), run.incoming_facts())


@job
def append_campaigns(run: Run) -> None:
    """Append new campaigns from the landed export and refresh the affected months of the channel mart."""
    incremental.append_new_campaigns(
        run.warehouse, run.facts(), run.members(), run.incoming_facts()
    )


@job
def add_members(run: Run) -> None:
    """Assign surrogate keys to new dimension members in the landed export."""
    incremental.add_members(run.warehouse, run.first_members(), run.landed())


@job
def export_csv(run: Run) -> None:
    """Export the staged facts as CSV."""
    exports.export_staged_facts(
        run.warehouse, run.facts(), run.members(), run.single_file
    )


@job
def export_marts(run: Run) -> None:
    """Export the five campaign marts and the five monthly marts as CSV."""
    exports.export_marts(run.warehouse, run.facts(), run.members(), run.single_file)


@job
def export_sorted(run: Run) -> None:
    """Export the facts sorted by campaign."""
    exports.export_sorted_facts(run.warehouse, run.facts())


@job
def build_serving_view(run: Run) -> None:
    """Publish the serving view, which combines warehouse data with the latest messages."""
    messages = run.warehouse.attach(inputs.MESSAGES, run.folder_of(inputs.MESSAGES))
    serving.publish_serving_view(run.warehouse, *run.star_tables(), messages)


@job
def build_history(run: Run) -> None:
    """Write the version history of each campaign's streamed measures."""
    history.write_version_history(run.warehouse, run.table(inputs.MESSAGES))


@job
def build_dashboard(run: Run) -> None:
    """Write the dashboard cube and the monthly sketches of campaigns per location."""
    dashboard.write_cube(run.warehouse, run.facts(), run.members())
    run.warehouse.replace(
        locations.CAMPAIGN_SKETCHES, locations.build_monthly_sketches(run.facts())
    )


@job
def train_deposit_model(run: Run) -> None:
    """Train and save the deposit propensity model."""
    deposit_propensity.train_propensity(run.warehouse, run.table(inputs.DEPOSIT_CALLS))


@job
def score_calls(run: Run) -> None:
    """Score calls with the saved deposit model."""
    scores_df = deposit_propensity.score_calls(
        run.warehouse, run.table(inputs.DEPOSIT_CALLS)
    )
    run.warehouse.replace(DEPOSIT_SCORES, scores_df)


@job
def build_call_list(run: Run) -> None:
    """Write the prioritised call list of pending clients."""
    deposit_propensity.write_call_list(run.warehouse, run.table(inputs.DEPOSIT_CALLS))


@job
def train_campaign_models(run: Run) -> None:
    """Train and save the campaign return and conversion models."""
    campaign_return.train_return_model(run.warehouse, run.facts())
    scoring.train_conversion_model(run.warehouse, run.facts())


@job
def predict_returns(run: Run) -> None:
    """Score campaigns with the saved return model."""
    run.warehouse.replace(
        PREDICTED_RETURNS, campaign_return.predict_returns(run.warehouse, run.facts())
    )


@job
def forecast_clicks(run: Run) -> None:
    """Write each channel's click forecast for the four weeks after the latest fact."""
    run.warehouse.replace(CLICK_OUTLOOK, forecast.forecast_next_days(run.facts()))


@job
def run_stream(run: Run) -> None:
    """Run the full streaming pipeline: publish the new CSV lines, then drain the topic."""
    stream_run.run_stream_pipeline(
        run.warehouse, run.line_stream(), get_configured_topic(run.warehouse)
    )


@job
def publish(run: Run) -> None:
    """Publish delivered CSV lines to the topic."""
    producer.publish(
        run.warehouse, run.line_stream(), get_configured_topic(run.warehouse), run.every
    )


@job
def drain(run: Run) -> None:
    """Consume the topic's records and write them as CSV."""
    topic = get_configured_topic(run.warehouse, publishing=False)
    consumer.drain(
        run.warehouse, run.topic_stream(topic), topic.value_schemas, run.every
    )
    if run.single_file:
        consumer.export_drained(run.warehouse)


@job
def watch_topic(run: Run) -> None:
    """Stream updates to the topic's delivery report and quarantine table."""
    topic = get_configured_topic(run.warehouse, publishing=False)
    records = run.topic_stream(topic)
    run_streams(
        topic_health.delivery_report_job(run.warehouse, records),
        consumer.build_quarantine_job(
            run.warehouse, records, topic.key_schemas(), topic.value_schemas()
        ),
        every=run.every,
    )


@job
def follow_messages(run: Run) -> None:
    """Stream messages into the live cleaned table, fact table and channel mart."""
    messages = run.stream(inputs.MESSAGES)
    run_streams(
        live_warehouse.cleaning_job(run.warehouse, messages),
        live_warehouse.fact_upsert_job(
            run.warehouse, messages, run.facts(), run.members()
        ),
        live_warehouse.channel_mart_job(run.warehouse, messages),
        every=run.every,
    )


@job
def watch_messages(run: Run) -> None:
    """Run the streaming monitors for hourly activity, quality alerts, click growth and update bursts."""
    messages = run.stream(inputs.MESSAGES)
    run_streams(
        feed_monitors.hourly_activity_job(run.warehouse, messages),
        feed_monitors.quality_alerts_job(run.warehouse, messages),
        campaign_activity.click_growth_job(run.warehouse, messages),
        campaign_activity.update_bursts_job(run.warehouse, messages),
        every=run.every,
    )


@job
def score_messages(run: Run) -> None:
    """Score incoming messages with the saved conversion model."""
    run_streams(
        scoring.build_scoring_job(
            run.warehouse, run.stream(inputs.MESSAGES), run.members()
        ),
        every=run.every,
    )


@job
def archive_messages(run: Run) -> None:
    """Archive every incoming message unmodified."""
    run_streams(
        archive.build_archive_job(run.warehouse, run.stream(inputs.MESSAGES)),
        every=run.every,
    )


@job
def merge_files(run: Run) -> None:
    """Compact small files in append-only tables, leaving rows and large files unchanged. Stop the writers first."""
    for table in filter(run.warehouse.exists, run.appended_tables):
        small_files.compact_small_files(run.warehouse, table, run.target_bytes)


@job
def compact(run: Run) -> None:
    """Compact the streaming changelogs into a few files of current rows. Run only while the streams are stopped."""
    for table, current_view in LIVE_CHANGELOGS:
        if table in run.appended_tables and run.warehouse.exists(table):
            run.warehouse.compact(table, run.warehouse.read(current_view))


@job
def list_superseded(run: Run) -> None:
    """Print the directories no longer referenced by any table, one per line. Nothing is deleted."""
    for directory in run.warehouse.all_superseded():
        print(directory)
