"""End-to-end batch pipeline: raw zone ingestion, cleaning, star schema, data quality tests and marts."""

import logging
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promolake.plans.campaign_marts import (
    publish_campaign_marts,
    write_staged_facts_by_month,
)
from promolake.plans.cleaning import run_cleaning
from promolake.plans.ingest import LANDED_CAMPAIGNS, run_ingest
from promolake.plans.monthly_marts import BY_CHANNEL, run_monthly_marts
from promolake.plans.star import FACT_TABLE, check_star, publish_members, rebuild_star
from promolake.session import ConfigurationError
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_batch(
    warehouse: Warehouse, read_lines: Callable[[], DataFrame], run_id: str
) -> None:
    """Run the pipeline stages in order, each reading the stored output of earlier stages.

    An exception aborts the run. Retrying with the same `run_id` resumes from the failed stage;
    a new id, such as next week's date, runs every stage. Data quality test failures don't abort the run.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ConfigurationError(
            f"A run id may hold only letters, digits, '_', '.' and '-': {run_id!r}"
        )

    stages = {
        "ingest": lambda: run_ingest(warehouse, read_lines()),
        "clean": lambda: run_cleaning(warehouse, warehouse.read(LANDED_CAMPAIGNS)),
        "star": lambda: rebuild_star(warehouse),
        "tests": lambda: check_star(warehouse),
        "marts": lambda: write_staged_facts_by_month(
            warehouse,
            warehouse.read(FACT_TABLE),
            warehouse.spark.table(publish_members(warehouse)),
        ),
    }
    for name, run_stage in stages.items():
        marker_path = f"{warehouse.base}/runs/{run_id}/{name}.finished"
        if warehouse.files.exists(marker_path):
            log.info("Run %s: %s has finished before", run_id, name)
            continue
        log.info("Run %s: starting %s", run_id, name)
        run_stage()
        warehouse.files.create_text(marker_path, "")

    # Always republish the views: they move no data and don't persist across sessions without a metastore.
    publish_campaign_marts(warehouse)
    run_monthly_marts(
        warehouse, warehouse.refresh(FACT_TABLE), publish_members(warehouse)
    )


def next_run_id(warehouse: Warehouse) -> str:
    """Return the latest auto-generated run id if that run is incomplete, otherwise the next id in sequence."""
    run_ids = warehouse.files.names_in(f"{warehouse.base}/runs")
    last_run_no = max(
        (int(run_id[4:]) for run_id in run_ids if re.fullmatch("run-[0-9]+", run_id)),
        default=1,
    )
    is_finished = warehouse.files.exists(
        f"{warehouse.base}/runs/run-{last_run_no}/marts.finished"
    )
    return f"run-{last_run_no + is_finished}"


def batch_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the delivered files and return the monthly channel mart."""
    warehouse = Warehouse.temporary(spark)
    run_batch(
        warehouse, lambda: inputs.DELIVERY_LINES.read(spark, data_dir), uuid.uuid4().hex
    )
    return BY_CHANNEL.published(warehouse)
