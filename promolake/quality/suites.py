"""Data quality suites for the warehouse and for the facts that feed the marts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.dimensions import DIMENSIONS
from promolake.quality.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
)
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = Table("test_results", "quality")

REQUIRED_FACT_COLUMNS = (
    "campaign_id",
    "date",
    "channel_id",
    "company_id",
    "audience_id",
    "language_id",
    "customer_segment_id",
    "campaign_type_id",
)

WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *(not_null("fact", column) for column in REQUIRED_FACT_COLUMNS),
    unique("fact", "campaign_id"),
    *(
        relationships("fact", dimension.id_column, dimension.name, "member_id")
        for dimension in DIMENSIONS
    ),
    *(not_null(dimension.name, "member_id") for dimension in DIMENSIONS),
    *(unique(dimension.name, "member_id") for dimension in DIMENSIONS),
    *(not_null(dimension.name, "member_name") for dimension in DIMENSIONS),
    *(
        accepted_values(dimension.name, "member_name", dimension.listed)
        for dimension in DIMENSIONS
    ),
)

# Less strict than the warehouse checks: the campaign marts only need one row per campaign and date, with no null keys.
MART_CHECKS: tuple[Check, ...] = (
    unique("fact", "campaign_id", "date"),
    *(not_null("fact", column) for column in REQUIRED_FACT_COLUMNS),
)


def split_by_dimension(members: DataFrame) -> dict[str, DataFrame]:
    return {
        dimension.name: members.filter(F.col("dimension") == dimension.name)
        for dimension in DIMENSIONS
    }


def check_warehouse(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Run the warehouse checks. Each dimension must have member_id and member_name columns."""
    return run_checks({"fact": facts, **dimensions}, WAREHOUSE_CHECKS)


def run_tests(
    warehouse: Warehouse, facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> bool:
    """Run the warehouse checks, store the results, log failed checks and return whether all passed."""
    results = warehouse.replace(TEST_RESULTS, check_warehouse(facts, dimensions))
    failed_checks = results.filter(~F.col("passed")).collect()
    for check in failed_checks:
        log.warning(
            "%s failed on %s.%s: %d failures",
            check.test_name,
            check.model,
            check.column_name,
            check.failures,
        )
    log.info(
        "%d of %d data tests passed",
        len(WAREHOUSE_CHECKS) - len(failed_checks),
        len(WAREHOUSE_CHECKS),
    )
    return not failed_checks


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 39 checks on the stored fact table and its six dimensions."""
    return check_warehouse(
        inputs.FACTS.read(spark, data_dir),
        split_by_dimension(inputs.MEMBERS.read(spark, data_dir)),
    )


def mart_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored facts have the grain and keys that the campaign marts require."""
    return run_checks({"fact": inputs.FACTS.read(spark, data_dir)}, MART_CHECKS)
