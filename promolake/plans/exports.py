"""File exports for downstream tools outside the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators.ordering import with_row_number
from promolake.plans.campaign_marts import CAMPAIGN_MARTS
from promolake.plans.mart import Mart
from promolake.plans.monthly_marts import MONTHLY_MARTS
from promolake.plans.staging import MONTHLY_MART_COLUMNS, read_star, build_staged_facts
from promolake.session import ConfigurationError, map_concurrently
from promolake.sources import inputs
from promolake.sources.csv_files import csv_table, export_csv, partition_for_export
from promolake.sources.warehouse import Table, Warehouse

STAGED_FACTS_CSV = csv_table("staged_facts_csv", "exports")
MART_CSV_TABLES = {
    mart.name: csv_table(f"{mart.name}_csv", "exports")
    for mart in (*CAMPAIGN_MARTS, *MONTHLY_MARTS)
}
SORTED_FACTS = Table("sorted_facts", "exports")

# Spark pads part file numbers to five digits; beyond this limit, file names would sort out of order.
_MAX_ORDERED_FILES = 100_000


def export_staged_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    members: DataFrame,
    single_file: bool = False,
) -> DataFrame:
    """Export the staged facts to CSV for a dashboard tool, and read the export back."""
    staged = build_staged_facts(facts, members, MONTHLY_MART_COLUMNS)
    if export_csv(warehouse, STAGED_FACTS_CSV, staged, single_file) is None:
        return staged
    return warehouse.read(STAGED_FACTS_CSV)


def export_marts(
    warehouse: Warehouse,
    facts: DataFrame,
    members: DataFrame,
    single_file: bool = False,
) -> None:
    """Export each aggregate mart to CSV for consumers without access to the catalog views."""

    def export_mart(mart: Mart) -> None:
        warehouse.replace(
            MART_CSV_TABLES[mart.name],
            partition_for_export(mart.compute(facts, members), single_file),
        )

    if not facts.isEmpty():
        map_concurrently(
            warehouse.spark, export_mart, (*CAMPAIGN_MARTS, *MONTHLY_MARTS)
        )


def export_sorted_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Export facts sorted by campaign and date, with `row_no` consecutive across files in file name order."""
    if (
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
        > _MAX_ORDERED_FILES
    ):
        raise ConfigurationError(
            f"A sorted export needs spark.sql.shuffle.partitions of at most {_MAX_ORDERED_FILES}"
        )
    numbered_facts = with_row_number(
        facts, [F.asc_nulls_last("campaign_id"), F.asc_nulls_last("date")], "row_no"
    )
    return warehouse.replace(
        SORTED_FACTS, numbered_facts.select("row_no", *facts.columns)
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged facts to CSV with a header, and read the export back."""
    return export_staged_facts(Warehouse.temporary(spark), *read_star(spark, data_dir))


def fact_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full fact table sorted by campaign and date, and return the row numbers and sort keys."""
    exported = export_sorted_facts(
        Warehouse.temporary(spark), inputs.FACTS.read(spark, data_dir)
    )
    return exported.select("row_no", "campaign_id", "date")
