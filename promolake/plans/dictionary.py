"""Build the warehouse data dictionary from catalog metadata."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.plans import campaign_marts, monthly_marts, star
from promolake.plans.cleaning import run_cleaning
from promolake.session import create_local_dataframe
from promolake.sources import inputs
from promolake.sources.warehouse import Warehouse

MODELS = (
    star.FACT_TABLE,
    *star.DIMENSION_TABLES.values(),
    campaign_marts.PERFORMANCE_BY_MONTH,
    *campaign_marts.CAMPAIGN_MARTS,
    *monthly_marts.MONTHLY_MARTS,
)


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per star schema or mart column, with its data type, description and model row count."""
    spark = warehouse.spark
    column_rows = []
    row_counts = []
    # Republish the views, since they do not persist across sessions without a metastore.
    campaign_marts.publish_campaign_marts(warehouse)
    if not spark.catalog.tableExists(
        warehouse.qualified(monthly_marts.BY_CHANNEL.name)
    ):
        monthly_marts.run_monthly_marts(
            warehouse,
            warehouse.refresh(star.FACT_TABLE),
            star.publish_members(warehouse),
        )

    for model in MODELS:
        table_name = warehouse.qualified(model.name)
        model_description = spark.catalog.getTable(table_name).description
        for position, column in enumerate(
            spark.catalog.listColumns(table_name), start=1
        ):
            column_rows.append(
                (
                    model.name,
                    column.name,
                    position,
                    column.dataType,
                    model_description,
                    column.description,
                )
            )
        row_counts.append(
            spark.table(table_name).agg(
                F.lit(model.name).alias("model"), F.count("*").alias("n_rows")
            )
        )

    base_schema = "model string, column_name string, column_no int, data_type string"
    metadata = create_local_dataframe(
        spark,
        column_rows,
        f"{base_schema}, model_description string, column_description string",
    )
    metadata_with_counts = metadata.join(reduce(DataFrame.union, row_counts), "model")
    return metadata_with_counts.select(
        *metadata.columns[:4], "n_rows", *metadata.columns[4:]
    )


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and marts, and return their data dictionary."""
    warehouse = Warehouse.temporary(spark)
    run_cleaning(warehouse, inputs.RAW_CAMPAIGNS.read(spark, data_dir))
    star.rebuild_star(warehouse)
    star.check_star(warehouse)
    tables = warehouse.refresh(star.FACT_TABLE), star.publish_members(warehouse)
    campaign_marts.run_campaign_marts(warehouse, *tables)
    monthly_marts.run_monthly_marts(warehouse, *tables)
    return data_dictionary(warehouse)
