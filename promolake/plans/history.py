"""SCD Type 2 history of campaign measures, for point-in-time queries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.operators.ordering import BLOCK_COLUMN, sort_evenly
from promolake.schema import MEASURES
from promolake.session import checkpoint_reliably
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse

VERSION_HISTORY = Table("campaign_version_history", "star")

_EVENT_ORDER_COLUMNS = ("sent_at", "message_id")
_BLOCK_KEYS = ["campaign_id", BLOCK_COLUMN]
_VERSION_COLUMNS = (
    "campaign_id",
    "version_no",
    "valid_from",
    "valid_to",
    "figures.*",
    "n_messages",
)


def build_version_history(messages: DataFrame) -> DataFrame:
    """Return one version per run of a campaign's consecutive messages with equal measures, numbered from 1.

    The feed may be skewed towards one campaign, so its messages are not sorted in a single task. Each
    block (partition of the sorted feed) is collapsed into runs once. Only the boundary runs of a block's
    first and last campaign, at most four per block, are then merged across blocks.
    """
    runs = checkpoint_reliably(find_runs_per_block(messages))
    boundary_campaigns = F.array_distinct(
        F.array(F.min("campaign_id"), F.max("campaign_id"))
    )
    boundary_keys = runs.groupBy(BLOCK_COLUMN).agg(
        F.explode(boundary_campaigns).alias("campaign_id")
    )
    is_boundary = (F.col("run_no") == 1) | F.isnull("valid_to")
    boundary_runs = checkpoint_reliably(
        _with_version_offset(
            runs.filter(is_boundary).join(F.broadcast(boundary_keys), _BLOCK_KEYS)
        )
    )

    version_no = (F.col("run_no") + F.zeroifnull("shift")).alias("version_no")
    runs_with_offset = runs.join(
        F.broadcast(boundary_runs.select(*_BLOCK_KEYS, "shift").distinct()),
        _BLOCK_KEYS,
        "left",
    )
    interior_versions = runs_with_offset.filter(
        F.isnull("shift") | ~is_boundary
    ).withColumn("version_no", version_no)
    boundary_versions = boundary_runs.groupBy("campaign_id", version_no).agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", BLOCK_COLUMN).alias("valid_to"),
        F.min_by("figures", BLOCK_COLUMN).alias("figures"),
        F.sum("n_messages").alias("n_messages"),
    )
    return interior_versions.select(*_VERSION_COLUMNS).union(
        boundary_versions.select(*_VERSION_COLUMNS)
    )


def find_runs_per_block(messages: DataFrame) -> DataFrame:
    """Find runs of equal measures per campaign and block. The last run in each group has a null `valid_to`."""
    events = messages.select(
        "campaign_id", *_EVENT_ORDER_COLUMNS, F.struct(*MEASURES).alias("figures")
    )
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*_EVENT_ORDER_COLUMNS)
    is_change = ~F.col("figures").eqNullSafe(F.lag("figures").over(block_window))
    return (
        sort_evenly(events, ["campaign_id", *_EVENT_ORDER_COLUMNS])
        .withColumn(BLOCK_COLUMN, F.spark_partition_id())
        .withColumns(
            {
                "is_change": is_change,
                "next_sent_at": F.lead("sent_at").over(block_window),
            }
        )
        .withColumn(
            "run_no",
            F.count_if("is_change").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_BLOCK_KEYS, "run_no", "figures")
        .agg(
            F.min("sent_at").alias("valid_from"),
            F.when(
                F.bool_and(F.isnotnull("next_sent_at")), F.max("next_sent_at")
            ).alias("valid_to"),
            F.count("*").alias("n_messages"),
        )
    )


def write_version_history(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    return warehouse.replace(VERSION_HISTORY, build_version_history(messages))


def campaign_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each campaign's streamed measures, with validity intervals."""
    return write_version_history(
        Warehouse.temporary(spark), inputs.MESSAGES.read(spark, data_dir)
    )


def _with_version_offset(boundary_runs: DataFrame) -> DataFrame:
    """Add the run-to-version number offset (`shift`), and fill null `valid_to` from the campaign's next block."""
    campaign_window = Window.partitionBy("campaign_id").orderBy(BLOCK_COLUMN, "run_no")
    is_continuation = (F.col("run_no") == 1) & F.col("figures").eqNullSafe(
        F.lag("figures").over(campaign_window)
    )
    block_run_count = F.when(F.isnull("valid_to"), F.col("run_no"))
    prior_run_count = F.sum(block_run_count).over(
        campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return boundary_runs.withColumn("continues", is_continuation).withColumns(
        {
            "shift": F.zeroifnull(prior_run_count)
            - F.count_if("continues").over(campaign_window),
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(campaign_window)
            ),
        }
    )
