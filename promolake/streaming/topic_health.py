"""Topic health metrics: running totals, offset gaps, redeliveries and partition skew."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from promolake.functions.periods import utc_day
from promolake.sources import inputs
from promolake.sources.warehouse import Table, Warehouse
from promolake.streaming.sinks import (
    build_foreach_batch_sink,
    merge_batch_idempotently,
    run_streams,
)

DELIVERY_REPORT = Table("delivery_report", "live")

OFFSETS_PER_SPAN = 1 << 16


def delivery_report_job(warehouse: Warehouse, records: DataFrame) -> DataStreamWriter:
    """Maintain totals per partition and UTC day. The report grows by only ten rows a day, so it is rewritten in full."""
    metrics = {
        "n_records": (F.sum, F.lit(1)),
        "first_offset": (F.min, F.col("offset_no")),
        "last_offset": (F.max, F.col("offset_no")),
        "value_bytes": (F.sum, F.zeroifnull(F.length("msg_value"))),
        "null_keys": (F.sum, F.isnull("msg_key").cast("int")),
        "null_values": (F.sum, F.isnull("msg_value").cast("int")),
    }

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        aggregations = [
            agg_func(name).alias(name) for name, (agg_func, _) in metrics.items()
        ]
        return df.groupBy("partition_no", "sent_on").agg(*aggregations)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch_idempotently(
            warehouse,
            DELIVERY_REPORT,
            aggregate_metrics(batch),
            aggregate_metrics,
            batch_id,
        )

    metric_columns = [column.alias(name) for name, (_, column) in metrics.items()]
    record_metrics = records.select(
        "partition_no", utc_day("sent_at").alias("sent_on"), *metric_columns
    )
    return build_foreach_batch_sink(
        warehouse, DELIVERY_REPORT, record_metrics, merge_batch
    )


def find_offset_gaps(records: DataFrame, span: int = OFFSETS_PER_SPAN) -> DataFrame:
    """Return each range of missing offsets between consecutive records of a topic partition.

    A partition is too large to sort in one task, so offsets are bucketed into spans. Gaps are found
    within each span, and then between spans using only their minimum and maximum offsets.
    """
    offsets = records.select(
        "partition_no", F.expr(f"offset_no div {span:d}").alias("span"), "offset_no"
    )
    bounds = F.min("offset_no").alias("low"), F.max("offset_no").alias("high")
    spans = offsets.groupBy("partition_no", "span").agg(*bounds)

    def find_gaps(
        ranges: DataFrame, keys: list[str], start_column: str, end_column: str
    ) -> DataFrame:
        previous_end = F.lag(end_column).over(
            Window.partitionBy(*keys).orderBy(start_column)
        )
        return ranges.select(
            "partition_no",
            (previous_end + 1).alias("first_missing"),
            (F.col(start_column) - 1).alias("last_missing"),
            (F.col(start_column) - previous_end - 1).alias("n_missing"),
        ).filter(F.col("n_missing") > 0)

    gaps_within_spans = find_gaps(
        offsets, ["partition_no", "span"], "offset_no", "offset_no"
    )
    return gaps_within_spans.union(find_gaps(spans, ["partition_no"], "low", "high"))


def find_redeliveries(records: DataFrame) -> DataFrame:
    """Find byte-identical duplicate messages within each partition, such as those caused by producer retries."""
    return (
        records.filter(F.length("msg_value") > 0)
        .groupBy("partition_no", "msg_key", "msg_value")
        .agg(
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
        .drop("msg_key", "msg_value")
    )


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's record count, key count, hottest key's share and count of keys also in other partitions.

    Ordering is guaranteed only within a partition, so a key that spans partitions may be consumed out of order.
    """
    has_key = F.col("msg_key").isNotNull()
    n_records = F.col("count")
    return (
        records.groupBy("partition_no", "msg_key")
        .count()
        .withColumn("n_partitions", F.count("*").over(Window.partitionBy("msg_key")))
        .groupBy("partition_no")
        .agg(
            F.sum(n_records).alias("n_records"),
            F.count("msg_key").alias("n_keys"),
            (F.max(F.when(has_key, n_records)) / F.sum(n_records)).alias(
                "busiest_key_share"
            ),
            F.count_if(has_key & (F.col("n_partitions") > 1)).alias("stray_keys"),
        )
    )


def stream_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the topic's record counts, offset ranges and bytes per partition and day."""
    warehouse = Warehouse.temporary(spark)
    run_streams(
        delivery_report_job(warehouse, inputs.TOPIC_RECORDS.stream(spark, data_dir))
    )
    return warehouse.read(DELIVERY_REPORT)


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps in each topic partition, to detect records lost while draining the topic."""
    return find_offset_gaps(inputs.TOPIC_RECORDS.read(spark, data_dir))


def topic_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's duplicate messages, to show how many consumed rows are retries."""
    return find_redeliveries(inputs.TOPIC_RECORDS.read(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across the topic's partitions and whether each campaign key maps to a single partition."""
    return compute_partition_load(inputs.TOPIC_RECORDS.read(spark, data_dir))
