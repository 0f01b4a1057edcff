"""Streaming job runner and warehouse sinks.

A job is a function that returns a `DataStreamWriter` with its checkpoint location set, so that a
restart resumes where it stopped. Late messages must never be dropped, which rules out watermarks,
so state is stored in tables rather than in executor memory. Per-campaign rows are appended and
merged on read through a view. Only per-period aggregates are rewritten.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from promolake.operators.partitions import partition_filter, get_partition_values
from promolake.sources.warehouse import Table, View, Warehouse

_POLL_SECONDS = 1


def run_streams(*jobs: DataStreamWriter, every: str | None = None) -> None:
    """Run jobs until all available data is processed or, given a trigger interval such as '1 minute', until one fails."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for job in jobs:
            queries.append(job.trigger(**trigger).start())
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def with_checkpoint_location(
    writer: DataStreamWriter, warehouse: Warehouse, job_name: str
) -> DataStreamWriter:
    return writer.option(
        "checkpointLocation", f"{warehouse.base}/checkpoints/{job_name}"
    )


def build_append_sink(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    repartition: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataStreamWriter:
    """Build a job that appends a stream to a table exactly once. `repartition` sets each micro-batch's file layout.

    Spark's built-in file sink would tie the table to a file metadata log, which would prevent compaction.
    """
    warehouse.open_for_appends(table, rows.schema)
    warehouse.refresh(table)
    return build_foreach_batch_sink(
        warehouse,
        table,
        rows,
        lambda batch, batch_id: append_batch(
            warehouse, table, repartition(batch), batch_id
        ),
    )


def build_foreach_batch_sink(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a job that calls `process_batch` on each micro-batch. The last batch may be replayed after a restart."""
    return with_checkpoint_location(
        rows.writeStream.foreachBatch(process_batch), warehouse, table.name
    )


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch to a table idempotently. A replay writes only what the first attempt didn't."""
    warehouse.append(table, rows, f"batch-{batch_id}")


def build_changelog_sink(
    warehouse: Warehouse,
    view: View,
    rows: DataFrame,
    reduce_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a job that reduces each micro-batch and appends it to the view's source table, without reading stored rows."""
    (table,) = view.sources

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(warehouse, table, reduce_batch(batch), batch_id)
        warehouse.refresh(view)

    return build_foreach_batch_sink(warehouse, table, rows, process_batch)


def merge_batch_idempotently(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge `changes` into a summary table using `combine`, rewriting only the affected partitions if it is partitioned.

    The table version records the batch id, so a replayed batch is skipped.
    """
    version = warehouse.version(table)
    label = f"batch {batch_id}"
    if version is None:
        warehouse.replace(table, combine(changes), label)
    elif version.label != label:
        with cached(changes):
            unioned = (
                read_affected_partitions(warehouse, table, changes)
                .select(*changes.columns)
                .union(changes)
            )
            warehouse.replace_partitions(table, combine(unioned), label)


def read_affected_partitions(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> DataFrame:
    """Read the table partitions that match the partition values in `rows`."""
    stored = warehouse.read(table)
    for column in table.partition_by:
        stored = stored.filter(
            partition_filter(column, get_partition_values(rows, column))
        )
    return stored


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
