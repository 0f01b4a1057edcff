"""Distributed row numbers and running totals that avoid sorting a whole group in one task.

A window function processes each window partition in a single task. These operators instead
range-partition rows into blocks of similar size and process each block independently. Only one
or two summary rows per block are needed to propagate results across block boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.functions.rows import array_literal, deterministic_salt
from promolake.operators.joins import join_null_safe
from promolake.session import checkpoint_reliably

BLOCK_COLUMN = "_block"

# `monotonically_increasing_id` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def sort_evenly(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort with a salt as the tiebreaker, so rows with the same sort key can be spread across tasks."""
    return (
        df.withColumn("_tie", deterministic_salt(df.columns))
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows and add `BLOCK_COLUMN`, the partition id, which is non-decreasing in sort order.

    Range boundaries are sampled, so the result is checkpointed to keep blocks stable across later passes.
    """
    return checkpoint_reliably(
        sort_evenly(df, order_by).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order. The output partitions follow the same order."""
    blocks = sort_into_blocks(df, order_by)
    block_sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    block_offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
            initial=0,
        )
    )
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return blocks.withColumn(
        output_column,
        array_literal(block_offsets, "bigint")[F.col(BLOCK_COLUMN)] + row_offset + 1,
    ).drop(BLOCK_COLUMN)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column | str,
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` within each group, and `group_total`.

    The sort key must be unique within a group; aggregate tied rows first.
    """
    blocks = sort_into_blocks(df, [*keys, *order_by])

    # Only a block's first and last groups can span blocks, so at most two rows per block are broadcast.
    group_window = Window.partitionBy(*keys)
    cross_block_totals = (
        blocks.groupBy(BLOCK_COLUMN, *keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            BLOCK_COLUMN,
            *keys,
            F.sum("_amount")
            .over(
                group_window.orderBy(BLOCK_COLUMN).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            )
            .alias("_before"),
            F.sum("_amount").over(group_window).alias("_total"),
            F.count("*").over(group_window).alias("_n_blocks"),
        )
        .filter(F.col("_n_blocks") > 1)
    )

    block_window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(*order_by)
    block_running_total = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_total = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return join_null_safe(
        blocks.withColumns({"_so_far": block_running_total, "_in_piece": block_total}),
        F.broadcast(cross_block_totals),
        [BLOCK_COLUMN, *keys],
        "left",
    ).select(
        *df.columns,
        (F.col("_so_far") + F.zeroifnull("_before")).alias("running_total"),
        F.coalesce("_total", "_in_piece").alias("group_total"),
    )
