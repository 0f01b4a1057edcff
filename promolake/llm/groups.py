"""Add group-level aggregates to each row, with handling for skewed keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promolake.operators.joins import join_null_safe

# The minimum support that `freqItems` accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, key: str, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function, without sending a hot key to a single task.

    A key is hot if it could fill half of an average shuffle partition, so there are at most 10,000 of them.
    Their aggregates are combined map-side and broadcast, so only rows with other keys are shuffled.
    `df` is scanned four times, so it should be checkpointed first.
    """
    support = max(_MIN_HOT_KEY_SHARE, 0.5 / get_shuffle_partitions(df))
    hot_key_hashes = (
        df.select(F.xxhash64(key).alias("hash")).freqItems(["hash"], support).first()[0]
    )
    is_hot = F.expr(
        f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes or [0])})"
    )
    hot_df = df.filter(is_hot)
    cold_df = df.filter(~is_hot)
    hot_agg_df = hot_df.groupBy(key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    cold_df = cold_df.withColumns(
        {name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()}
    )
    return cold_df.union(join_null_safe(hot_df, F.broadcast(hot_agg_df), [key]))
