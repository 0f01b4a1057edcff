"""Join helpers that broadcast tables after a size check and otherwise salt hot keys."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.rows import (
    array_literal,
    quoted,
    deterministic_salt,
    unique_column_name,
)

BROADCAST_LIMIT_SETTING = "spark.promolake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20

# Spark scans map literals linearly, so they only outperform a hash join when small.
INLINE_ENTRIES = 256

# A key with at least this share of the rows is salted. There are at most 1 / share such keys.
HOT_KEY_SHARE = 0.002


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit. Assumes a flat schema."""
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    size_bytes = df.agg(F.sum(sum(lengths, fixed_bytes))).first()[0] or 0
    return size_bytes <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast limit; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping only the left side's join key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_lookup_columns(
    df: DataFrame, code_lists: DataFrame, lookups: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """Add a column for each (list name, lookup key) entry in `lookups`. Unmatched keys yield null.

    `code_lists` has three columns: list name, key (unique within the list) and value. Very small
    tables are inlined as map literals to avoid a join. Larger ones are broadcast if they fit, and
    otherwise use a regular join so that adaptive query execution can handle skew. `df` may be streaming.
    """
    entries = code_lists.take(INLINE_ENTRIES + 1)
    if len(entries) <= INLINE_ENTRIES and sum(
        len(str(entry)) for entry in entries
    ) <= _broadcast_limit(df):
        _, (_, key_type), (_, value_type) = code_lists.dtypes

        def lookup_value(list_name: str, key: Column) -> Column:
            mapping = {entry[1]: entry[2] for entry in entries if entry[0] == list_name}
            map_literal = F.map_from_arrays(
                array_literal([*mapping], key_type),
                array_literal([*mapping.values()], value_type),
            )
            return F.try_element_at(map_literal, key)

        return df.withColumns(
            {name: lookup_value(*spec) for name, spec in lookups.items()}
        )

    code_lists = broadcast_if_small(code_lists)
    for name, (list_name, key) in lookups.items():
        lookup_df = code_lists.toDF("_list", "_key", name).filter(
            F.col("_list") == list_name
        )
        df = df.join(lookup_df, F.col("_key") == key, "left").drop("_list", "_key")
    return df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join of a skewed `df` to `lookup_df`, which must have at most one row per key.

    Broadcasts the lookup table if it fits and otherwise falls back to `salted_join`. Either side may be
    evaluated twice, so checkpoint inputs that are large and expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join` when the lookup table is known to be large. `df` is evaluated twice.

    Both sides are shuffled. Rows with a hot key are salted to spread them across tasks, and the
    matching lookup row is replicated for each salt value.
    """
    key_hash = F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])
    hot_hashes = (
        df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashable_columns = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.when(
        is_hot, F.pmod(deterministic_salt(hashable_columns), F.lit(n_salts)).cast("int")
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    salt_column = unique_column_name(df, "_salt")
    joined = join_null_safe(
        df.withColumn(salt_column, salt),
        lookup_df.withColumn(salt_column, exploded_salts),
        [*keys, salt_column],
        how,
    )
    return joined.drop(salt_column)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
