"""Column expressions shared by the text operators, and helpers that add results while preserving other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.rows import evaluate_once, unique_column_name

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(F.split(null_to_empty(text), WHITESPACE_PATTERN), "")


def places(start: Column | int, end: Column) -> Column:
    """Return the range `start` to `end` inclusive. Empty if `end < start`, where `sequence` would count down."""
    return F.when(end >= start, F.sequence(F.lit(start), end)).otherwise(F.array())


def bind_once(expr: Column, build_expr: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass it to `build_expr`, whose lambdas would otherwise recompute it per element."""
    return F.transform(F.array(expr), lambda value: build_expr(value))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row. Overwrites columns with the same names."""
    tmp_col = unique_column_name(df)
    return _flatten_struct(
        df.select("*", evaluate_once(struct_col).alias(tmp_col)), tmp_col
    )


def with_joined_columns(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df`, which must have at most one row per join key. Overwrites columns with the same names."""
    name = unique_column_name(df)
    struct_df = lookup_df.select(
        F.col(key).alias(f"{name}_key"),
        F.struct(*lookup_df.drop(key).columns).alias(name),
    )
    return _flatten_struct(
        df.join(struct_df, F.col(key) == F.col(f"{name}_key"), "left").drop(
            f"{name}_key"
        ),
        name,
    )


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
