"""Expressions over whole rows."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string; `lit` would send each element separately."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def latest_message_struct(columns: Iterable[Column | str]) -> Column:
    """Aggregate to a struct of `columns` from the latest message, breaking ties by highest message id."""
    return F.max_by(F.struct(*columns), F.struct("sent_at", "message_id"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def cumulative_share(value_col: str, order_by: Sequence[Column | str]) -> Column:
    """Return the running total as a share of the grand total. Unpartitioned, so only for small, bounded summaries."""
    running_window = Window.orderBy(*order_by)
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.try_divide(
        F.sum(value_col).over(running_window), F.sum(value_col).over(total_window)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters and projections reuse its result.

    Predicate pushdown makes Catalyst inline a projection's expressions into the pushed filter.
    Filters on a generator's output are not pushed below the generator.
    """
    return F.inline(F.array(F.struct(expr)))


def quoted(name: str) -> str:
    """Quote a column name so it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a temporary column name that is not a prefix of any column name in `df`."""
    while any(column.lower().startswith(name) for column in df.columns):
        name = f"_{name}"
    return name


def deterministic_salt(columns: Iterable[str]) -> Column:
    """Return a salt that spreads rows with the same key, including exact duplicates, across tasks.

    Unlike `rand()`, it doesn't depend on row order, so a retried task sends each row to the same partition.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)
