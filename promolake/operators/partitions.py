"""Partition pruning helpers for reading only the partitions affected by a load."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column. Assumes low cardinality (days, months or buckets)."""
    return [row[0] for row in df.select(column).distinct().collect()]


def partition_filter(column: str, values: Collection) -> Column:
    """Build a predicate that Spark can use for partition pruning. None selects the null partition."""
    matches_value = F.col(column).isNotNull() & F.col(column).isin(
        [value for value in values if value is not None]
    )
    return matches_value | F.col(column).isNull() if None in values else matches_value
