"""Validation and normalisation rules for the numeric measures of a campaign report."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.schema import MEASURES


def has_valid_measures() -> Column:
    """Check that all five measures are non-negative. Null fails; NaN passes, as Spark orders it above any number."""
    return reduce(operator.and_, (F.col(name) >= 0 for name in MEASURES))


def as_ratio(rate: Column) -> Column:
    """Normalise a rate to a ratio. Some sources report percentages, so values above 1 are divided by 100."""
    return F.when(rate > 1, rate / 100).otherwise(rate)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value.cast("double")) < float("inf")
