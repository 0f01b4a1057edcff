"""Normalise and parse the string fields of a campaign record. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than the input format allows ('1e3' as money, '2024-1-5' as a
# date), so each cast is guarded by a strict regex.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
FLOAT_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalise(text: Column | str) -> Column:
    """Lowercase a string and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.trim(F.lower(text))


def strip_currency(cost: Column | str) -> Column:
    """Remove dollar signs and thousands separators: '$12,480.00' becomes the string '12480.00'."""
    return F.replace(F.replace(cost, F.lit("$")), F.lit(","))


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as the integer type `dtype`. Return null on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional fraction and exponent."""
    value = text.try_cast("double")
    return F.when(text.rlike(FLOAT_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_cost(cost: Column | str) -> Column:
    """Parse a dollar amount as a decimal, rounded to cents with ties away from zero."""
    amount = strip_currency(cost)
    return F.when(amount.rlike(DECIMAL_PATTERN), amount.try_cast("decimal(18,2)"))


def parse_duration(duration: Column | str) -> Column:
    """Parse a duration such as '30 days' or '30' into a number of days."""
    return parse_integer(F.replace(duration, F.lit(" days")))


def parse_date(date: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format. A column that is already a date passes through."""
    return F.when(date.cast("string").rlike(ISO_DATE_PATTERN), date.try_cast("date"))


def gender(audience: Column | str) -> Column:
    """Extract the first 'women', 'men' or 'all' from a normalised audience, or '' if there is no match."""
    return F.regexp_extract(audience, "women|men|all", 0)


def age_group(audience: Column | str) -> Column:
    """Extract the first age range, such as '25-34', from an audience, or '' if there is no match."""
    return F.regexp_extract(audience, "(?<![0-9])[0-9]++-[0-9]+", 0)
