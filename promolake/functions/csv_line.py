"""Parse a line of a delivered CSV file as an RFC 4180 record.

Spark's CSV parser silently repairs malformed quoting and pads short lines, so it only receives
lines validated by a regex. Nearly all lines take this fast path, which costs one match and one
parse. The rest fall back to a regex split and are validated cell by cell.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.functions.text import parse_double, parse_integer
from promolake.schema import NUMERIC_FIELDS, RECORD_SCHEMA, ddl

Cells = Mapping[str, Column]

# Atomic groups keep matching linear and avoid stack overflows on long fields. An escaped (doubled)
# quote matches as the end of one quoted segment and the start of the next.
_FIELD = r'(?>(?>"[^"]*")++|[^",\r\n]*)'

# Characters that Spark's parser drops or treats as line terminators, even inside quotes.
_CONTROL_CHARS = r"\x00\r\n\x{FFFF}"
_PLAIN_TEXT = rf'(?>(?>"[^"{_CONTROL_CHARS}]*")++|[^",{_CONTROL_CHARS}]*)'

# Unquoted numbers that are too short to overflow their type.
_PLAIN_NUMBER = {
    "bigint": r"(?:-?[0-9]{1,18}+)",
    "int": r"(?:-?[0-9]{1,9}+)",
    "double": r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?+)",
}

_PARSER_OPTIONS = {"escape": '"'}


def is_well_formed(line: Column) -> Column:
    """Check that the line's quoting is valid, regardless of the field count."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_record_shape(line: Column) -> Column:
    """Check that the line is well formed and has one field per column of the campaign record schema."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(RECORD_SCHEMA) - 1}}}\z")


def is_plain_record(line: Column, numbers_required: bool = False) -> Column:
    """Check whether the line can take the fast path. Accepts nearly all valid lines and no invalid ones."""
    quantifier = "" if numbers_required else "?+"
    fields = [
        _PLAIN_TEXT if t == "string" else _PLAIN_NUMBER[t] + quantifier
        for t in RECORD_SCHEMA.values()
    ]
    return line.rlike(rf"\A{','.join(fields)}\z")


def split_cells(line: Column) -> Column:
    """Split a line into a struct of unquoted cells, null where empty. The line must satisfy `has_record_shape`."""
    fallback = _apply_to_cells(
        line,
        lambda cells: F.struct(*[cell.alias(name) for name, cell in cells.items()]),
    )
    fast_path = F.from_csv(
        line, ddl(dict.fromkeys(RECORD_SCHEMA, "string")), _PARSER_OPTIONS
    )
    return F.when(line.rlike(f"[{_CONTROL_CHARS}]"), fallback).otherwise(fast_path)


def typed_record(line: Column, numbers_required: bool = False) -> Column:
    """Parse a line into a typed struct, with empty cells as null. Return null if the line is invalid."""

    def validate_and_cast(cells: Cells) -> Column:
        record = F.struct(
            *[
                cells[name].try_cast(dtype).alias(name)
                for name, dtype in RECORD_SCHEMA.items()
            ]
        )
        return F.when(first_bad_number(cells, numbers_required).isNull(), record)

    fast_path = F.from_csv(line, ddl(RECORD_SCHEMA), _PARSER_OPTIONS)
    fallback = _apply_to_cells(line, validate_and_cast)
    return F.when(is_plain_record(line, numbers_required), fast_path).when(
        has_record_shape(line), fallback
    )


def get_parse_error(
    line: Column, numbers_required: bool = False
) -> tuple[Column, Column]:
    """Return why `typed_record` rejects a line and, for 'bad_number', the first invalid column. Null if valid."""
    bad_column = F.when(
        has_record_shape(line),
        _apply_to_cells(line, lambda cells: first_bad_number(cells, numbers_required)),
    )
    reason = (
        F.when(is_plain_record(line, numbers_required), None)
        .when(~is_well_formed(line), "bad_quoting")
        .when(~has_record_shape(line), "field_count")
        .when(bad_column.isNotNull(), "bad_number")
    )
    return reason, bad_column


def first_bad_number(cells: Cells, required: bool) -> Column:
    """Return the name of the first numeric column whose value is invalid for its type, or null."""

    def is_invalid(cell: Column, dtype: str) -> Column:
        parses_to_null = (
            parse_double(cell) if dtype == "double" else parse_integer(cell, dtype)
        ).isNull()
        return parses_to_null if required else cell.isNotNull() & parses_to_null

    return F.coalesce(
        *[
            F.when(is_invalid(cells[name], RECORD_SCHEMA[name]), name)
            for name in NUMERIC_FIELDS
        ]
    )


def cell_array(line: Column) -> Column:
    """Split a well-formed line with any number of fields into an array of unquoted cells, null where empty."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1),
        unquote,
    )


def _apply_to_cells(line: Column, build_expr: Callable[[Cells], Column]) -> Column:
    """Build an expression from the line's cells, binding them to a lambda argument so the line is split only once."""

    def build_from_array(cells: Column) -> Column:
        return build_expr(
            {name: F.get(cells, index) for index, name in enumerate(RECORD_SCHEMA)}
        )

    return F.transform(F.array(cell_array(line)), build_from_array)[0]
