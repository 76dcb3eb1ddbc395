"""Parsing comma-separated lines by position into typed columns.

The source systems write plain comma-separated text with no quoting rules:
a field ends at the next comma, quotes are ordinary characters, nothing is
trimmed and an empty field is NULL.  ``parse_fields`` turns a text column
into the columns of a schema, bound by position, and says for every line
whether it parsed and, if not, why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import calendar_date, parse_iso_date

# Reasons a line is set aside.
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

_INTEGER = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _parse_timestamp(text: Column) -> Column:
    """A date with a time; a date alone is its midnight."""
    text = F.when(text.rlike(_DATE), F.concat(text, F.lit(" 00:00:00"))).otherwise(text)

    def part(start: int, length: int) -> Column:
        return F.substr(text, F.lit(start), F.lit(length)).cast("int")

    day = calendar_date(part(1, 4), part(6, 2), part(9, 2))
    clock_ok = part(12, 2).between(0, 23) & part(15, 2).between(0, 59) & part(18, 2).between(0, 59)
    stamp = F.make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(text.rlike(_TIMESTAMP), F.when(day.isNotNull() & clock_ok, stamp))


def typed_field(text: Column, data_type: T.DataType) -> tuple[Column, Column]:
    """``(value, ok)`` for one field: its typed value and whether it parsed.

    An empty field is NULL and always parses.
    """
    empty = text == ""
    if isinstance(data_type, T.StringType):
        return F.when(~empty, text), F.lit(True)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        value = F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    elif isinstance(data_type, T.DateType):
        value = parse_iso_date(text)
    elif isinstance(data_type, T.TimestampNTZType):
        value = _parse_timestamp(text)
    else:
        raise TypeError(f"no positional parser for {data_type.simpleString()}")
    return F.when(~empty, value), empty | value.isNotNull()


def split_fields(line: Column) -> Column:
    """The line's fields: split on every comma, empty fields kept."""
    return F.split(line, ",", -1)


def parse_fields(fields: Column, schema: T.StructType) -> tuple[list[Column], Column]:
    """Typed columns of ``schema`` bound by position, and the reason a line fails.

    ``fields`` is a column holding :func:`split_fields` of the line; select it
    first so the split runs once per line, not once per field.  The reason is
    NULL for a good line, ``field_count`` when splitting on every comma gives
    the wrong number of fields, and ``bad_value`` when a numeric or date field
    does not parse.
    """
    count_ok = F.size(fields) == len(schema.fields)
    values, oks = [], []
    for i, field in enumerate(schema.fields):
        value, ok = typed_field(F.get(fields, i), field.dataType)
        values.append(F.when(count_ok, value).alias(field.name))
        oks.append(ok)
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    reason = F.when(~count_ok, F.lit(FIELD_COUNT)).when(~all_ok, F.lit(BAD_VALUE))
    return values, reason


def with_parsed_fields(lines: DataFrame, text: Column, schema: T.StructType) -> DataFrame:
    """``lines`` plus the typed columns of ``schema`` and ``reason``, parsed from ``text`` once per line.

    A filter on parsed columns would otherwise be moved below the parsing and
    parse each line again for every column it reads; it does not pass a
    generator, here one with a single row.
    """
    split = lines.withColumn("__fields", split_fields(text))
    values, reason = parse_fields(F.col("__fields"), schema)
    parsed = split.select(*lines.columns, F.struct(*values, reason.alias("reason")).alias("__parsed"))
    return parsed.select(*lines.columns, F.inline(F.array("__parsed")))
