"""Strict text-to-type conversion for landed feed fields.

Every landed field is text.  A field is trimmed of surrounding spaces and an
empty result is NULL.  A non-NULL field that does not match its type makes the
whole record unconvertible; the raw load skips such records and the quarantine
keeps them.  All checks are built-in expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted for each field type.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
MONEY_SHAPE = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?$"
COUNT_SHAPE = r"^-?[0-9]+$"
# A key written as an integer with a zero fraction, such as 12.0.
ZERO_FRACTION_KEY = r"^([0-9]+)\.0+$"

MONEY_TYPE = "decimal(10,2)"


def clean_text(c: Column) -> Column:
    """Trim surrounding spaces; empty text becomes NULL."""
    t = F.trim(c)
    return F.when(t != F.lit(""), t)


def normalize_key(t: Column) -> Column:
    """Drop a zero fraction from an integer-like key: '12.0' -> '12'."""
    return F.regexp_replace(t, ZERO_FRACTION_KEY, "$1")


def date_value(t: Column) -> Column:
    """Typed date, or NULL when the text is not a real yyyy-mm-dd day.

    The shape check admits only the accepted layouts; the cast then rejects
    impossible days such as 2023-02-30.
    """
    return F.when(t.rlike(DATE_SHAPE), F.substring(t, 1, 10).try_cast("date"))


def time_value(t: Column) -> Column:
    """Typed timestamp without zone; a bare date means midnight."""
    return F.when(t.rlike(TIME_SHAPE), t.try_cast("timestamp_ntz"))


def money_value(t: Column) -> Column:
    return F.when(t.rlike(MONEY_SHAPE), t.cast(MONEY_TYPE))


def count_value(t: Column) -> Column:
    return F.when(t.rlike(COUNT_SHAPE), t.try_cast("bigint"))


# Converter per field kind: (typed value from cleaned text, Spark type name).
CONVERTERS = {
    "key": (normalize_key, "string"),
    "text": (lambda t: t, "string"),
    "date": (date_value, "date"),
    "time": (time_value, "timestamp_ntz"),
    "money": (money_value, MONEY_TYPE),
    "count": (count_value, "bigint"),
}


def typed(kind: str, t: Column) -> Column:
    fn, type_name = CONVERTERS[kind]
    return fn(t).cast(type_name)
