"""Column expressions that parse and print series of numbers.

Everything here is a native Spark expression, so parsing stays inside
whole-stage code generation and works unchanged on streaming DataFrames.

Numbers are accepted in plain or exponent notation only (``12``, ``-0.5``,
``.5``, ``3.``, ``1e-3``).  Words, ``NaN``, ``Infinity``, Java suffixes such as
``1d`` and hexadecimal forms are rejected, as are values that overflow to an
infinite double (``1e999``).  Patterns use ``\\A`` and ``\\z`` anchors because
``$`` in Java regular expressions also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One number in plain or exponent notation.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A field: optional spaces, tabs and carriage returns around one number.
FIELD_PATTERN = r"\A[ \t\r]*(" + NUMBER_PATTERN + r")[ \t\r]*\z"
EDGE_SPACE = r"\A[ \t\r]+|[ \t\r]+\z"
SPACE_RUN = r"[ \t\r]+"
TRAILING_COMMAS = r",+\z"
ONLY_WHITESPACE = r"\A\s*\z"
MAX_DOUBLE = 1.7976931348623157e308


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_double(field: Column | str) -> Column:
    """The field as a finite double, or null when it is not one number."""
    text = F.regexp_extract(col_of(field), FIELD_PATTERN, 1)
    value = text.try_cast("double")
    return F.when(F.abs(value) <= F.lit(MAX_DOUBLE), value)


def parse_fields(fields: Column) -> Column:
    """array<string> -> array<double>, null elements where a field is not a number."""
    return F.transform(fields, strict_double)


def all_present(values: Column) -> Column:
    """True when no element of the array is null (an empty array passes)."""
    return F.forall(values, lambda x: x.isNotNull())


def strip_edges(text: Column | str) -> Column:
    """Remove spaces, tabs and carriage returns at both ends."""
    return F.regexp_replace(col_of(text), EDGE_SPACE, "")


def split_on_space_runs(text: Column) -> Column:
    return F.split(text, SPACE_RUN)


def format_numbers(values: Column | str, sep: str = ",") -> Column:
    """Join doubles as decimal text that reads back as the same doubles.

    Null elements print as empty fields, so a series with a gap never decodes
    as a shorter valid one.
    """
    return F.array_join(F.transform(col_of(values), lambda x: x.cast("string")), sep, "")


def two_digits(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_day(ts: Column | str) -> Column:
    """The date of a ``timestamp`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def format_utc_seconds(ts: Column | str) -> Column:
    """Format a ``timestamp`` as ``dd-MM-yyyy HH:mm:ss`` in UTC.

    Built from epoch seconds so the text does not depend on the session time
    zone.
    """
    secs = F.unix_seconds(col_of(ts))
    sod = F.pmod(secs, F.lit(86400))
    return F.concat(
        F.date_format(utc_day(ts), "dd-MM-yyyy"), F.lit(" "),
        two_digits(F.floor(sod / 3600)), F.lit(":"),
        two_digits(F.floor(F.pmod(sod, 3600) / 60)), F.lit(":"),
        two_digits(F.pmod(sod, 60)))


def format_local_seconds(ts: Column | str) -> Column:
    """Format a ``timestamp_ntz`` wall-clock value as ``dd-MM-yyyy HH:mm:ss``."""
    return F.date_format(col_of(ts), "dd-MM-yyyy HH:mm:ss")
