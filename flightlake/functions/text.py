"""Column expressions for reading delivered text: fields, pairs, numbers, times.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
UTC_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_fields(line: Column, delimiter: str, drop_trailing_empty: bool = False) -> Column:
    """Split on a literal delimiter, keeping empty pieces.

    With ``drop_trailing_empty`` one empty piece at the end (a line ending in
    the delimiter) is not counted; an empty line then has no pieces.
    """
    pieces = F.split(line, _regex_literal(delimiter), -1)
    if not drop_trailing_empty:
        return pieces
    n = F.size(pieces)
    return F.when(F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, n - 1)).otherwise(pieces)


def pair_key(piece: Column) -> Column:
    """Text before the first ``=`` of a ``KEY=value`` piece (null without ``=``)."""
    return F.when(F.instr(piece, "=") > 0, F.substring_index(piece, "=", 1))


def pair_value(piece: Column) -> Column:
    """Text after the first ``=``: ``K=a=b`` gives ``a=b``, ``K=`` gives ''."""
    return F.get(F.split(piece, "=", 2), 1)


def integer_text(text: Column, kind: str = "int") -> Column:
    """An optionally signed integer that fits ``kind``; otherwise null.

    Unlike a cast this refuses spaces, fractions and exponents.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def is_bad_integer(text: Column, kind: str = "int", empty_is_bad: bool = False) -> Column:
    """True where ``text`` is not an integer of ``kind``; an empty field is
    bad only when ``empty_is_bad``.  Null text counts as empty."""
    empty = text.isNull() | (text == F.lit(""))
    bad = integer_text(text, kind).isNull()
    return F.when(empty, F.lit(empty_is_bad)).otherwise(bad)


def decimal_text(text: Column) -> Column:
    """A decimal number after trimming spaces, as a double; '', ``NaN`` and
    any other text give null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def numeric_value(col: Column, data_type: T.DataType) -> Column:
    """A channel's value read as a number: numbers as they are, text by
    :func:`decimal_text`."""
    if isinstance(data_type, T.StringType):
        return decimal_text(col)
    if isinstance(data_type, T.NumericType):
        return col.cast("double")
    return F.lit(None).cast("double")


def utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant; other text null.

    The zone is part of the parsed text, so the result does not depend on
    the session time zone.
    """
    return F.when(
        text.rlike(UTC_TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def full_name(first: Column, last: Column) -> Column:
    """``first last``; one part alone when the other is null; null if both are."""
    return F.when(first.isNull() & last.isNull(), F.lit(None)).otherwise(F.concat_ws(" ", first, last))


def _regex_literal(s: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in s)
