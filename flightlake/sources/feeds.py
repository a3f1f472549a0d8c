"""Record feeds: delivered text lines parsed into typed rows plus rejects.

A feed is a DataFrame of delivered lines with ``source_file``, ``line_no``,
``line`` and (usually) ``received_at``.  Each parser returns the lines with
their parsed columns and a ``reject_reason`` that is null for accepted
lines, so one pass over the feed yields both the table and its quarantine.
The first reason that applies wins, in the order ``empty_line``,
``too_few_fields``, ``missing_equals``, ``key_mismatch``, ``bad_integer``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import (
    AIRCRAFT_TYPE_FIELDS,
    AIRCRAFT_TYPE_INT_FIELDS,
    ENGINE_INFO_FIELDS,
    LEGACY_FLIGHT_FIELDS,
    LEGACY_FLIGHT_INT_FIELDS,
)

LINE_COLUMNS = ("source_file", "line_no", "received_at")
REASON = "reject_reason"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _line_columns(lines: DataFrame) -> list[Column]:
    cols = [F.col(c) for c in LINE_COLUMNS if c in lines.columns]
    return cols


def _first_reason(*rules: tuple[str, Column]) -> Column:
    expr = None
    for reason, cond in reversed(rules):
        expr = F.when(cond, F.lit(reason)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def parse_aircraft_types(lines: DataFrame) -> DataFrame:
    """Pipe-delimited aircraft-type lines bound by position to the 7 fields.

    Fields after the seventh are ignored; text is kept exactly (a double
    quote is an ordinary character); an empty field is null; the engine
    count and job id must be empty or an optionally signed integer.
    """
    fields = X.split_fields(F.col("line"), "|")
    n = F.size(fields)
    raw = {name: F.get(fields, i) for i, name in enumerate(AIRCRAFT_TYPE_FIELDS)}
    bad_int = F.lit(False)
    for name in AIRCRAFT_TYPE_INT_FIELDS:
        bad_int = bad_int | X.is_bad_integer(raw[name], "int", empty_is_bad=False)
    reason = _first_reason(
        ("empty_line", F.col("line") == F.lit("")),
        ("too_few_fields", n < len(AIRCRAFT_TYPE_FIELDS)),
        ("bad_integer", bad_int),
    )
    values = []
    for name in AIRCRAFT_TYPE_FIELDS:
        v = X.empty_to_null(raw[name])
        if name in AIRCRAFT_TYPE_INT_FIELDS:
            v = X.integer_text(v, "int")
        values.append(F.when(reason.isNull(), v).alias(name))
    return lines.select(*_line_columns(lines), F.col("line"), *values, reason.alias(REASON))


def _parse_pairs(lines: DataFrame, fields: tuple[str, ...], check_keys: bool,
                 int_fields: tuple[str, ...] = ()) -> DataFrame:
    pieces = X.split_fields(F.col("line"), ";", drop_trailing_empty=True)
    used = F.slice(pieces, 1, len(fields))
    missing_eq = F.exists(used, lambda p: F.instr(p, "=") == 0)
    rules = [
        ("empty_line", F.col("line") == F.lit("")),
        ("too_few_fields", F.size(pieces) < len(fields)),
        ("missing_equals", missing_eq),
    ]
    if check_keys:
        keys = F.transform(used, lambda p: F.substring_index(p, "=", 1))
        rules.append(("key_mismatch", keys != F.array(*[F.lit(k) for k in fields])))
    values = {name: X.pair_value(F.get(pieces, i)) for i, name in enumerate(fields)}
    if int_fields:
        bad = F.lit(False)
        for name in int_fields:
            bad = bad | X.is_bad_integer(values[name], "int", empty_is_bad=True)
        rules.append(("bad_integer", bad))
    reason = _first_reason(*rules)
    cols = []
    for name in fields:
        v = values[name]
        if name in int_fields:
            v = X.integer_text(v, "int")
        cols.append(F.when(reason.isNull(), v).alias(name))
    return lines.select(*_line_columns(lines), F.col("line"), *cols, reason.alias(REASON))


def parse_engine_info(lines: DataFrame, check_keys: bool = True) -> DataFrame:
    """13-field ``KEY=value;`` flight/engine record lines bound by position.

    One trailing empty piece is ignored, later pieces are ignored, a value is
    the text after the first ``=`` (kept exactly, '' included), and with
    ``check_keys`` every key must equal its column's name.
    """
    return _parse_pairs(lines, ENGINE_INFO_FIELDS, check_keys)


def parse_legacy_flights(lines: DataFrame, typed: bool = False) -> DataFrame:
    """10-field legacy ``KEY=value`` flight lines, keys not checked.

    With ``typed`` the record number and config version must be 32-bit
    integers (empty is rejected) and come out as ints.
    """
    ints = LEGACY_FLIGHT_INT_FIELDS if typed else ()
    return _parse_pairs(lines, LEGACY_FLIGHT_FIELDS, check_keys=False, int_fields=ints)


def accepted(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows: the record columns plus any line columns in ``keep``."""
    record = [c for c in parsed.columns if c not in (*LINE_COLUMNS, "line", REASON)]
    return parsed.filter(F.col(REASON).isNull()).select(*keep, *record)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, reason and the line itself."""
    cols = [c for c in (*LINE_COLUMNS, "line", REASON) if c in parsed.columns]
    return parsed.filter(F.col(REASON).isNotNull()).select(*cols)


def engine_records(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted flight/engine records of the engine record feed."""
    return accepted(parse_engine_info(read_table(spark, folder, "engine_info_feed")), keep)


def aircraft_types(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted aircraft-type rows of the aircraft-type feed."""
    return accepted(parse_aircraft_types(read_table(spark, folder, "aircraft_type_feed")), keep)


def named_fields(lines: DataFrame) -> DataFrame:
    """Lines of ``KEY=value;`` pieces with a map ``fields`` from field to value.

    No layout is assumed and no line is refused.  Fields and values stay as
    delivered; a value is the text after a piece's first ``=``, and null for a
    piece without one.  If a line repeats a field, its last piece counts.
    """
    pieces = F.filter(F.split("line", ";", -1), lambda p: p != "")
    pair = lambda p, i: F.struct(F.substring_index(p, "=", 1).alias("field"), (-i).alias("place"), X.pair_value(p).alias("value"))
    # Sorted, the last piece of a field comes first among those of that field.
    sorted_pairs = lines.withColumn("_pairs", F.array_sort(F.transform(pieces, pair)))
    last = F.filter("_pairs", lambda p, i: (i == 0) | (F.get("_pairs", i - 1)["field"] != p["field"]))
    return sorted_pairs.withColumn("fields", F.map_from_entries(F.transform(last, lambda p: F.struct(p["field"], p["value"])))).drop("_pairs")
