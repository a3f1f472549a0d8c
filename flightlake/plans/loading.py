"""Loader jobs: delivered lines and frames into catalog tables.

Each loader parses its feed once, writes the accepted rows to its table and
the rejected lines (file, line number, reason, text) to a quarantine table,
and returns what it loaded with the catalog listing and the table's
description.  The ``(spark, folder)`` functions run a loader over a folder of
Parquet tables and return the loaded table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import ENGINE_INFO_FIELDS, LEGACY_FLIGHT_FIELDS, LEGACY_FLIGHT_INT_FIELDS
from flightlake.plans import common
from flightlake.plans.common import AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, with_ctes
from flightlake.session import qualified, run_folder
from flightlake.sources import feeds, legacy, recorder, tables

AIRCRAFT_TYPE_TABLE = "aircrafttype"
ENGINE_INFO_TABLE = "engine_information"
LEGACY_FLIGHT_TABLE = "legacy_flight_information"
LEGACY_FLIGHT_TYPED_TABLE = "legacy_flight_information_typed"
LEGACY_FRAME_TABLE = "legacy_engine_ts"
LEGACY_INFERRED_TABLE = "legacy_engine_ts_inferred"
DEFAULT_FROM = 29
EMPLOYEE_LO, EMPLOYEE_HI, EMPLOYEE_PARTITIONS = 10001, 499999, 10


@dataclass
class LoadReport:
    """What a loader produced: the table, its rejects, the catalog listing
    and the loaded table's description."""

    table: DataFrame
    rejects: DataFrame
    tables: DataFrame
    description: DataFrame


def _report(spark: SparkSession, name: str, table: DataFrame, rejects: DataFrame) -> LoadReport:
    db = name.split(".")[0] if "." in name else None
    return LoadReport(table, rejects, tables.list_tables(spark, db), tables.describe_table(spark, name))


def load_parsed(spark: SparkSession, parsed: DataFrame, name: str) -> LoadReport:
    """Overwrite managed table ``name`` with the accepted rows and
    ``<name>_rejects`` with the rejected lines."""
    name = qualified(spark, name)
    table = tables.save_managed_table(feeds.accepted(parsed), name)
    rejects = tables.save_managed_table(feeds.rejected(parsed), f"{name}_rejects")
    return _report(spark, name, table, rejects)


def load_aircraft_type_lines(spark: SparkSession, lines: DataFrame, name: str = AIRCRAFT_TYPE_TABLE) -> LoadReport:
    return load_parsed(spark, feeds.parse_aircraft_types(lines), name)


def load_engine_info_lines(spark: SparkSession, lines: DataFrame, name: str = ENGINE_INFO_TABLE) -> LoadReport:
    return load_parsed(spark, feeds.parse_engine_info(lines), name)


def load_aircraft_types(spark: SparkSession, folder: str) -> DataFrame:
    """Pipe-delimited aircraft-type lines into the managed table ``aircrafttype``."""
    return load_aircraft_type_lines(spark, feeds.read_table(spark, folder, "aircraft_type_feed")).table


LOAD_AIRCRAFT_TYPES_SQL = with_ctes(AIRCRAFT_TYPES_CTE, body="""
SELECT AIRCRFT_TYP_CD, NO_OF_ENGS, VLD_ARFRMR_NM, SRC_ARFRMR_NM, ARFRMR_VLDTN_DT, LGCL_DEL_IND, JOB_CONTROL_ID
FROM aircraft_types""")


def load_engine_information(spark: SparkSession, folder: str) -> DataFrame:
    """13-field KEY=value record lines into the managed table ``engine_information``."""
    return load_engine_info_lines(spark, feeds.read_table(spark, folder, "engine_info_feed")).table


LOAD_ENGINE_INFORMATION_SQL = with_ctes(ENGINE_RECORDS_CTE, body=f"SELECT {', '.join(ENGINE_INFO_FIELDS)} FROM engine_records")


def load_recorder_frames(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the recorder frames as Parquet and register ``engine_timeseries``."""
    return load_frames(spark, common.frames(spark, folder), target or run_folder(spark, "frames"))


def load_frames(spark: SparkSession, frames: DataFrame, target: str, table: str = recorder.FRAME_TABLE) -> DataFrame:
    """Store frames under ``target`` and point the frame table at them.

    Columns must follow the export's numbering.  A first load sets their types;
    later ones are refused if a column's type differs from the table's.
    """
    table = qualified(spark, table)
    layout = recorder.registered_layout(spark, table) or recorder.layout_of(frames)
    return recorder.store_frames(spark, frames, target, layout, table)


def legacy_flight_lines_to_table(spark: SparkSession, lines: DataFrame, csv_folder: str, name: str,
                                 table_folder: str, typed: bool) -> LoadReport:
    """Legacy flight lines → CSV with header → comma-delimited table.

    The table is created if absent and the CSV is appended to it, so each
    run adds its rows again; empty text values read back as null.
    """
    name = qualified(spark, name)
    parsed = feeds.parse_legacy_flights(lines, typed=typed)
    ok = feeds.accepted(parsed)
    text = ok.select(*[X.empty_to_null(F.col(c)).alias(c) if c not in LEGACY_FLIGHT_INT_FIELDS or not typed
                       else F.col(c) for c in LEGACY_FLIGHT_FIELDS])
    tables.write_csv(text, csv_folder)
    tables.create_csv_table(spark, name, text.schema, table_folder)
    table = tables.append_csv_into_table(spark, csv_folder, name)
    rejects = tables.save_managed_table(feeds.rejected(parsed), f"{name}_rejects")
    return _report(spark, name, table, rejects)


def _fresh_legacy_table(spark: SparkSession, folder: str, name: str, typed: bool) -> DataFrame:
    lines = feeds.read_table(spark, folder, "flight_record_feed")
    run = run_folder(spark, name)
    # A run into an empty table: the table is registered over this run's folder.
    spark.sql(f"DROP TABLE IF EXISTS {qualified(spark, name)}")
    return legacy_flight_lines_to_table(spark, lines, f"{run}/csv", name, f"{run}/table", typed).table


def load_legacy_flight_info(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy 10-field flight lines as text, via CSV, into a delimited table."""
    return _fresh_legacy_table(spark, folder, LEGACY_FLIGHT_TABLE, typed=False)


def load_legacy_flight_info_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy flight lines with integer record number and config version."""
    return _fresh_legacy_table(spark, folder, LEGACY_FLIGHT_TYPED_TABLE, typed=True)


def legacy_frames_to_text_table(spark: SparkSession, lines: DataFrame, csv_folder: str, name: str) -> DataFrame:
    """Legacy frame lines → CSV with header → CSV table with declared
    DECIMAL(10,0) and INT columns over that folder."""
    name = qualified(spark, name)
    tables.write_csv(legacy.frame_rows(lines), csv_folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    tables.create_csv_table(spark, name, legacy.TEXT_TABLE_SCHEMA, csv_folder)
    return spark.table(name)


def load_legacy_frames_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy frame CSV lines into the declared-type text table."""
    lines = feeds.read_table(spark, folder, "legacy_frame_lines")
    return legacy_frames_to_text_table(spark, lines, run_folder(spark, "legacy_frames"), LEGACY_FRAME_TABLE)


def legacy_frames_from_offset(spark: SparkSession, folder: str, bound: int = DEFAULT_FROM) -> DataFrame:
    """Rows of the legacy decimal frame table with OFFSET at least ``bound``."""
    return load_legacy_frames_text_table(spark, folder).filter(F.col("OFFSET") >= F.lit(bound))


def legacy_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, mean, sample deviation and count of legacy frame offsets."""
    return legacy.offset_summary(feeds.read_table(spark, folder, "legacy_frame_lines"))


_LEGACY_ROWS_CTE = r"""
ll AS (SELECT source_file, line_no, regexp_replace(line, '\r$', '') AS line FROM legacy_frame_lines),
ld AS (SELECT *, string_split(line, ',') AS c FROM ll WHERE line <> '' AND lower(split_part(line, ',', 1)) <> 'offset')
"""
LEGACY_OFFSET_SUMMARY_SQL = with_ctes(_LEGACY_ROWS_CTE, """
o AS (SELECT CASE WHEN regexp_full_match(trim(c[1]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                  THEN TRY_CAST(trim(c[1]) AS DOUBLE) END AS v FROM ld)""", body="""
SELECT max(v) AS MAX_OFFSET, min(v) AS MIN_OFFSET, avg(v) AS AVG_OFFSET, stddev_samp(v) AS STD_OFFSET,
       count(v) AS CNT_OFFSET FROM o""")


def _legacy_decimal_sql(i: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim(c[{i}]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN CAST(round(TRY_CAST(trim(c[{i}]) AS DECIMAL(38,10))) AS DECIMAL(10,0)) END")


def _legacy_int_sql(i: int) -> str:
    return f"CASE WHEN regexp_full_match(trim(c[{i}]), '[+-]?[0-9]+') THEN TRY_CAST(trim(c[{i}]) AS INTEGER) END"


_LEGACY_COLUMNS_SQL = ", ".join(
    [f"{_legacy_decimal_sql(1)} AS OFFSET"]
    + [f"{_legacy_decimal_sql(i + 2)} AS LP{i}" for i in range(5)]
    + [f"{_legacy_int_sql(i + 2)} AS LP{i}" for i in range(5, 11)])

LOAD_LEGACY_FRAMES_TEXT_TABLE_SQL = with_ctes(
    _LEGACY_ROWS_CTE, body=f"SELECT source_file, line_no, {_LEGACY_COLUMNS_SQL} FROM ld")
LEGACY_FRAMES_FROM_OFFSET_SQL = with_ctes(
    _LEGACY_ROWS_CTE, f"t AS (SELECT source_file, line_no, {_LEGACY_COLUMNS_SQL} FROM ld)",
    body=f"SELECT * FROM t WHERE \"OFFSET\" >= {DEFAULT_FROM}")


def load_legacy_frames_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy frame files read with header and inferred types, stored as
    Parquet, and materialised as a table from that Parquet."""
    lines = feeds.read_table(spark, folder, "legacy_frame_lines")
    run = run_folder(spark, "legacy_inferred")
    legacy.write_files(lines, f"{run}/files")
    legacy.read_inferred(spark, f"{run}/files").write.mode("errorifexists").parquet(f"{run}/parquet")
    spark.read.parquet(f"{run}/parquet").createOrReplaceTempView("legacy_engine_ts_parquet")
    name = qualified(spark, LEGACY_INFERRED_TABLE)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{run}/table' "
              "AS SELECT * FROM legacy_engine_ts_parquet")
    return spark.table(name)


def describe_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the three tables the current loaders register."""
    load_aircraft_types(spark, folder)
    load_engine_information(spark, folder)
    load_recorder_frames(spark, folder)
    db = qualified(spark, "x").split(".")[0]
    names = [r["tableName"] for r in tables.list_tables(spark, db).collect()]
    wanted = [AIRCRAFT_TYPE_TABLE, ENGINE_INFO_TABLE, recorder.FRAME_TABLE]
    missing = [n for n in wanted if n not in names]
    if missing:
        raise RuntimeError(f"loaded tables not in the catalog: {missing}")
    return tables.table_columns(spark, [f"{db}.{n}" for n in wanted])


def feed_rejects(aircraft_lines: DataFrame, engine_lines: DataFrame, flight_lines: DataFrame) -> DataFrame:
    """Rejected lines of the three record feeds with feed name and reason."""
    parts = [
        ("aircraft_type_feed", feeds.parse_aircraft_types(aircraft_lines)),
        ("engine_info_feed", feeds.parse_engine_info(engine_lines)),
        ("flight_record_feed", feeds.parse_legacy_flights(flight_lines, typed=True)),
    ]
    out = None
    for name, parsed in parts:
        r = feeds.rejected(parsed).select(F.lit(name).alias("feed"), "source_file", "line_no",
                                          F.col(feeds.REASON).alias("reason"), "line")
        out = r if out is None else out.unionByName(r)
    return out


def feed_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per feed and reason; the lines go to a quarantine table."""
    rejects = feed_rejects(*(feeds.read_table(spark, folder, t)
                             for t in ("aircraft_type_feed", "engine_info_feed", "flight_record_feed")))
    quarantine = tables.save_managed_table(rejects, qualified(spark, "feed_quarantine"))
    return quarantine.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("lines"))


def engine_records_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted engine records with ids, positions, versions and dates typed."""
    r = feeds.engine_records(spark, folder, keep=("received_at",))
    typed = {
        "FFD_ID": X.integer_text(F.col("FFD_ID"), "bigint"),
        "ADI_FLIGHT_RECORD_NUMBER": X.integer_text(F.col("ADI_FLIGHT_RECORD_NUMBER"), "bigint"),
        "EXPORT_CONFIG_VERSION": X.integer_text(F.col("EXPORT_CONFIG_VERSION"), "int"),
        "ENGINE_POSITION": X.integer_text(F.col("ENGINE_POSITION"), "int"),
        "FLIGHT_DATE_EXACT": X.utc_time(F.col("FLIGHT_DATE_EXACT")),
        "DECODE_GENERATION_DATE": X.utc_time(F.col("DECODE_GENERATION_DATE")),
    }
    return r.select(*[typed.get(c, F.col(c)).alias(c) for c in ENGINE_INFO_FIELDS], "received_at")


def recorder_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write frames as wide CSV with a header, read them back by position."""
    frames = common.frames(spark, folder)
    layout = recorder.layout_of(frames)
    target = run_folder(spark, "frames_csv")
    recorder.write_wide_csv(frames, target, compression="gzip")
    return recorder.read_wide_csv(spark, target, layout)


def employee_names(employees: DataFrame, lo: int = EMPLOYEE_LO, hi: int = EMPLOYEE_HI) -> DataFrame:
    """emp_no and full name of employees with lo <= emp_no <= hi."""
    return employees.filter(F.col("emp_no").between(lo, hi)).select(
        "emp_no", X.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))


def read_employee_names(spark: SparkSession, folder: str) -> DataFrame:
    """Employees' full names in the key range 10001..499999.

    Reads the staff table's Parquet copy; against a live database the same
    job reads through :func:`flightlake.sources.jdbc.read_key_ranges`.
    """
    return employee_names(feeds.read_table(spark, folder, "employees"))


READ_EMPLOYEE_NAMES_SQL = f"""
SELECT emp_no, CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
                    ELSE concat_ws(' ', first_name, last_name) END AS full_name
FROM employees WHERE emp_no BETWEEN {EMPLOYEE_LO} AND {EMPLOYEE_HI}"""

ENGINE_RECORDS_TYPED_SQL = with_ctes(ENGINE_RECORDS_CTE, body="""
SELECT CASE WHEN regexp_full_match(FFD_ID, '[+-]?[0-9]+') THEN TRY_CAST(FFD_ID AS BIGINT) END AS FFD_ID,
  AIRCRAFT_TYPE, CUSTOMER_ICAO_CODE, TAIL_NUMBER,
  CASE WHEN regexp_full_match(ADI_FLIGHT_RECORD_NUMBER, '[+-]?[0-9]+') THEN TRY_CAST(ADI_FLIGHT_RECORD_NUMBER AS BIGINT) END
    AS ADI_FLIGHT_RECORD_NUMBER,
  CASE WHEN regexp_full_match(EXPORT_CONFIG_VERSION, '[+-]?[0-9]+') THEN TRY_CAST(EXPORT_CONFIG_VERSION AS INTEGER) END
    AS EXPORT_CONFIG_VERSION,
  FLIGHT_NUMBER,
  CASE WHEN regexp_full_match(FLIGHT_DATE_EXACT, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(FLIGHT_DATE_EXACT || 'Z' AS TIMESTAMPTZ) END AS FLIGHT_DATE_EXACT,
  CASE WHEN regexp_full_match(DECODE_GENERATION_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(DECODE_GENERATION_DATE || 'Z' AS TIMESTAMPTZ) END AS DECODE_GENERATION_DATE,
  AIRPORT_DEPART, AIRPORT_DESTINATION,
  CASE WHEN regexp_full_match(ENGINE_POSITION, '[+-]?[0-9]+') THEN TRY_CAST(ENGINE_POSITION AS INTEGER) END
    AS ENGINE_POSITION,
  FILE_TYPE, received_at
FROM engine_records""")
