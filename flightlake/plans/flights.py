"""Flight, tail, route and arrival queries over the engine record feed."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import AIRCRAFT_TYPE_FIELDS, ENGINE_INFO_FIELDS
from flightlake.operators import flights as fl
from flightlake.operators import versions
from flightlake.operators.joins import join_small
from flightlake.operators.fleet import active_types
from flightlake.plans import common
from flightlake.plans.common import AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, with_ctes
from flightlake.session import qualified, run_folder
from flightlake.sources import feeds
from flightlake.sources.tables import save_managed_table

DEFAULT_LATE_DAYS = 180

_UTC = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _sql_time(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{_UTC}') THEN TRY_CAST({col} || 'Z' AS TIMESTAMPTZ) END)"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.engine_records(spark, folder, keep=feeds.LINE_COLUMNS)


def flight_leg_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight: attributes, engine records, frames and duration."""
    return fl.leg_summary(_records(spark, folder), fl.frames_extent(common.frames(spark, folder)))


FLIGHT_LEG_SUMMARY_SQL = with_ctes(ENGINE_RECORDS_CTE, f"""
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ADI_FLIGHT_RECORD_NUMBER ORDER BY
    {_sql_time('DECODE_GENERATION_DATE')} DESC NULLS LAST, received_at DESC NULLS LAST, FFD_ID ASC) AS rn
  FROM engine_records) WHERE rn = 1
), eng AS (
  SELECT ADI_FLIGHT_RECORD_NUMBER, count(DISTINCT FFD_ID) AS engine_records FROM engine_records GROUP BY ALL
), ext AS (
  SELECT ADI_FLIGHT_RECORD_NUMBER, count(*) AS frames, max(FRAME_OFFSET) - min(FRAME_OFFSET) AS duration_s
  FROM recorder_frames GROUP BY ALL
)""", body=f"""
SELECT b.ADI_FLIGHT_RECORD_NUMBER, CUSTOMER_ICAO_CODE AS airline, TAIL_NUMBER AS tail, AIRCRAFT_TYPE AS aircraft_type,
  FLIGHT_NUMBER AS flight_number, AIRPORT_DEPART AS depart, AIRPORT_DESTINATION AS destination,
  {_sql_time('FLIGHT_DATE_EXACT')} AS flight_date, e.engine_records, coalesce(x.frames, 0) AS frames, x.duration_s
FROM best b JOIN eng e USING (ADI_FLIGHT_RECORD_NUMBER) LEFT JOIN ext x USING (ADI_FLIGHT_RECORD_NUMBER)""")


def tail_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Per tail: flights, first and last flight date, airports visited."""
    return fl.tail_utilisation(feeds.engine_records(spark, folder))


TAIL_UTILISATION_SQL = with_ctes(ENGINE_RECORDS_CTE, body=f"""
SELECT TAIL_NUMBER AS tail, count(DISTINCT ADI_FLIGHT_RECORD_NUMBER) AS flights,
  min({_sql_time('FLIGHT_DATE_EXACT')}) AS first_flight, max({_sql_time('FLIGHT_DATE_EXACT')}) AS last_flight,
  count(DISTINCT ap) FILTER (WHERE ap NOT IN ('', 'UNKN')) AS airports
FROM (SELECT *, unnest([AIRPORT_DEPART, AIRPORT_DESTINATION]) AS ap FROM engine_records) GROUP BY TAIL_NUMBER""")


def airline_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per airline and route."""
    return fl.route_counts(feeds.engine_records(spark, folder))


AIRLINE_ROUTE_COUNTS_SQL = with_ctes(ENGINE_RECORDS_CTE, body="""
SELECT CUSTOMER_ICAO_CODE AS airline, AIRPORT_DEPART AS depart, AIRPORT_DESTINATION AS destination,
  count(DISTINCT ADI_FLIGHT_RECORD_NUMBER) AS flights FROM engine_records GROUP BY ALL""")


def approx_distinct_tails_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tails per airline, with exact record counts."""
    return fl.approx_tails_per_airline(feeds.engine_records(spark, folder))


def late_engine_records(spark: SparkSession, folder: str, late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Engine record lines that arrived more than ``late_days`` after the flight."""
    return fl.late_records(_records(spark, folder), late_days)


LATE_ENGINE_RECORDS_SQL = with_ctes(ENGINE_RECORDS_CTE, body=f"""
SELECT source_file, line_no, FFD_ID, ADI_FLIGHT_RECORD_NUMBER, fd AS flight_date, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(fd)) / 86400000000) AS INTEGER) AS lag_days
FROM (SELECT *, {_sql_time('FLIGHT_DATE_EXACT')} AS fd FROM engine_records)
WHERE epoch_us(received_at) - epoch_us(fd) > {DEFAULT_LATE_DAYS} * 86400000000""")


def monthly_flights_by_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights per month by manufacturer and type, with subtotals."""
    records = feeds.engine_records(spark, folder)
    types = active_types(feeds.aircraft_types(spark, folder)).select(
        F.col("AIRCRFT_TYP_CD").alias("AIRCRAFT_TYPE"), "VLD_ARFRMR_NM")
    return fl.monthly_rollup(join_small(records, types, "AIRCRAFT_TYPE").select(*ENGINE_INFO_FIELDS, "VLD_ARFRMR_NM"))


MONTHLY_FLIGHTS_BY_TYPE_ROLLUP_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, f"""
t AS (
  SELECT t.VLD_ARFRMR_NM AS manufacturer, r.AIRCRAFT_TYPE AS aircraft_type, r.ADI_FLIGHT_RECORD_NUMBER AS f,
    CAST(date_trunc('month', {_sql_time('r.FLIGHT_DATE_EXACT')} AT TIME ZONE 'UTC') AS DATE) AS month
  FROM engine_records r JOIN active_types t ON r.AIRCRAFT_TYPE = t.AIRCRFT_TYP_CD
)""", body="""
SELECT CASE GROUPING(manufacturer, aircraft_type, month) WHEN 0 THEN 'type' WHEN 2 THEN 'manufacturer'
         WHEN 6 THEN 'month' ELSE 'all' END AS level,
  manufacturer, aircraft_type, month, count(DISTINCT f) AS flights
FROM t GROUP BY GROUPING SETS ((manufacturer, aircraft_type, month), (manufacturer, month), (month), ())""")


def tail_rotation_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each tail's flights linked into rotations by matching airports."""
    return fl.rotation_chains(_records(spark, folder))


TAIL_ROTATION_CHAINS_SQL = with_ctes(ENGINE_RECORDS_CTE, f"""
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ADI_FLIGHT_RECORD_NUMBER ORDER BY
    {_sql_time('DECODE_GENERATION_DATE')} DESC NULLS LAST, received_at DESC NULLS LAST, FFD_ID ASC) AS rn
  FROM engine_records) WHERE rn = 1
), o AS (
  SELECT TAIL_NUMBER AS tail, ADI_FLIGHT_RECORD_NUMBER AS f, AIRPORT_DEPART AS dep,
    lag(AIRPORT_DESTINATION) OVER w AS pdest, row_number() OVER w AS n
  FROM best WINDOW w AS (PARTITION BY TAIL_NUMBER ORDER BY {_sql_time('FLIGHT_DATE_EXACT')} ASC NULLS LAST,
                         ADI_FLIGHT_RECORD_NUMBER)
), s AS (
  SELECT *, sum(CASE WHEN dep = pdest AND dep NOT IN ('', 'UNKN') AND pdest NOT IN ('', 'UNKN') THEN 0 ELSE 1 END)
    OVER (PARTITION BY tail ORDER BY n) AS chain FROM o
)""", body="""
SELECT tail, f AS ADI_FLIGHT_RECORD_NUMBER, first(f ORDER BY n) OVER (PARTITION BY tail, chain) AS chain_start,
  CAST(row_number() OVER (PARTITION BY tail, chain ORDER BY n) AS INTEGER) AS chain_position FROM s""")


def airport_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Airports grouped into networks connected by flights."""
    return fl.airport_components(feeds.engine_records(spark, folder))


def _table_of_feed(spark: SparkSession, name: str, folder: str) -> str:
    """The merged table of the feed in ``folder``: later deliveries there update it."""
    return qualified(spark, f"{name}_{zlib.crc32(folder.rstrip('/').encode()):08x}")


def engine_info_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered engine records into a table keyed on FFD_ID,
    the latest decode winning; rejected lines go to a quarantine table."""
    run = run_folder(spark, "engine_info_upsert")
    parsed = feeds.parse_engine_info(feeds.read_table(spark, folder, "engine_info_feed"))
    save_managed_table(feeds.rejected(parsed), qualified(spark, "engine_information_rejects"))
    table = _table_of_feed(spark, "engine_information_current", folder)
    merged = versions.merge_into_table(spark, table, run, feeds.accepted(parsed, keep=feeds.LINE_COLUMNS),
                                       versions.merge_engine_records)
    return merged.select(*ENGINE_INFO_FIELDS, "received_at")


ENGINE_INFO_UPSERT_SQL = with_ctes(ENGINE_RECORDS_CTE, f"""
current_records AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FFD_ID ORDER BY
    {_sql_time('DECODE_GENERATION_DATE')} DESC NULLS LAST, received_at DESC, source_file DESC, line_no DESC) AS rn
  FROM engine_records) WHERE rn = 1
)""", body="""
SELECT FFD_ID, AIRCRAFT_TYPE, CUSTOMER_ICAO_CODE, TAIL_NUMBER, ADI_FLIGHT_RECORD_NUMBER, EXPORT_CONFIG_VERSION,
  FLIGHT_NUMBER, FLIGHT_DATE_EXACT, DECODE_GENERATION_DATE, AIRPORT_DEPART, AIRPORT_DESTINATION, ENGINE_POSITION,
  FILE_TYPE, received_at FROM current_records""")


def aircraft_type_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge aircraft-type rows into a table keyed on the type code, the
    most recent validation job winning."""
    run = run_folder(spark, "aircraft_type_merge")
    table = _table_of_feed(spark, "aircrafttype_current", folder)
    types = feeds.aircraft_types(spark, folder, keep=feeds.LINE_COLUMNS)
    merged = versions.merge_into_table(spark, table, run, types, versions.merge_aircraft_types)
    return merged.select(*AIRCRAFT_TYPE_FIELDS)


AIRCRAFT_TYPE_MERGE_SQL = with_ctes(AIRCRAFT_TYPES_CTE, body="""
SELECT AIRCRFT_TYP_CD, NO_OF_ENGS, VLD_ARFRMR_NM, SRC_ARFRMR_NM, ARFRMR_VLDTN_DT, LGCL_DEL_IND, JOB_CONTROL_ID
FROM (SELECT *, row_number() OVER (PARTITION BY AIRCRFT_TYP_CD ORDER BY JOB_CONTROL_ID DESC NULLS LAST,
  received_at DESC, source_file DESC, line_no DESC) AS rn FROM aircraft_types) WHERE rn = 1""")
