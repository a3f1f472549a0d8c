"""Aircraft-type catalogue and engine-configuration queries.

Each function takes a session and a folder of Parquet tables and returns a
DataFrame; the ``*_SQL`` constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import fleet
from flightlake.plans.common import AIRCRAFT_TYPES_CTE, CONFIGURATIONS_CTE, ENGINE_RECORDS_CTE, with_ctes
from flightlake.sources import feeds

DEFAULT_MANUFACTURER = "KESTREL"
DEFAULT_AIRLINE = "XGN"

_TYPE_COLS = ("AIRCRFT_TYP_CD, NO_OF_ENGS, VLD_ARFRMR_NM, SRC_ARFRMR_NM, ARFRMR_VLDTN_DT, "
              "LGCL_DEL_IND, JOB_CONTROL_ID")
_RECORD_COLS = ("FFD_ID, AIRCRAFT_TYPE, CUSTOMER_ICAO_CODE, TAIL_NUMBER, ADI_FLIGHT_RECORD_NUMBER, "
                "EXPORT_CONFIG_VERSION, FLIGHT_NUMBER, FLIGHT_DATE_EXACT, DECODE_GENERATION_DATE, "
                "AIRPORT_DEPART, AIRPORT_DESTINATION, ENGINE_POSITION, FILE_TYPE")


def active_aircraft_types(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft-type rows that are not soft-deleted (flag exactly ``N``)."""
    return fleet.active_types(feeds.aircraft_types(spark, folder))


ACTIVE_AIRCRAFT_TYPES_SQL = with_ctes(AIRCRAFT_TYPES_CTE, body=f"SELECT {_TYPE_COLS} FROM active_types")


def aircraft_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Active types with more than one engine count; each doubles its
    flights in the main query."""
    return fleet.type_conflicts(feeds.aircraft_types(spark, folder))


AIRCRAFT_TYPE_CONFLICTS_SQL = with_ctes(AIRCRAFT_TYPES_CTE, body="""
SELECT AIRCRFT_TYP_CD AS aircraft_type, list_sort(list_distinct(list(NO_OF_ENGS))) AS engine_counts,
       count(*) AS rows
FROM active_types GROUP BY AIRCRFT_TYP_CD HAVING count(DISTINCT NO_OF_ENGS) >= 2""")


def types_by_manufacturer(spark: SparkSession, folder: str, manufacturer: str = DEFAULT_MANUFACTURER) -> DataFrame:
    """Aircraft types of one validated manufacturer (exact match)."""
    return fleet.types_by_manufacturer(feeds.aircraft_types(spark, folder), manufacturer)


TYPES_BY_MANUFACTURER_SQL = with_ctes(
    AIRCRAFT_TYPES_CTE, body=f"SELECT {_TYPE_COLS} FROM aircraft_types WHERE VLD_ARFRMR_NM = '{DEFAULT_MANUFACTURER}'")


def flights_by_airline(spark: SparkSession, folder: str, airline: str = DEFAULT_AIRLINE) -> DataFrame:
    """Engine records of one airline (exact match)."""
    return fleet.flights_by_airline(feeds.engine_records(spark, folder), airline)


FLIGHTS_BY_AIRLINE_SQL = with_ctes(
    ENGINE_RECORDS_CTE, body=f"SELECT {_RECORD_COLS} FROM engine_records WHERE CUSTOMER_ICAO_CODE = '{DEFAULT_AIRLINE}'")


def flight_engine_types(spark: SparkSession, folder: str) -> DataFrame:
    """Engine records with the engine count of their active aircraft type."""
    return fleet.flight_engine_types(feeds.engine_records(spark, folder), feeds.aircraft_types(spark, folder))


FLIGHT_ENGINE_TYPES_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, body=f"""
SELECT {', '.join('r.' + c.strip() for c in _RECORD_COLS.split(','))}, t.NO_OF_ENGS
FROM engine_records r JOIN active_types t ON r.AIRCRAFT_TYPE = t.AIRCRFT_TYP_CD""")


def engine_configurations(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ffd_id, flight, engine position, engine count) of records
    joined to active aircraft types."""
    return fleet.engine_configurations(feeds.engine_records(spark, folder), feeds.aircraft_types(spark, folder))


ENGINE_CONFIGURATIONS_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, CONFIGURATIONS_CTE,
                                      body="SELECT * FROM configurations")


def unknown_aircraft_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type codes on engine records that match no active catalogue type."""
    return fleet.unknown_types(feeds.engine_records(spark, folder), feeds.aircraft_types(spark, folder))


UNKNOWN_AIRCRAFT_TYPES_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, body="""
SELECT AIRCRAFT_TYPE AS aircraft_type, count(*) AS records, count(DISTINCT ADI_FLIGHT_RECORD_NUMBER) AS flights
FROM engine_records r
WHERE AIRCRAFT_TYPE IS NOT NULL AND NOT EXISTS (SELECT 1 FROM active_types t WHERE t.AIRCRFT_TYP_CD = r.AIRCRAFT_TYPE)
GROUP BY AIRCRAFT_TYPE""")


def engine_position_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight and engine count, engine positions present and missing."""
    return fleet.position_coverage(engine_configurations(spark, folder))


ENGINE_POSITION_COVERAGE_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, CONFIGURATIONS_CTE, """
g AS (
  SELECT adi_flight_record_number, engine_pos_count,
    list_sort(list_distinct(list(engine_pos) FILTER (WHERE engine_pos BETWEEN 1 AND engine_pos_count))) AS present
  FROM configurations WHERE engine_pos_count IS NOT NULL GROUP BY ALL
)""", body="""
SELECT adi_flight_record_number, engine_pos_count, coalesce(present, []) AS present,
  list_filter(range(1, greatest(engine_pos_count, 0) + 1), lambda x: NOT list_contains(coalesce(present, []), x)) AS missing
FROM g""")
