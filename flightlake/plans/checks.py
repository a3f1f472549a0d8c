"""Flights of both record layouts, and whether what is known of them can be true and complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import FLIGHT_KEY
from flightlake.operators import catalogue as cat
from flightlake.operators import engine_n1, fleet
from flightlake.operators import frames as fr
from flightlake.plans import common, frames, timeseries
from flightlake.plans.common import ENGINE_RECORDS_CTE, with_ctes
from flightlake.session import written
from flightlake.sources import feeds


def flight_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The flights of the legacy and the current record layout in one catalogue."""
    legacy = feeds.parse_legacy_flights(feeds.read_table(spark, folder, "flight_record_feed"))
    return cat.flight_catalogue(feeds.engine_records(spark, folder, keep=feeds.LINE_COLUMNS), feeds.accepted(legacy, keep=feeds.LINE_COLUMNS))


def overlapping_tail_flights(spark: SparkSession, folder: str, margin_hours: float = 12.0) -> DataFrame:
    """Pairs of flights that one aircraft cannot both have flown: a sign of a wrong tail number or date."""
    flights = written(flight_catalogue(spark, folder), "flight_catalogue")
    return cat.overlapping_flights(flights, cat.recorded_seconds(common.frames(spark, folder)), margin_hours)


def flight_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the data of every flight are fit for the main query, and what stands in the way."""
    recorded, records = common.frames(spark, folder), feeds.engine_records(spark, folder)
    types = feeds.aircraft_types(spark, folder)
    configurations = written(common.configurations(spark, folder), "configurations")
    counts = configurations.groupBy("adi_flight_record_number").agg(F.min("engine_pos_count").alias("least"), F.max("engine_pos_count").alias("most"))
    n1 = engine_n1.flight_summary(timeseries.engine_n1_timeseries(spark, folder))
    unknown = records.join(fleet.unknown_types(records, types).select(F.col("aircraft_type").alias("AIRCRAFT_TYPE")), "AIRCRAFT_TYPE", "left_semi")
    problems = {
        "conflicting_count": counts.where("least < most"),
        "duplicate_frames": fr.duplicate_frames(recorded),
        "frame_gaps": fr.frame_gaps(recorded),
        "missing_engine": fleet.position_coverage(configurations).where(F.size("missing") > 0),
        "no_engine_record": frames.orphan_recordings(spark, folder),
        "no_frames": frames.flights_without_frames(spark, folder),
        "no_n1": n1.where("n1_frames = 0"),
        "unknown_type": unknown.select(FLIGHT_KEY),
    }
    return cat.readiness(records.select(FLIGHT_KEY).union(recorded.select(FLIGHT_KEY)), problems)


_TIME = "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({0} || 'Z' AS TIMESTAMPTZ) END)"
_value = lambda place: f"substr(p[{place}], strpos(p[{place}], '=') + 1)"

FLIGHT_CATALOGUE_CTES = (ENGINE_RECORDS_CTE, f"""
legacy_split AS (
  SELECT source_file, line_no, received_at, line,
    CASE WHEN string_split(line, ';')[-1] = '' THEN string_split(line, ';')[1:-2] ELSE string_split(line, ';') END AS p
  FROM flight_record_feed WHERE line <> ''),
both_layouts AS (
  SELECT ADI_FLIGHT_RECORD_NUMBER AS flight_record_number, 'current' AS layout, CUSTOMER_ICAO_CODE AS airline, TAIL_NUMBER AS tail,
    FLIGHT_NUMBER AS flight_number, AIRPORT_DEPART AS depart, AIRPORT_DESTINATION AS destination, {_TIME.format('FLIGHT_DATE_EXACT')} AS flight_date,
    {_TIME.format('DECODE_GENERATION_DATE')} AS decoded_at, received_at, source_file, line_no FROM engine_records
  UNION ALL
  SELECT {_value(3)}, 'legacy', {_value(1)}, {_value(2)}, {_value(5)}, {_value(8)}, {_value(9)}, {_TIME.format(_value(6))}, {_TIME.format(_value(7))},
    received_at, source_file, line_no
  FROM legacy_split WHERE len(p) >= 10 AND len(list_filter(p[1:10], lambda x: strpos(x, '=') = 0)) = 0),
flights AS (
  SELECT flight_record_number, layout, NULLIF(airline, '') AS airline, NULLIF(tail, '') AS tail, NULLIF(flight_number, '') AS flight_number,
    NULLIF(depart, '') AS depart, NULLIF(destination, '') AS destination, flight_date, decoded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY flight_record_number
          ORDER BY layout, decoded_at DESC NULLS LAST, received_at DESC, source_file DESC, line_no DESC) AS n FROM both_layouts)
  WHERE n = 1 AND flight_record_number <> '')""")
FLIGHT_CATALOGUE_SQL = with_ctes(*FLIGHT_CATALOGUE_CTES, body="SELECT * FROM flights")

OVERLAPPING_TAIL_FLIGHTS_SQL = with_ctes(*FLIGHT_CATALOGUE_CTES, """
spans AS (
  SELECT tail, flight_record_number AS f, epoch_us(flight_date) / 1e6 AS t, 12 * 3600 + coalesce(d, 0) AS d
  FROM flights LEFT JOIN (SELECT ADI_FLIGHT_RECORD_NUMBER AS f, max(FRAME_OFFSET) - min(FRAME_OFFSET) AS d FROM recorder_frames
                          WHERE isfinite(FRAME_OFFSET) GROUP BY ALL) ON f = flight_record_number
  WHERE tail IS NOT NULL AND flight_date IS NOT NULL)""", body="""
SELECT a.tail, a.f AS first_flight, b.f AS second_flight, least(a.t + a.d, b.t + b.d) - b.t AS overlap_s
FROM spans a JOIN spans b ON a.tail = b.tail AND (a.t, a.f) < (b.t, b.f) AND b.t < a.t + a.d""")
