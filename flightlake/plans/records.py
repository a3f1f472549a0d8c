"""Engine records over time: their changes, the catalogue they met, and lines of any layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.operators import history
from flightlake.plans.common import AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, with_ctes
from flightlake.session import qualified
from flightlake.sources import feeds
from flightlake.sources.tables import save_managed_table

PAIR_FEEDS = ("engine_info_feed", "flight_record_feed")


def engine_record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What re-decoding changed: each field that differs from the record's version before."""
    return history.record_changes(feeds.engine_records(spark, folder, keep=feeds.LINE_COLUMNS))


ENGINE_RECORD_CHANGES_SQL = with_ctes(ENGINE_RECORDS_CTE, """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY FFD_ID ORDER BY
    CASE WHEN regexp_full_match(DECODE_GENERATION_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(DECODE_GENERATION_DATE AS TIMESTAMP) END ASC NULLS FIRST, received_at, source_file, line_no) AS n
  FROM engine_records)""", body="\nUNION ALL ".join(
    f"SELECT b.source_file, b.line_no, '{field}' AS field, b.FFD_ID, a.{field} AS old_value, b.{field} AS new_value, b.received_at "
    f"FROM numbered a JOIN numbered b ON a.FFD_ID = b.FFD_ID AND a.n + 1 = b.n WHERE a.{field} IS DISTINCT FROM b.{field}"
    for field in ENGINE_INFO_FIELDS[1:]))


def type_in_force_at_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Every engine record with the aircraft-type row known when it arrived, to explain results of that time."""
    return history.types_in_force(feeds.engine_records(spark, folder, keep=feeds.LINE_COLUMNS),
                                  feeds.aircraft_types(spark, folder, keep=feeds.LINE_COLUMNS))


TYPE_IN_FORCE_AT_ARRIVAL_SQL = with_ctes(AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, body="""
SELECT r.source_file, r.line_no, r.FFD_ID, r.AIRCRAFT_TYPE, r.received_at, t.NO_OF_ENGS, t.LGCL_DEL_IND, t.JOB_CONTROL_ID,
  t.received_at AS type_received_at
FROM engine_records r LEFT JOIN LATERAL (
  SELECT * FROM aircraft_types t WHERE t.AIRCRFT_TYP_CD = r.AIRCRAFT_TYPE AND t.received_at <= r.received_at
  ORDER BY t.received_at DESC, t.JOB_CONTROL_ID DESC NULLS LAST, t.source_file DESC, t.line_no DESC LIMIT 1) t ON true""")


def records_by_field_name(spark: SparkSession, folder: str) -> DataFrame:
    """KEY=value lines of any layout, by field name.

    The table ``named_records`` holds one row per line with a map of its
    fields, so new, missing or moved fields need no other code.
    """
    lines = [feeds.named_fields(feeds.read_table(spark, folder, feed)).select(F.lit(feed).alias("feed"), "source_file", "line_no", "fields")
             for feed in PAIR_FEEDS]
    table = save_managed_table(reduce(DataFrame.unionByName, lines), qualified(spark, "named_records"))
    return table.select("feed", "source_file", "line_no", F.explode("fields").alias("field", "value"))


RECORDS_BY_FIELD_NAME_SQL = """
WITH pieces AS (
  SELECT feed, source_file, line_no, unnest(string_split(line, ';')) AS piece, generate_subscripts(string_split(line, ';'), 1) AS place
  FROM (SELECT 'engine_info_feed' AS feed, source_file, line_no, line FROM engine_info_feed
        UNION ALL SELECT 'flight_record_feed', source_file, line_no, line FROM flight_record_feed)),
pairs AS (
  SELECT *, CASE WHEN contains(piece, '=') THEN split_part(piece, '=', 1) ELSE piece END AS field,
    CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS value
  FROM pieces WHERE piece <> '')
SELECT feed, source_file, line_no, field, value FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, source_file, line_no, field ORDER BY place DESC) AS n FROM pairs) WHERE n = 1"""
