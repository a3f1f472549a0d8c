"""Inputs shared by the query plans: each reads a folder of Parquet tables.

DuckDB statements in this package describe the same results over the same
tables (registered as views under their table names).  The CTEs here give
the accepted rows of the three record loaders, so each statement can
start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import fleet
from flightlake.sources import feeds


def frames(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "recorder_frames")


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_table(spark, folder, "channel_dictionary")


def configurations(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.engine_configurations(feeds.engine_records(spark, folder), feeds.aircraft_types(spark, folder))


# Accepted aircraft-type rows (DuckDB): 7 fields by position, '' is null,
# integer fields must be empty or an optionally signed int.
AIRCRAFT_TYPES_CTE = r"""
at_split AS (
  SELECT source_file, line_no, received_at, line, string_split(line, '|') AS f FROM aircraft_type_feed
),
at_parsed AS (
  SELECT *,
    CASE WHEN line = '' THEN 'empty_line'
         WHEN len(f) < 7 THEN 'too_few_fields'
         WHEN (f[2] <> '' AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL))
           OR (f[7] <> '' AND (NOT regexp_full_match(f[7], '[+-]?[0-9]+') OR TRY_CAST(f[7] AS INTEGER) IS NULL))
           THEN 'bad_integer' END AS reason
  FROM at_split
),
aircraft_types AS (
  SELECT source_file, line_no, received_at,
    NULLIF(f[1], '') AS AIRCRFT_TYP_CD, TRY_CAST(NULLIF(f[2], '') AS INTEGER) AS NO_OF_ENGS,
    NULLIF(f[3], '') AS VLD_ARFRMR_NM, NULLIF(f[4], '') AS SRC_ARFRMR_NM,
    NULLIF(f[5], '') AS ARFRMR_VLDTN_DT, NULLIF(f[6], '') AS LGCL_DEL_IND,
    TRY_CAST(NULLIF(f[7], '') AS INTEGER) AS JOB_CONTROL_ID
  FROM at_parsed WHERE reason IS NULL
),
active_types AS (SELECT * FROM aircraft_types WHERE LGCL_DEL_IND = 'N')
"""

# Accepted flight/engine records (DuckDB): 13 KEY=value pieces by position,
# one trailing empty piece ignored, keys checked, value after the first '='.
ENGINE_RECORDS_CTE = r"""
ei_split AS (
  SELECT source_file, line_no, received_at, line,
    CASE WHEN line = '' THEN []::VARCHAR[]
         WHEN string_split(line, ';')[-1] = '' THEN string_split(line, ';')[1:-2]
         ELSE string_split(line, ';') END AS p
  FROM engine_info_feed
),
ei_parsed AS (
  SELECT *,
    CASE WHEN line = '' THEN 'empty_line'
         WHEN len(p) < 13 THEN 'too_few_fields'
         WHEN len(list_filter(p[1:13], lambda x: strpos(x, '=') = 0)) > 0 THEN 'missing_equals'
         WHEN list_transform(p[1:13], lambda x: split_part(x, '=', 1)) <>
              ['FFD_ID','AIRCRAFT_TYPE','CUSTOMER_ICAO_CODE','TAIL_NUMBER','ADI_FLIGHT_RECORD_NUMBER',
               'EXPORT_CONFIG_VERSION','FLIGHT_NUMBER','FLIGHT_DATE_EXACT','DECODE_GENERATION_DATE',
               'AIRPORT_DEPART','AIRPORT_DESTINATION','ENGINE_POSITION','FILE_TYPE'] THEN 'key_mismatch'
    END AS reason
  FROM ei_split
),
engine_records AS (
  SELECT source_file, line_no, received_at,
    substr(p[1], strpos(p[1], '=') + 1) AS FFD_ID,
    substr(p[2], strpos(p[2], '=') + 1) AS AIRCRAFT_TYPE,
    substr(p[3], strpos(p[3], '=') + 1) AS CUSTOMER_ICAO_CODE,
    substr(p[4], strpos(p[4], '=') + 1) AS TAIL_NUMBER,
    substr(p[5], strpos(p[5], '=') + 1) AS ADI_FLIGHT_RECORD_NUMBER,
    substr(p[6], strpos(p[6], '=') + 1) AS EXPORT_CONFIG_VERSION,
    substr(p[7], strpos(p[7], '=') + 1) AS FLIGHT_NUMBER,
    substr(p[8], strpos(p[8], '=') + 1) AS FLIGHT_DATE_EXACT,
    substr(p[9], strpos(p[9], '=') + 1) AS DECODE_GENERATION_DATE,
    substr(p[10], strpos(p[10], '=') + 1) AS AIRPORT_DEPART,
    substr(p[11], strpos(p[11], '=') + 1) AS AIRPORT_DESTINATION,
    substr(p[12], strpos(p[12], '=') + 1) AS ENGINE_POSITION,
    substr(p[13], strpos(p[13], '=') + 1) AS FILE_TYPE
  FROM ei_parsed WHERE reason IS NULL
)
"""

CONFIGURATIONS_CTE = r"""
configurations AS (
  SELECT DISTINCT r.FFD_ID AS ffd_id, r.ADI_FLIGHT_RECORD_NUMBER AS adi_flight_record_number,
    CASE WHEN regexp_full_match(r.ENGINE_POSITION, '[+-]?[0-9]+') THEN TRY_CAST(r.ENGINE_POSITION AS INTEGER) END AS engine_pos,
    t.NO_OF_ENGS AS engine_pos_count
  FROM engine_records r JOIN active_types t ON r.AIRCRAFT_TYPE = t.AIRCRFT_TYP_CD
)
"""

# A channel's text read as a number (DuckDB): decimal text after trimming
# spaces, else null.
def sql_decimal(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


N1_SQL = (
    "CASE WHEN (c.engine_pos = 1 AND c.engine_pos_count IN (2, 3)) OR (c.engine_pos = 2 AND c.engine_pos_count IN (4, 5)) "
    "THEN CAST(f.LP15 AS DOUBLE) "
    f"WHEN c.engine_pos = 1 AND c.engine_pos_count = 4 THEN {sql_decimal('f.LP27')} "
    "WHEN (c.engine_pos = 2 AND c.engine_pos_count = 2) OR (c.engine_pos = 3 AND c.engine_pos_count IN (3, 4, 5)) "
    "THEN CAST(f.LP16 AS DOUBLE) "
    f"WHEN c.engine_pos = 2 AND c.engine_pos_count = 3 THEN {sql_decimal('f.LP53')} "
    f"WHEN c.engine_pos IN (4, 5) AND c.engine_pos_count = 4 THEN {sql_decimal('f.LP100')} END"
)

ENGINE_N1_CTE = (
    "n1_rows AS (SELECT c.ffd_id, c.adi_flight_record_number, c.engine_pos, c.engine_pos_count, "
    f"f.FRAME_OFFSET, {N1_SQL} AS N1 FROM recorder_frames f JOIN configurations c "
    "ON f.ADI_FLIGHT_RECORD_NUMBER = c.adi_flight_record_number)"
)


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
