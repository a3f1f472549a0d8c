"""Queries over the wide recorder frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.layouts import FLIGHT_KEY
from flightlake.operators import channels
from flightlake.operators import frames as fr
from flightlake.plans import common
from flightlake.plans.common import ENGINE_RECORDS_CTE, with_ctes
from flightlake.sources import feeds

DEFAULT_AFTER = 28.0

# Columns the wide-frame statements compare: first channels, the N1 channels,
# both sides of the missing LP1176 and the last columns.
FRAME_SAMPLE_COLUMNS = ("ADI_FLIGHT_RECORD_NUMBER, FRAME_OFFSET, LP0, LP1, LP2, LP15, LP16, LP27, LP1175, "
                        "LP1177, LP1227, UP113, UP114")


def frames_after_offset(spark: SparkSession, folder: str, bound: float = DEFAULT_AFTER) -> DataFrame:
    """Frames whose offset is strictly above the bound, at full width."""
    return fr.frames_after(common.frames(spark, folder), bound)


FRAMES_AFTER_OFFSET_SQL = (f"SELECT {FRAME_SAMPLE_COLUMNS} FROM recorder_frames "
                           f"WHERE FRAME_OFFSET > {DEFAULT_AFTER}")


def distinct_frame_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct frame offsets over all recordings."""
    return fr.distinct_offsets(common.frames(spark, folder))


DISTINCT_FRAME_OFFSETS_SQL = "SELECT DISTINCT FRAME_OFFSET FROM recorder_frames"


def dedup_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames with exact repeated rows removed, at full width."""
    return fr.dedup_frames(common.frames(spark, folder))


DEDUP_FRAMES_SQL = f"SELECT {FRAME_SAMPLE_COLUMNS} FROM (SELECT DISTINCT * FROM recorder_frames)"


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frame positions delivered more than once, and whether copies agree."""
    return fr.duplicate_frames(common.frames(spark, folder))


DUPLICATE_FRAMES_SQL = """
SELECT ADI_FLIGHT_RECORD_NUMBER, FRAME_OFFSET, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM recorder_frames GROUP BY ALL) d
GROUP BY ADI_FLIGHT_RECORD_NUMBER, FRAME_OFFSET HAVING sum(n) > 1"""


def frame_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each recording's offsets longer than 1.5 of its usual step."""
    return fr.frame_gaps(common.frames(spark, folder))


FRAME_GAPS_SQL = """
WITH o AS (SELECT DISTINCT ADI_FLIGHT_RECORD_NUMBER, FRAME_OFFSET FROM recorder_frames WHERE FRAME_OFFSET IS NOT NULL),
d AS (SELECT ADI_FLIGHT_RECORD_NUMBER, FRAME_OFFSET AS gap_start,
        lead(FRAME_OFFSET) OVER (PARTITION BY ADI_FLIGHT_RECORD_NUMBER ORDER BY FRAME_OFFSET) AS gap_end FROM o),
c AS (SELECT ADI_FLIGHT_RECORD_NUMBER, gap_end - gap_start AS diff, count(*) AS n FROM d WHERE gap_end IS NOT NULL GROUP BY ALL),
s AS (SELECT ADI_FLIGHT_RECORD_NUMBER, arg_min(diff, (-n, diff)) AS step FROM c GROUP BY ALL)
SELECT d.ADI_FLIGHT_RECORD_NUMBER, gap_start, gap_end, step FROM d JOIN s USING (ADI_FLIGHT_RECORD_NUMBER)
WHERE gap_end IS NOT NULL AND gap_end - gap_start > 1.5 * step"""


def channel_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorder column: rows, non-null values, empty text values."""
    return fr.channel_null_profile(common.frames(spark, folder))


CHANNEL_NULL_PROFILE_SQL = """
WITH t AS (SELECT COLUMNS(* EXCLUDE (ADI_FLIGHT_RECORD_NUMBER))::VARCHAR FROM recorder_frames),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS rows, count(v) AS non_null, count(*) FILTER (WHERE trim(v) = '') AS empty_text
FROM u GROUP BY column_name"""


def channel_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per named channel: count, min, max, mean, sample deviation."""
    frames = common.frames(spark, folder)
    entries = [e for e in channels.dictionary_entries(common.dictionary(spark, folder), frames.columns) if e[0].upper() != "FRAME_OFFSET"]
    return fr.channel_numeric_stats(frames, entries)


def frames_long_format(spark: SparkSession, folder: str) -> DataFrame:
    """Named channels unpivoted to one row per frame and channel with a value."""
    frames = common.frames(spark, folder)
    entries = [e for e in channels.dictionary_entries(common.dictionary(spark, folder), frames.columns) if e[0].upper() != "FRAME_OFFSET"]
    return fr.frames_long_format(frames, entries)


def non_numeric_channel_values(spark: SparkSession, folder: str) -> DataFrame:
    """Text values of text channels that are not numbers, with counts."""
    return fr.non_numeric_values(common.frames(spark, folder))


def orphan_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Recordings whose flight has no accepted engine record."""
    flights = feeds.engine_records(spark, folder).select(
        F.col("ADI_FLIGHT_RECORD_NUMBER").alias(FLIGHT_KEY)).distinct()
    extent = fr.recording_extent(common.frames(spark, folder))
    return extent.join(flights, FLIGHT_KEY, "left_anti").select(FLIGHT_KEY, "frames", "min_offset", "max_offset")


ORPHAN_RECORDINGS_SQL = with_ctes(ENGINE_RECORDS_CTE, body="""
SELECT ADI_FLIGHT_RECORD_NUMBER, count(*) AS frames, min(FRAME_OFFSET) AS min_offset, max(FRAME_OFFSET) AS max_offset
FROM recorder_frames f
WHERE NOT EXISTS (SELECT 1 FROM engine_records r WHERE r.ADI_FLIGHT_RECORD_NUMBER = f.ADI_FLIGHT_RECORD_NUMBER)
GROUP BY ADI_FLIGHT_RECORD_NUMBER""")


def flights_without_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with engine records but no recorder frames yet."""
    records = feeds.engine_records(spark, folder)
    recorded = common.frames(spark, folder).select(FLIGHT_KEY).distinct()
    per_flight = records.groupBy("ADI_FLIGHT_RECORD_NUMBER").agg(F.countDistinct("FFD_ID").alias("engine_records"))
    return per_flight.join(recorded, "ADI_FLIGHT_RECORD_NUMBER", "left_anti")


FLIGHTS_WITHOUT_FRAMES_SQL = with_ctes(ENGINE_RECORDS_CTE, body="""
SELECT ADI_FLIGHT_RECORD_NUMBER, count(DISTINCT FFD_ID) AS engine_records FROM engine_records r
WHERE NOT EXISTS (SELECT 1 FROM recorder_frames f WHERE f.ADI_FLIGHT_RECORD_NUMBER = r.ADI_FLIGHT_RECORD_NUMBER)
GROUP BY ADI_FLIGHT_RECORD_NUMBER""")


def stratified_frame_sample(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """About ``fraction`` of the frames of every recording, for quick looks."""
    return fr.stratified_sample(common.frames(spark, folder), fraction)
