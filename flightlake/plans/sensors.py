"""Checks of all named recorder channels at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.layouts import OFFSET
from flightlake.operators import channels, sensors
from flightlake.plans import common


def _named(spark: SparkSession, folder: str, frames: DataFrame) -> list[tuple[str, str]]:
    entries = channels.dictionary_entries(common.dictionary(spark, folder), frames.columns)
    return [(code, name) for code, name in entries if code.upper() != OFFSET]


def n1_channel_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How closely every named channel follows fan speed, per engine position and count."""
    frames = common.frames(spark, folder)
    return sensors.n1_correlation(frames, common.configurations(spark, folder), _named(spark, folder, frames))


def stuck_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Named channels whose value never changes during a recording, for maintenance to look at."""
    frames = common.frames(spark, folder)
    return sensors.stuck_channels(frames, _named(spark, folder, frames))


# Every value of a named channel as a number, a row per frame and channel.
_VALUES_CTES = ("""
wide AS (SELECT ADI_FLIGHT_RECORD_NUMBER AS flight, FRAME_OFFSET AS moment, row_number() OVER () AS frame, COLUMNS('LP[0-9]+')::VARCHAR FROM recorder_frames)""", f"""
long AS (UNPIVOT wide ON COLUMNS('LP[0-9]+') INTO NAME code VALUE text)""", f"""
numbers AS (
  SELECT flight, moment, frame, d.name AS channel, {common.sql_decimal('text')} AS v
  FROM long JOIN channel_dictionary d USING (code) WHERE {common.sql_decimal('text')} IS NOT NULL)""")

STUCK_CHANNELS_SQL = common.with_ctes(*_VALUES_CTES, body="""
SELECT flight AS ADI_FLIGHT_RECORD_NUMBER, channel, min(v) AS value, count(*) AS frames
FROM numbers GROUP BY flight, channel HAVING min(v) = max(v) AND count(DISTINCT moment) >= 2""")

N1_CHANNEL_CORRELATION_SQL = common.with_ctes(
    common.AIRCRAFT_TYPES_CTE, common.ENGINE_RECORDS_CTE, common.CONFIGURATIONS_CTE, *_VALUES_CTES, f"""
speeds AS (
  SELECT f.frame, c.engine_pos, c.engine_pos_count, {common.N1_SQL} AS n1
  FROM (SELECT *, row_number() OVER () AS frame FROM recorder_frames) f
  JOIN configurations c ON f.ADI_FLIGHT_RECORD_NUMBER = c.adi_flight_record_number)""", body="""
SELECT engine_pos, engine_pos_count, channel, count(*) AS pairs,
  CASE WHEN min(n1) < max(n1) AND min(v) < max(v) THEN corr(n1, v) END AS correlation
FROM speeds JOIN numbers USING (frame) WHERE n1 IS NOT NULL GROUP BY ALL""")
