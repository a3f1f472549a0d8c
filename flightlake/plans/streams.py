"""Streaming and incremental jobs run over a folder of Parquet tables.

Each function lets a job process every delivered file and returns its final
result.  Progress and output lie in the folder ``run``: a call with the folder
of an earlier one resumes it.  Without one, a new folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.plans import common
from flightlake.session import qualified, run_folder, written
from flightlake.sources.recorder import FRAME_TABLE
from flightlake.streaming import jobs
from flightlake.streaming.batches import register_batches, register_merged


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def engine_info_stream_ingest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Engine record lines ingested as a stream, re-deliveries dropped.

    The table ``engine_record_arrivals`` holds each record once, however often
    and in however many batches it was delivered; ``engine_record_rejects`` the
    refused lines.  Both grow with every call on the same ``run``.
    """
    run = run or run_folder(spark, "engine_info_stream")
    records = jobs.ingest_engine_records(spark, _table(folder, "engine_info_feed"), f"{run}/records",
                                         f"{run}/quarantine", f"{run}/checkpoint")
    register_batches(spark, qualified(spark, "engine_record_rejects"), f"{run}/quarantine", jobs.REJECT_SCHEMA)
    return register_merged(spark, qualified(spark, "engine_record_arrivals"), records)


def arrivals_per_day_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per arrival day: engine record lines received, accepted and late."""
    run = run or run_folder(spark, "arrivals_per_day")
    return jobs.arrivals_per_day(spark, _table(folder, "engine_info_feed"), f"{run}/partials", f"{run}/checkpoint")


def n1_minute_windows_stream(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per engine, mean N1 in one-minute event-time windows, from a frame stream."""
    run = run or run_folder(spark, "n1_minute_windows")
    configurations = written(common.configurations(spark, folder), "configurations")  # once, not with every batch
    return jobs.n1_minute_windows(spark, _table(folder, "recorder_frames"), configurations,
                                  f"{run}/partials", f"{run}/checkpoint")


def recorder_frames_incremental_load(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Delivered frames appended to the external frame table in batches."""
    run = run or run_folder(spark, "frames_incremental")
    return jobs.append_frames(spark, _table(folder, "recorder_frames"), f"{run}/table", f"{run}/checkpoint",
                              qualified(spark, FRAME_TABLE))


def legacy_csv_incremental_load(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Legacy frame lines in the table ``legacy_frame_arrivals``, each line once, however often it was delivered."""
    run = run or run_folder(spark, "legacy_incremental")
    frames = jobs.append_legacy_frames(spark, _table(folder, "legacy_frame_lines"), f"{run}/table",
                                       f"{run}/checkpoint")
    return register_merged(spark, qualified(spark, "legacy_frame_arrivals"), frames)


def overdue_recordings_stream(spark: SparkSession, folder: str, run: str | None = None, days: int = 30) -> DataFrame:
    """Flights whose recorder frames have not arrived in time after their engine records."""
    run = run or run_folder(spark, "overdue_recordings")
    return jobs.overdue_recordings(spark, _table(folder, "engine_info_feed"), _table(folder, "recorder_deliveries"), run, days)


OVERDUE_RECORDINGS_STREAM_SQL = common.with_ctes(common.ENGINE_RECORDS_CTE, """
announced AS (
  SELECT ADI_FLIGHT_RECORD_NUMBER AS f, min(received_at) AS announced_at, min(received_at) + INTERVAL 720 HOUR AS due_at FROM engine_records GROUP BY ALL),
latest AS (SELECT max(received_at) AS now FROM (SELECT received_at FROM engine_info_feed UNION ALL SELECT received_at FROM recorder_deliveries))""", body="""
SELECT f AS adi_flight_record_number, announced_at, due_at FROM announced, latest
WHERE due_at < now AND NOT EXISTS (SELECT 1 FROM recorder_deliveries d WHERE d.ADI_FLIGHT_RECORD_NUMBER = f AND d.received_at <= due_at)""")
