"""Loads that come again: repeated lines, other types, line breaks in cells, and feeds in partition folders.

All rows are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.plans import loading, streams
from flightlake.sources import feeds

LINES = "source_file string, line_no int, line string, received_at timestamp"


def engine_line(ffd_id):
    return ";".join(f"{c}={ffd_id if c == 'FFD_ID' else 'x'}" for c in ENGINE_INFO_FIELDS) + ";"


def test_tables_hold_records_once_across_batches(spark, scratch):
    day = lambda d: dt.datetime(2024, 1, d)
    folder = f"{scratch}/tables"
    for n, rows in enumerate([[("a", 1, engine_line("1"), day(5))], [("b", 1, engine_line("1"), day(2)), ("b", 2, engine_line("2"), day(7))]]):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/engine_info_feed.parquet/delivery={n}")
        streams.engine_info_stream_ingest(spark, folder, f"{scratch}/run")
    stored = spark.table("flightlake.engine_record_arrivals").collect()
    assert sorted((r.FFD_ID, r.first_received_at.day) for r in stored) == [("1", 2), ("2", 7)]
    frames = [("f.csv", 1, "Offset,LP0,LP1,LP2,LP3,LP4,LP5,LP6,LP7,LP8,LP9,LP10"), ("f.csv", 2, "0,1,1,1,1,1,1,1,1,1,1,1")]
    for n in range(2):
        spark.createDataFrame(frames, "source_file string, line_no int, line string").coalesce(1).write.parquet(f"{folder}/legacy_frame_lines.parquet/delivery={n}")
        streams.legacy_csv_incremental_load(spark, folder, f"{scratch}/legacy")
    assert spark.table("flightlake.legacy_frame_arrivals").count() == 1


def test_a_later_load_keeps_the_types_of_the_table(spark, data_dir, scratch):
    frames = feeds.read_table(spark, f"{data_dir}/sf0.001", "recorder_frames").limit(5)
    loading.load_frames(spark, frames, f"{scratch}/one", "typed_frames")
    assert loading.load_frames(spark, frames, f"{scratch}/two", "typed_frames").count() == 5
    with pytest.raises(ValueError, match="LP1"):
        loading.load_frames(spark, frames.withColumn("LP1", F.col("LP1").cast("string")), f"{scratch}/three", "typed_frames")
