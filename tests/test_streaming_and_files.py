"""Streaming jobs across batches and restarts, and file round trips."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.plans import common, streams
from flightlake.plans.loading import legacy_frames_to_text_table
from flightlake.sources import feeds, legacy
from flightlake.streaming import jobs


def _deliver(spark, df, folder, parts, first=0):
    """Write ``df`` as several files in ``folder``: one delivery each."""
    for i, part in enumerate(parts, start=first):
        df.filter(part).coalesce(1).write.parquet(f"{folder}/delivery={i}")


def test_engine_ingest_batches_and_restart(spark, data_dir, scratch):
    feed = feeds.read_table(spark, f"{data_dir}/sf0.001", "engine_info_feed")
    h = F.abs(F.hash("source_file", "line_no")) % 3
    src = f"{scratch}/landing"
    # First run sees two deliveries; the second run (same checkpoint) the third,
    # and a re-delivered copy of the first.
    _deliver(spark, feed, src, [h == 0, h == 1])
    args = (f"{scratch}/records", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    jobs.ingest_engine_records(spark, src, *args, max_files=1)
    _deliver(spark, feed, src, [h == 2, h == 0], first=2)
    got = jobs.ingest_engine_records(spark, src, *args, max_files=1)
    expected = (feeds.accepted(feeds.parse_engine_info(feed), keep=("received_at",))
                .groupBy(*ENGINE_INFO_FIELDS).agg(F.min("received_at").alias("first_received_at")))
    assert same_rows(got.collect(), expected.collect())
    rejects = spark.read.parquet(f"{scratch}/quarantine").count()
    assert rejects >= feeds.rejected(feeds.parse_engine_info(feed)).count()


def test_streamed_records_and_rejects_are_tables(spark, data_dir, scratch):
    feed = feeds.parse_engine_info(feeds.read_table(spark, f"{data_dir}/sf0.001", "engine_info_feed"))
    for _ in range(2):  # the second call resumes the first and adds nothing
        got = streams.engine_info_stream_ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/run")
        stored = spark.table("flightlake.engine_record_arrivals").drop("batch_id")
        assert same_rows(stored.collect(), got.collect())
        assert spark.table("flightlake.engine_record_rejects").count() == feeds.rejected(feed).count()


def test_inferred_types_survive_missing_values(spark, scratch):
    lines = spark.createDataFrame([("a.csv", 1, "Offset,LP0,LP1"), ("a.csv", 2, "0.5,7,x"), ("a.csv", 3, "1,N/A,N/A"), ("a.csv", 4, "2,,y")],
                                  "source_file string, line_no int, line string")
    legacy.write_files(lines, f"{scratch}/files")
    found = legacy.read_inferred(spark, f"{scratch}/files")
    assert found.dtypes == [("Offset", "double"), ("LP0", "int"), ("LP1", "string")]
    assert sorted(map(tuple, found.collect())) == [(0.5, 7, "x"), (1.0, None, None), (2.0, None, "y")]


def test_legacy_incremental_once_per_line(spark, data_dir, scratch):
    lines = feeds.read_table(spark, f"{data_dir}/sf0.001", "legacy_frame_lines")
    src = f"{scratch}/landing"
    files = [r[0] for r in lines.select("source_file").distinct().orderBy("source_file").collect()]
    half = files[: len(files) // 2]
    _deliver(spark, lines, src, [F.col("source_file").isin(half), ~F.col("source_file").isin(half),
                                 F.col("source_file").isin(half)])
    got = jobs.append_legacy_frames(spark, src, f"{scratch}/table", f"{scratch}/ck", max_files=1)
    want = legacy_frames_to_text_table(spark, lines, f"{scratch}/csv", "legacy_check")
    assert same_rows(got.collect(), want.collect())


def test_n1_windows_match_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    frames = common.frames(spark, folder)
    src = f"{scratch}/frames"
    h = F.abs(F.hash("FRAME_OFFSET")) % 2
    _deliver(spark, frames, src, [h == 0, h == 1])
    conf = common.configurations(spark, folder)
    got = jobs.n1_minute_windows(spark, src, conf, f"{scratch}/p", f"{scratch}/ck", max_files=1)
    from flightlake.operators.channels import engine_n1_timeseries
    want = (engine_n1_timeseries(frames, conf)
            .groupBy("adi_flight_record_number", "ffd_id", "engine_pos", "engine_pos_count",
                     (F.floor(F.col("FRAME_OFFSET") / 60) * 60).cast("double").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("frames"), F.avg("N1").alias("n1_avg")))
    assert same_rows(got.collect(), want.collect())


def test_upsert_is_idempotent_and_order_free(spark, data_dir):
    from flightlake.operators import versions

    recs = feeds.accepted(feeds.parse_engine_info(feeds.read_table(spark, f"{data_dir}/sf0.001", "engine_info_feed")),
                          keep=feeds.LINE_COLUMNS)
    h = F.abs(F.hash("line_no")) % 2
    once = versions.merge_engine_records(None, recs)
    split = versions.merge_engine_records(versions.merge_engine_records(None, recs.filter(h == 1)), recs.filter(h == 0))
    twice = versions.merge_engine_records(once, recs)
    assert same_rows(once.collect(), split.collect())
    assert same_rows(once.collect(), twice.collect())
    assert once.count() == recs.select("FFD_ID").distinct().count()
