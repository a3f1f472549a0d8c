"""Loaders, streams and merges over deliveries written out in the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.operators import channels, flights, frames, versions
from flightlake.operators.graph import connected_components
from flightlake.plans import loading
from flightlake.session import run_folder, work_root
from flightlake.sources.jdbc import key_range_predicates
from flightlake.streaming import jobs

LINES = "source_file string, line_no int, line string, received_at timestamp"


def engine_line(**values):
    return ";".join(f"{c}={values.get(c, 'x')}" for c in ENGINE_INFO_FIELDS) + ";"


def frame_rows(spark, *rows):
    """Frames of a small layout: a number channel, a text channel, one that is empty and one after a gap in the numbers."""
    return spark.createDataFrame(rows, "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double, LP0 int, LP1 string, LP2 string, LP4 double")


def test_a_long_chain_is_one_network(spark):
    records = spark.createDataFrame([(f"A{i:03}", f"A{i + 1:03}") for i in range(149)] + [("Z1", "UNKN"), ("Y2", "Y1")],
                                    "AIRPORT_DEPART string, AIRPORT_DESTINATION string")
    found = {r.airport: (r.component, r["size"]) for r in flights.airport_components(records).collect()}
    assert len(found) == 153 and {found[f"A{i:03}"] for i in range(150)} == {("A000", 150)}
    assert found["Z1"] == ("Z1", 1) and found["Y2"] == ("Y1", 2)


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_earliest_arrival_counts_even_if_delivered_last(spark, scratch):
    day = lambda d: dt.datetime(2024, 1, d)
    deliver = lambda n, *rows: spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{scratch}/in/delivery={n}")
    deliver(0, ("a", 1, engine_line(FFD_ID="1"), day(5)), ("a", 2, "broken", day(5)))
    folders = (f"{scratch}/records", f"{scratch}/rejects", f"{scratch}/progress")
    jobs.ingest_engine_records(spark, f"{scratch}/in", *folders)
    deliver(1, ("b", 1, engine_line(FFD_ID="1"), day(2)), ("b", 2, engine_line(FFD_ID="2"), day(7)))
    found = jobs.ingest_engine_records(spark, f"{scratch}/in", *folders)
    assert {r.FFD_ID: r.first_received_at.day for r in found.collect()} == {"1": 2, "2": 7}
    again = jobs.arrivals_per_day(spark, f"{scratch}/in", f"{scratch}/days", f"{scratch}/progress_days", max_files=1)
    assert {(r.arrival_date.day, r.lines, r.accepted) for r in again.collect()} == {(5, 2, 1), (2, 1, 1), (7, 1, 1)}


def test_merging_updates_the_table_that_is_there(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS merge_test")
    schema = ", ".join(f"{c} string" for c in ENGINE_INFO_FIELDS) + ", received_at timestamp, source_file string, line_no int"
    row = lambda ffd, tail, decoded: tuple({"FFD_ID": ffd, "TAIL_NUMBER": tail, "DECODE_GENERATION_DATE": decoded}.get(c, "x")
                                           for c in ENGINE_INFO_FIELDS) + (dt.datetime(2024, 1, 1), "f", 1)
    root = run_folder(spark, "merge_test")
    merge = lambda *rows: {r.FFD_ID: r.TAIL_NUMBER for r in versions.merge_into_table(
        spark, "merge_test.current", root, spark.createDataFrame(rows, schema), versions.merge_engine_records).collect()}
    assert merge(row("1", "old", "2024-01-01 00:00:00"), row("2", "b", "2024-01-01 00:00:00")) == {"1": "old", "2": "b"}
    update = (row("1", "new", "2024-02-01 00:00:00"), row("3", "c", None))
    assert merge(*update) == merge(*update) == {"1": "new", "2": "b", "3": "c"}


def test_spaces_and_strict_integers(spark, scratch):
    keys = ["CUSTOMER_CODE", "TAIL_NUMBER", "FLIGHT_RECORD_NUMBER", "EXPORT_CONFIG_VERSION", "FLIGHT_NUMBER", "FLIGHT_DATE_EXACT",
            "DECODE_GENERATION_TIME", "AIRPORT_DEPART", "AIRPORT_ARRIVAL", "FILE_TYPE"]
    line = ";".join(f"{k}={' T1 ' if k == 'TAIL_NUMBER' else 12}" for k in keys)
    lines = spark.createDataFrame([("f", 1, line, None)], LINES)
    found = loading.legacy_flight_lines_to_table(spark, lines, f"{scratch}/csv", "spaces_test", f"{scratch}/table", typed=True)
    row = found.table.first()
    assert row.TAIL_NUMBER == " T1 " and row.FLIGHT_RECORD_NUMBER == 12
    ends = spark.createDataFrame([("1",), ("1\n",), ("1\r",), ("-7",)], "t string")
    assert [r[0] for r in ends.select(X.integer_text(F.col("t"), "int")).collect()] == [1, None, None, -7]


def test_named_channels_and_a_dictionary_with_problems(spark):
    table = frame_rows(spark, ("1", 0.5, 7, " 8", None, 2.5))
    entries = [("lp4", "LAST", 3), ("FRAME_OFFSET", "TIME", 1), ("LP1", "TEXT", 2)]
    dictionary = spark.createDataFrame(entries, "code string, name string, ordinal int")
    named = channels.name_channels(table, dictionary)
    assert named.columns[-3:] == ["TIME", "TEXT", "LAST"] and tuple(named.first())[-3:] == (0.5, " 8", 2.5)
    assert channels.dictionary_problems(dictionary, table.columns).collect() == []
    wrong = spark.createDataFrame([("LP3", "GAP", 1), ("LP1", "n1", 2), ("LP1", "B", 3)], "code string, name string, ordinal int")
    assert {(r.code, r.problem) for r in channels.dictionary_problems(wrong, table.columns).collect()} == {
        ("LP3", "unknown_code"), ("LP1", "duplicate_code"), ("LP1", "reserved_name")}
    with pytest.raises(ValueError, match="channel dictionary"):
        channels.name_channels(table, wrong)


def test_channel_profiles(spark):
    table = frame_rows(spark, ("1", 0.0, 1, " ", None, 2.5), ("1", 1.0, None, "3.5", None, 2.5), ("1", 1.0, 3, "-----", None, None))
    profile = {r.column_name: tuple(r)[1:] for r in frames.channel_null_profile(table).collect()}
    assert profile == {"FRAME_OFFSET": (3, 3, 0), "LP0": (3, 2, 0), "LP1": (3, 3, 1), "LP2": (3, 0, 0), "LP4": (3, 2, 0)}
    entries = [("LP0", "A"), ("LP1", "B"), ("LP2", "C")]
    stats = {r.name: tuple(r)[1:5] for r in frames.channel_numeric_stats(table, entries).collect()}
    assert stats == {"A": (2, 1.0, 3.0, 2.0), "B": (1, 3.5, 3.5, 3.5), "C": (0, None, None, None)}
    long = {(r.FRAME_OFFSET, r.channel, r.value_num, r.value_text) for r in frames.frames_long_format(table.limit(1), entries).collect()}
    assert long == {(0.0, "A", 1.0, None), (0.0, "B", None, " ")}
    odd = {(r.code, r.value, r.frames) for r in frames.non_numeric_values(table).collect()}
    assert odd == {("LP1", " ", 1), ("LP1", "-----", 1)}


def test_work_folder_of_a_cluster_must_be_named():
    class Cluster:
        class conf:
            get = staticmethod(lambda *a: None)

        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Cluster)


def test_key_ranges_cover_every_key_once():
    predicates = key_range_predicates("k", 10001, 10025, 10)
    assert len(predicates) == 10
    for k in range(9990, 10040):
        assert sum(eval(p.replace("AND", "and"), {"k": k}) for p in predicates) == (10001 <= k <= 10025)
