"""Record histories, delivery comparisons, pseudonyms, overlaps and summaries against plain versions.

All rows are made up for the tests.
"""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.operators import catalogue, compare, history, ordered, pseudonyms, sensors, summaries, versions
from flightlake.streaming import jobs

LINES = "source_file string, line_no int, line string, received_at timestamp"
day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def engine_line(**values):
    return ";".join(f"{c}={values.get(c, 'x')}" for c in ENGINE_INFO_FIELDS) + ";"


def test_changes_lead_from_the_first_version_to_the_current_one(spark):
    r = random.Random(1)
    rows = []
    for n in range(400):  # one record has most of the versions
        record = {c: r.choice(["a", "A", "", " a"]) for c in ENGINE_INFO_FIELDS} | {"FFD_ID": "hot" if r.random() < 0.7 else str(r.randrange(9))}
        record["DECODE_GENERATION_DATE"] = r.choice(["bad", "", f"2024-01-{r.randrange(1, 29):02} 10:00:00"])
        rows.append((*record.values(), day(r.randrange(20)), f"f{r.randrange(3)}", n))
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ENGINE_INFO_FIELDS) + ", received_at timestamp, source_file string, line_no int")
    changes = defaultdict(dict)
    for c in history.record_changes(records).collect():
        changes[c.source_file, c.line_no][c.field] = (c.old_value, c.new_value)
    time = lambda text: text if text.startswith("2024") else ""
    versions_of = defaultdict(list)
    for row in rows:
        record = dict(zip(ENGINE_INFO_FIELDS, row))
        versions_of[row[0]].append((time(record["DECODE_GENERATION_DATE"]), *row[13:], record))
    current = {v.FFD_ID: v.asDict() for v in versions.current_engine_records(records).collect()}
    used = 0
    for key, found in versions_of.items():
        found.sort(key=lambda v: v[:4])
        state = dict(found[0][4])
        for *_, file, line, record in found[1:]:
            for field, (old, new) in changes[file, line].items():
                assert state[field] == old != new
                state[field] = new
                used += 1
            assert state == record
        assert all(current[key][c] == state[c] for c in ENGINE_INFO_FIELDS)
    assert used == sum(map(len, changes.values()))


def test_previous_rows_across_tasks(spark):
    rows = [("a" if i % 4 else None, i, str(i)) for i in range(500)]
    found = ordered.with_previous(spark.createDataFrame(rows, "k string, o int, v string").repartition(7), ["k"], ["o"], ["v"]).collect()
    for r in found:
        before = [i for k, i, _ in rows if k == r.k and i < r.o]
        assert (r.previous and r.previous.v) == (str(before[-1]) if before else None)


def test_type_rows_in_force_equal_a_search(spark):
    r = random.Random(2)
    types = [(r.choice(["T1", "t1", "T2", None]), r.randrange(5), r.choice("NY"), r.choice([None, 1, 2, 3]), day(r.randrange(12)), f"f{i % 3}", i) for i in range(60)]
    records = [(str(i), r.choice(["T1", "T1 ", "t1", "T2", None]), day(r.randrange(-2, 14)), "e", i) for i in range(80)]
    found = history.types_in_force(
        spark.createDataFrame(records, "FFD_ID string, AIRCRAFT_TYPE string, received_at timestamp, source_file string, line_no int"),
        spark.createDataFrame(types, "AIRCRFT_TYP_CD string, NO_OF_ENGS int, LGCL_DEL_IND string, JOB_CONTROL_ID int, received_at timestamp, source_file string, line_no int"))
    expected = set()
    for ffd_id, code, at, file, line in records:
        known = [t for t in types if t[0] == code and code is not None and t[4] <= at]
        best = max(known, key=lambda t: (t[4], t[3] or 0, t[5], t[6]), default=(None,) * 7)
        expected.add((file, line, ffd_id, code, at, *best[1:5]))
    assert {tuple(x) for x in found.collect()} == expected


def test_diff_equals_counting_both_deliveries(spark):
    r = random.Random(3)
    value = lambda: r.choice([None, "a", "a ", "b"])
    one = [(r.choice("FG"), r.choice([None, 1.0, 700.0, 9000.0, math.nan]), value(), value()) for _ in range(300)]
    two = [x if r.random() < 0.9 else (*x[:2], x[3], x[2]) for x in one if r.random() < 0.95] + one[:5]  # a value moves to the next column
    schema = "flight string, at double, x string, y string"
    found = compare.delivery_diff(spark.createDataFrame(one, schema), spark.createDataFrame(two, schema), "flight", "at")
    plain = lambda rows: Counter(tuple(map(str, x)) for x in rows)
    a, b = plain(one), plain(two)
    expected = Counter({("removed", *k): n for k, n in (a - b).items()}) + Counter({("added", *k): n for k, n in (b - a).items()})
    assert plain(found.collect()) == expected and found.columns == ["change", "flight", "at", "x", "y"]
    assert compare.delivery_diff(spark.createDataFrame(one, schema), spark.createDataFrame(one[::-1], schema), "flight", "at").count() == 0


def test_tokens_are_stable_and_hide_the_secret(spark, capfd):
    rows = spark.createDataFrame([("1", "1"), ("2", None), ("1", ""), ("1 ", "x")], "a string, b string")
    read = lambda secret: [tuple(r) for r in pseudonyms.with_tokens(rows, {"a": "ta", "b": "tb"}, secret).collect()]
    first = read("made-up secret")
    assert first == read("made-up secret")
    assert first[0][2] == first[2][2] != first[3][2] and first[0][2] != first[0][3]
    assert len({r[3] for r in first}) == 4 and not {r[2] for r in first} & {r[2] for r in read("another")}
    pseudonyms.with_tokens(rows, {"a": "ta"}, "made-up secret").explain("extended")
    assert "made-up secret" not in capfd.readouterr().out
    with pytest.raises(ValueError):
        pseudonyms.with_tokens(rows, {"a": "ta"}, "")


def test_overlaps_equal_all_pairs(spark):
    r = random.Random(4)
    flights = [(str(i), r.choice(["T", "T", "U", None]), r.choice([None, day(r.random() * 40)])) for i in range(150)]
    recorded = [(str(i), r.choice([0.0, 3600.0, 400_000.0])) for i in range(0, 150, 2)]
    found = catalogue.overlapping_flights(spark.createDataFrame(flights, "flight_record_number string, tail string, flight_date timestamp"),
                                          spark.createDataFrame(recorded, "flight_record_number string, recorded double"))
    length = lambda f: 43200 + dict(recorded).get(f, 0.0)
    expected = {}
    for f, tail, at in flights:
        for g, other, then in flights:
            if tail and tail == other and at and then and (at, f) < (then, g) and (then - at).total_seconds() < length(f):
                expected[tail, f, g] = min(length(f) - (then - at).total_seconds(), length(g))
    rows = found.collect()
    assert len(rows) == len(expected) > 20
    assert all(x.overlap_s == pytest.approx(expected[x.tail, x.first_flight, x.second_flight], abs=1e-5) for x in rows)


def test_quantiles_of_merged_days_keep_their_rank(spark):
    r = np.random.default_rng(5)
    rows = [("A" if i % 3 else "B", f"2024-01-{1 + i % 28:02} 12:00:00", float(v)) for i, v in enumerate(r.normal(80, 9, 30000).round(2))]
    rows += [("A", "no date", 1.0), ("A", "2024-01-05 00:00:00", math.nan), ("B", "2024-01-05 00:00:00", None)]
    stored = summaries.daily_summaries(spark.createDataFrame(rows, "AIRCRAFT_TYPE string, FLIGHT_DATE_EXACT string, N1 double"))
    periods = [(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), (dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (dt.date(2023, 1, 1), dt.date(2023, 1, 2))]
    found = summaries.period_quantiles(stored, periods).collect()
    assert len(found) == 4
    for x in found:
        values = sorted(v for t, d, v in rows if t == x.aircraft_type and v and v == v and str(x.period_start) <= d[:10] <= str(x.period_end))
        assert x.samples == len(values)
        for q, v in ((0.5, x.n1_p50), (0.95, x.n1_p95), (0.99, x.n1_p99)):
            ranks = np.searchsorted(values, [v, v], "left")[0], np.searchsorted(values, v, "right")
            assert v in values and ranks[0] - 1 <= q * len(values) + 0.01 * len(values) and ranks[1] + 1 >= q * len(values) - 0.01 * len(values)


def test_correlation_of_a_channel_that_hardly_moves(spark):
    r = np.random.default_rng(6)
    n1, noise = r.normal(80, 5, 4000), r.normal(0, 1, 4000)
    y = 1e9 + 0.001 * np.round(n1 + noise, 2)
    frames = [("F" if i % 2 else "G", float(i), int(a * 10), float(b), 7, None if i % 5 else "3") for i, (a, b) in enumerate(zip(n1, y))]
    frames += [("F", 1.0, None, 5.0, 7, "x"), ("F", 1.0, 3, math.inf, 7, ""), ("H", 1.0, 3, 5.0, 7, None)]
    df = spark.createDataFrame(frames, "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double, LP15 int, LP1 double, LP2 int, LP3 string").repartition(6)
    engines = spark.createDataFrame([("e1", "F", 1, 2), ("e2", "F", 1, 2), ("e3", "G", 1, 2), ("e4", "G", 9, 9)],
                                    "ffd_id string, adi_flight_record_number string, engine_pos int, engine_pos_count int")
    found = {x.channel: (x.pairs, x.correlation) for x in
             sensors.n1_correlation(df, engines, [("LP1", "SLOW"), ("LP2", "FLAT"), ("LP3", "TEXT")], {(1, 2): "LP15"}).collect()}
    weight = [2 if f[0] == "F" else 1 for f in frames[:4000]]
    x, moved = np.repeat([f[2] for f in frames[:4000]], weight), np.repeat(y - 1e9, weight)
    assert found["SLOW"][0] == 6000 and found["SLOW"][1] == pytest.approx(np.corrcoef(x, moved)[0, 1], abs=1e-9)
    assert found["FLAT"] == (6002, None) and found["TEXT"][1] is None


def test_flights_are_overdue_once_however_the_feeds_are_cut(spark, scratch):
    r = random.Random(7)
    records = sorted([(day(r.randrange(100)), r.choice("abcdefgh") + str(r.randrange(5))) for _ in range(90)])
    arrived = sorted([(day(r.randrange(130)), r.choice("abcdefgh") + str(r.randrange(5))) for _ in range(50)])
    deliveries = "delivery_id long, ADI_FLIGHT_RECORD_NUMBER string, received_at timestamp"
    expected = set()
    first = {f: at for at, f in reversed(records)}
    latest = max(records[-1][0], arrived[-1][0])
    for f, at in first.items():
        due = at + dt.timedelta(days=30)
        if due < latest and not any(g == f and then <= due for then, g in arrived):
            expected.add((f, at, due))
    reports = []
    for part in range(4):  # one more pair of files each time the job is started again
        cut = lambda rows: rows[part * len(rows) // 4 : (part + 1) * len(rows) // 4]
        lines = [(f"f{part}", i, engine_line(ADI_FLIGHT_RECORD_NUMBER=f), at) for i, (at, f) in enumerate(cut(records))] + [(f"f{part}", 999, "broken", cut(records)[-1][0])]
        spark.createDataFrame(lines, LINES).coalesce(1).write.parquet(f"{scratch}/records/part={part}")
        spark.createDataFrame([(i, f, at) for i, (at, f) in enumerate(cut(arrived))], deliveries).coalesce(1).write.parquet(f"{scratch}/deliveries/part={part}")
        found = jobs.overdue_recordings(spark, f"{scratch}/records", f"{scratch}/deliveries", f"{scratch}/run", max_files=1).collect()
        assert len({x[0] for x in found}) == len(found)
        reports.append({tuple(x) for x in found})
    assert reports[-1] == expected and len(expected) > 5 and len(reports[1]) > 0
