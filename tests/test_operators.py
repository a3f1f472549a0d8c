"""Operators against brute-force versions on small rows built here."""

import random

from pyspark.sql import functions as F

from flightlake.layouts import N1_ROUTES
from flightlake.operators import channels, ordered
from flightlake.operators.fleet import position_coverage


def test_n1_routing_every_cell(spark):
    # One frame with a distinct value per routed channel and the channel's own type.
    frames = spark.createDataFrame(
        [("F", 0.0, 15, 16.5, " 27.5", "53.25", "")],
        "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double, LP15 int, LP16 double, LP27 string, "
        "LP53 string, LP100 string")
    values = {"LP15": 15.0, "LP16": 16.5, "LP27": 27.5, "LP53": 53.25, "LP100": None}
    positions = [None, 0, 1, 2, 3, 4, 5, 6]
    configs = spark.createDataFrame(
        [(f"{p}-{c}", "F", p, c) for p in positions for c in positions],
        "ffd_id string, adi_flight_record_number string, engine_pos int, engine_pos_count int")
    got = {(r["engine_pos"], r["engine_pos_count"]): r["N1"]
           for r in channels.engine_n1_timeseries(frames, configs).collect()}
    assert len(got) == len(positions) ** 2
    for (p, c), v in got.items():
        assert v == values.get(N1_ROUTES.get((p, c))), (p, c)


def test_position_coverage(spark):
    configs = spark.createDataFrame(
        [("a", "F", 1, 4), ("b", "F", 3, 4), ("c", "F", 7, 4), ("d", "F", None, 4), ("e", "G", 1, None)],
        "ffd_id string, adi_flight_record_number string, engine_pos int, engine_pos_count int")
    rows = position_coverage(configs).collect()
    assert [(r["adi_flight_record_number"], r["present"], r["missing"]) for r in rows] == [("F", [1, 3], [2, 4])]


def _random_series(seed=7, groups=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for g in range(groups):
        offs = sorted({round(rnd.uniform(0, 300), 2) for _ in range(n)})
        for o in offs:
            rows.append((f"g{g}", None if g == 2 else 1, o, rnd.choice([None, rnd.uniform(0, 100)])))
    return rows


def test_neighbours_match_whole_group_window(spark):
    rows = _random_series()
    df = spark.createDataFrame(rows, "k string, p int, o double, v double")
    got = ordered.with_neighbours(df, ["k", "p"], "o", ["v"], width=7.0).collect()
    by = {}
    for k, p, o, v in rows:
        by.setdefault((k, p), []).append((o, v))
    expect = {}
    for key, items in by.items():
        for i, (o, v) in enumerate(items):
            prev = items[i - 1][0] if i > 0 else None
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            expect[(key, o)] = (prev, nxt)
    for r in got:
        prev = r["prev"]["o"] if r["prev"] else None
        nxt = r["next"]["o"] if r["next"] else None
        assert expect[((r["k"], r["p"]), r["o"])] == (prev, nxt)
    assert len(got) == len(rows)


def test_range_mean_matches_brute_force(spark):
    rows = _random_series(seed=3)
    df = spark.createDataFrame(rows, "k string, p int, o double, v double")
    got = {(r["k"], r["o"]): r["m"] for r in ordered.range_mean(df, ["k", "p"], "o", "v", "m", 10.0).collect()}
    for k, p, o, _ in rows:
        window = [v for k2, p2, o2, v in rows if k2 == k and p2 == p and o - 10 <= o2 <= o and v is not None]
        want = sum(window) / len(window) if window else None
        have = got[(k, o)]
        assert (want is None and have is None) or abs(want - have) < 1e-9


def test_approx_tails_within_five_percent(spark):
    from flightlake.operators.flights import approx_tails_per_airline

    rows = [("A", f"T{i % 3000}") for i in range(20000)] + [("B", "T1")] * 5
    df = spark.createDataFrame(rows, "CUSTOMER_ICAO_CODE string, TAIL_NUMBER string")
    got = {r["airline"]: (r["tails_estimate"], r["records"]) for r in approx_tails_per_airline(df).collect()}
    assert abs(got["A"][0] - 3000) <= 0.05 * 3000 and got["A"][1] == 20000
    assert got["B"] == (1.0, 5)


def test_airport_components_brute_force(spark):
    from flightlake.operators.flights import airport_components

    rnd = random.Random(2)
    airports = [f"Q{i:03d}" for i in range(60)]
    pairs = [(rnd.choice(airports), rnd.choice(airports)) for _ in range(45)] + [("Q999", ""), ("Q998", "Q998")]
    df = spark.createDataFrame(pairs, "AIRPORT_DEPART string, AIRPORT_DESTINATION string")
    got = {r["airport"]: (r["component"], r["size"]) for r in airport_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        for x in (a, b):
            if x not in ("", "UNKN"):
                find(x)
        if a not in ("", "UNKN") and b not in ("", "UNKN"):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: (min(m), len(m)) for m in members.values() for x in m}
    assert got == want


def test_dedup_keeps_rows_differing_only_in_spaces(spark):
    from flightlake.operators.frames import dedup_frames

    rows = [("F", 1.0, "a", None), ("F", 1.0, "a", None), ("F", 1.0, "a ", None), ("F", 2.0, None, "a"),
            ("F", 2.0, "a", None), ("G", None, None, None), ("G", None, None, None)]
    df = spark.createDataFrame(rows, "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double, x string, y string")
    got = sorted(dedup_frames(df).collect(), key=str)
    assert sorted(set(rows), key=str) == [tuple(r) for r in got]


def test_dedup_compares_few_frames_in_a_task(spark, monkeypatch):
    from flightlake.operators import frames

    monkeypatch.setattr(frames, "TASK_FRAMES", 20, raising=False)
    rows = [("F", i / 2, "a") for i in range(200)] * 2 + [("F", None, str(i)) for i in range(200)] + [("G", 0.0, "a"), ("G", -0.0, "a")]
    found = frames.dedup_frames(spark.createDataFrame(rows, "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double, x string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, set(rows[200:-1])))
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) < 60
