"""Fan-speed cycles against a plain count that removes cycles in any order.

All series are made up for the tests, but for those of the recorder tables.
"""

import math
import random
from collections import defaultdict

import pytest

from flightlake.operators import fatigue

ROWS = "ffd_id string, adi_flight_record_number string, engine_pos int, engine_pos_count int, FRAME_OFFSET double, N1 double"


def plain_cycles(rows, width=10):
    """Expected rows, as {(flight, engine, position, count, band): (cycles, largest)}."""
    series = defaultdict(dict)
    for ffd_id, flight, pos, count, at, n1 in rows:
        if at is not None and n1 is not None and math.isfinite(at) and math.isfinite(n1):
            held = series[flight, ffd_id, pos, count]
            held[at] = max(held.get(at, -math.inf), n1)
    out = defaultdict(lambda: [0.0, 0.0])
    for key, values in series.items():
        points = [round(v * 1000) for _, v in sorted(values.items())]
        points = [p for i, p in enumerate(points) if i == 0 or p != points[i - 1]]
        points = [p for i, p in enumerate(points) if i in (0, len(points) - 1) or (p > points[i - 1]) != (points[i + 1] > p)]
        found = []
        while True:
            steps = [abs(a - b) for a, b in zip(points, points[1:])]
            inner = [i for i in range(1, len(steps) - 1) if steps[i] <= steps[i - 1] and steps[i] <= steps[i + 1]]
            if not inner:
                break
            i = random.Random(len(points)).choice(inner)
            found.append((steps[i], 1.0))
            del points[i : i + 2]
        for size, weight in found + [(s, 0.5) for s in steps]:
            held = out[*key, size // (1000 * width) * width]
            held[:] = held[0] + weight, max(held[1], size / 1000)
    return {k: tuple(v) for k, v in out.items()}


def rows_of(found):
    rows = found.collect()
    result = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("width", [1, 10])
def test_cycles_equal_a_plain_count(spark, width):
    r = random.Random(1)
    rows = []
    for n in range(40):  # short and long recordings, few and many levels, also offsets before zero
        levels, step = r.choice([2, 4, 900]), r.choice([0.125, 4.0, 300.0])
        rows += [(str(n), f"F{n % 7}", 1, 2, (i - 20) * step, r.randrange(levels) * 90 / levels) for i in range(r.choice([1, 2, 5, 400]))]
    rows += [("wide", "W", 1, 2, float(i * 50), 50 + (-1) ** i * i / 8) for i in range(300)]  # every swing is wider
    rows += [("odd", "O", 1, 2, at, n1) for at, n1 in
             [(0.0, 20.0), (-0.0, 30.0), (1.0, None), (None, 90.0), (2.0, math.nan), (math.nan, 5.0), (3.0, math.inf), (math.inf, 7.0),
              (4.0, 10.0), (4.0, 20.0), (5.0, 20.0), (9e6, 20.0004), (9e7, 60.0)]]
    rows += [("flat", "O", 1, 2, float(i), 50.0) for i in range(9)] + [("none", "O", 1, 2, 1.0, None)]
    r.shuffle(rows)
    found = rows_of(fatigue.n1_cycles(spark.createDataFrame(rows, ROWS).repartition(5), width))
    assert found == plain_cycles(rows, width)
    assert not {"flat", "none"} & {key[1] for key in found}


def test_impossible_readings_and_no_rows(spark):
    rows = [("e", "F", None, None, 0.0, 1e300), ("e", "F", None, None, 1.0, 10.0), ("e", "F", None, None, 2.0, 35.5)]
    assert rows_of(fatigue.n1_cycles(spark.createDataFrame(rows, ROWS))) == {("F", "e", None, None, 20): (0.5, 25.5)}
    assert fatigue.n1_cycles(spark.createDataFrame([], ROWS)).count() == 0
