"""Sampling, anomaly scoring and profile clustering on rows built here."""

import math
import random
from flightlake.operators.frames import stratified_sample

SCHEMA = ("adi_flight_record_number string, ffd_id string, engine_pos int, engine_pos_count int, "
          "FRAME_OFFSET double, N1 double, AIRCRAFT_TYPE string")


def test_stratified_sample_takes_share_of_every_recording(spark):
    rows = [(f"R{r}", i * 0.25) for r in range(4) for i in range(4000 * (r + 1))]
    frames = spark.createDataFrame(rows, "ADI_FLIGHT_RECORD_NUMBER string, FRAME_OFFSET double")
    sample = stratified_sample(frames, 0.1, seed=7)
    got = {r[0]: r[1] for r in sample.groupBy("ADI_FLIGHT_RECORD_NUMBER").count().collect()}
    for r in range(4):
        n = 4000 * (r + 1)
        assert abs(got[f"R{r}"] - 0.1 * n) < 5 * math.sqrt(0.09 * n)
    assert sample.exceptAll(stratified_sample(frames, 0.1, seed=7)).count() == 0


def _flight(rnd, level=87.0, takeoff=96.0, swing=0.0):
    """Made-up N1 of a whole flight: run-up, takeoff, cruise, descent, taxi."""
    course = [takeoff * (0.3 + 0.2 * i) for i in range(4)] + [takeoff - i / 2 for i in range(14)]
    course += [level + swing * math.sin(i / 2) for i in range(60)] + [56.0] * 16 + [31.0] * 6
    return [v + rnd.gauss(0, 0.4) for v in course]
