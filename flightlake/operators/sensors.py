"""Checks of recorder channels: which move with fan speed, and which stand still.

Both look at every named channel at once.  Frames are never turned into a row per
channel: each task keeps one small state per channel, and only states move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import CONFIG_COLUMNS, FLIGHT_KEY, N1_ROUTES, OFFSET
from flightlake.operators.frames import channels_with_values, in_chunks
from flightlake.operators.joins import join_small

STATE = ("engine_pos int, engine_pos_count int, channel string, pairs long, pivot_x double, pivot_y double, mean_x double, "
         "mean_y double, xx double, yy double, xy double, least_x double, most_x double, least_y double, most_y double")
SUMS = ("mean_x", "mean_y", "xx", "yy", "xy")


class Moments:
    """Count, means and second moments of pairs (x, y) for several channels y.

    Values are taken relative to the first pair of their channel, so a channel
    that moves a little around a large value loses no digits.
    """

    def __init__(self, channels: int) -> None:
        self.n = np.zeros(channels)
        self.pivot_x, self.pivot_y = np.zeros(channels), np.zeros(channels)
        self.mean_x, self.mean_y, self.xx, self.yy, self.xy = (np.zeros(channels) for _ in SUMS)
        self.least_x, self.least_y = np.full(channels, np.inf), np.full(channels, np.inf)
        self.most_x, self.most_y = np.full(channels, -np.inf), np.full(channels, -np.inf)

    def add(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Add rows: x per row, y per row and channel (NaN where missing), and how often each row counts."""
        held = ~np.isnan(y)
        n = weight @ held
        first = held.argmax(0)
        fresh = (self.n == 0) & (n > 0)
        self.pivot_x[fresh], self.pivot_y[fresh] = x[first[fresh]], y[first[fresh], np.flatnonzero(fresh)]
        w = weight[:, None] * held
        each_x = np.where(held, x[:, None], np.nan)
        dx, dy = np.where(held, each_x - self.pivot_x, 0), np.where(held, y - self.pivot_y, 0)
        some = np.maximum(n, 1)
        mean_x, mean_y = (w * dx).sum(0) / some, (w * dy).sum(0) / some
        dx, dy = dx - mean_x, dy - mean_y
        total = np.maximum(self.n + n, 1)
        apart_x, apart_y, share = mean_x - self.mean_x, mean_y - self.mean_y, self.n * n / total
        self.xx += (w * dx * dx).sum(0) + apart_x**2 * share
        self.yy += (w * dy * dy).sum(0) + apart_y**2 * share
        self.xy += (w * dx * dy).sum(0) + apart_x * apart_y * share
        self.mean_x += apart_x * n / total
        self.mean_y += apart_y * n / total
        self.n += n
        for name, values in (("x", each_x), ("y", y)):
            least, most = getattr(self, f"least_{name}"), getattr(self, f"most_{name}")
            np.minimum(least, np.where(held, values, np.inf).min(0), out=least)
            np.maximum(most, np.where(held, values, -np.inf).max(0), out=most)


def correlations(states: DataFrame) -> DataFrame:
    """Merge the states of all tasks into pairs and correlation of each engine place and channel."""
    key = ["engine_pos", "engine_pos_count", "channel"]
    everything = Window.partitionBy(*key)
    total = F.sum("pairs").over(everything)
    rows = states
    for c in ("x", "y"):  # means relative to one pivot for all tasks
        rows = rows.withColumn(f"mean_{c}", F.col(f"pivot_{c}") - F.min(f"pivot_{c}").over(everything) + F.col(f"mean_{c}"))
        rows = rows.withColumn(f"apart_{c}", F.col(f"mean_{c}") - F.sum(F.col("pairs") * F.col(f"mean_{c}")).over(everything) / total)
    moment = lambda a, b: F.sum(F.col(a + b) + F.col("pairs") * F.col(f"apart_{a}") * F.col(f"apart_{b}"))
    moves = (F.min("least_x") < F.max("most_x")) & (F.min("least_y") < F.max("most_y"))
    found = moment("x", "y") / F.sqrt(moment("x", "x")) / F.sqrt(moment("y", "y"))
    return rows.groupBy(*key).agg(F.sum("pairs").alias("pairs"), F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))).alias("correlation"))


def n1_correlation(frames: DataFrame, configurations: DataFrame, entries: list[tuple[str, str]],
                   routes: dict[tuple[int, int], str] = N1_ROUTES) -> DataFrame:
    """Per engine position, engine count and named channel: how many engine
    frames have both a fan speed and a value, and their correlation.

    Text is read as a number where it is one; NaN and infinite values count
    as missing.  The correlation is null if either side has one value only.
    Frames are read once and not repeated per engine: a frame carries how many
    engines of its flight have each place.
    """
    entries = channels_with_values(frames, entries)
    types = {f.name.upper(): (f.name, f.dataType) for f in frames.schema}
    number = lambda code: X.numeric_value(F.col(types[code.upper()][0]), types[code.upper()][1])
    sources, places = sorted(set(routes.values())), sorted(routes)
    names = [name for _, name in entries]

    at = lambda p: (F.col("engine_pos") == p[0]) & (F.col("engine_pos_count") == p[1])
    engines = (configurations.select(*CONFIG_COLUMNS).groupBy(F.col("adi_flight_record_number").alias("flight"))
               .agg(F.array(*[F.count(F.when(at(p), 1)).cast("double") for p in places]).alias("engines")))
    values = frames.select(F.col(FLIGHT_KEY).alias("flight"), F.array(*[number(c) for c in sources]).alias("n1"),
                           F.array(*[number(code) for code, _ in entries]).cast("array<double>").alias("values"))
    joined = join_small(values, engines, "flight").select("engines", "n1", "values")

    def matrix(column: pa.Array, width: int) -> np.ndarray:
        found = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
        return np.where(np.isfinite(found), found, np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            if not len(batch) or not names:
                continue
            weights, speeds, y = matrix(batch.column(0), len(places)), matrix(batch.column(1), len(sources)), matrix(batch.column(2), len(names))
            for k, place in enumerate(places):
                x = speeds[:, sources.index(routes[place])]
                rows = np.flatnonzero((weights[:, k] > 0) & ~np.isnan(x))
                if len(rows):
                    states.setdefault(place, Moments(len(names))).add(x[rows], y[rows], weights[rows, k])
        for (position, count), m in states.items():
            some = np.flatnonzero(m.n)
            columns = [m.n.astype(np.int64), m.pivot_x, m.pivot_y, m.mean_x, m.mean_y, m.xx, m.yy, m.xy, m.least_x, m.most_x, m.least_y, m.most_y]
            yield pa.RecordBatch.from_arrays(
                [pa.array([position] * len(some), pa.int32()), pa.array([count] * len(some), pa.int32()), pa.array([names[i] for i in some], pa.string()),
                 *(pa.array(c[some]) for c in columns)], [f.split()[0] for f in STATE.split(", ")])

    return correlations(joined.mapInArrow(run, STATE))


def stuck_channels(frames: DataFrame, entries: list[tuple[str, str]]) -> DataFrame:
    """Per recording, the named channels whose numbers are all equal and occur
    at two offsets at least: the value, and how many frames hold it.

    Nulls, NaN, infinite values and text that is no number are passed over.
    A recording's frames are summed up in each task first, so one with very
    many frames is shared by many tasks.
    """
    types = {f.name.upper(): (f.name, f.dataType) for f in frames.schema}
    parts = []
    for chunk in in_chunks(channels_with_values(frames, entries), columns=5):
        numbers = [X.numeric_value(F.col(types[code.upper()][0]), types[code.upper()][1]) for code, _ in chunk]
        read = frames.select(FLIGHT_KEY, OFFSET, *[F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v).alias(f"v{i}") for i, v in enumerate(numbers)])
        sums = []
        for i in range(len(chunk)):
            value, offset = F.col(f"v{i}"), F.when(F.col(f"v{i}").isNotNull(), F.col(OFFSET))
            sums += [F.count(value).alias(f"n{i}"), F.min(value).alias(f"least{i}"), F.max(value).alias(f"most{i}"),
                     F.min(offset).alias(f"from{i}"), F.max(offset).alias(f"to{i}")]
        stuck = [F.when((F.col(f"least{i}") == F.col(f"most{i}")) & (F.col(f"from{i}") < F.col(f"to{i}")),
                        F.struct(F.lit(name).alias("channel"), F.col(f"least{i}").alias("value"), F.col(f"n{i}").alias("frames")))
                 for i, (_, name) in enumerate(chunk)]
        parts.append(read.groupBy(FLIGHT_KEY).agg(*sums).select(FLIGHT_KEY, F.inline(F.array_compact(F.array(*stuck)))))
    if not parts:
        return frames.sparkSession.createDataFrame([], f"{FLIGHT_KEY} string, channel string, value double, frames long")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
