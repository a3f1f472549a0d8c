"""Fan-speed cycles of each engine: what wears its life-limited parts.

Cycles are counted by the rainflow method.  A small swing inside a larger one
is a full cycle and is taken out; what can't be taken out counts by halves.
The order of removal doesn't matter, so parts of a recording are settled side
by side, then joined and settled again.  What is left of a part swings ever
wider and then ever less, so it stays short however many frames the part has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.layouts import ENGINE_KEY, N1, OFFSET
from flightlake.session import written

PART_SECONDS = 100.0  # about a thousand frames
JOINED_PARTS = 64
PART = "_part"


def settled(values: Iterable[int]) -> tuple[list[int], list[int]]:
    """The turning points left once full cycles are taken out, and the sizes of those cycles."""
    left, sizes = [], []
    for value in values:
        if left and value == left[-1]:
            continue
        if len(left) > 1 and (left[-1] > left[-2]) == (value > left[-1]):
            left[-1] = value  # still rising, or still falling
        else:
            left.append(value)
        while len(left) > 3:
            before, size, after = (abs(left[i] - left[i - 1]) for i in (-3, -2, -1))
            if size > before or size > after:
                break
            sizes.append(size)
            del left[-3:-1]
    return left, sizes


def _settle(parts: DataFrame) -> DataFrame:
    """Replace the ``points`` of each part by those left, and add the ``sizes`` of its full cycles."""
    names = [*ENGINE_KEY, PART]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [settled(points.as_py()) for points in batch.column("points")]
            lists = [pa.array([f[i] for f in found], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *lists], [*names, "points", "sizes"])

    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.select(*names).schema)
    return written(parts.mapInArrow(run, f"{keys}, points array<long>, sizes array<long>"), "fan_speed_cycles")


def n1_cycles(n1: DataFrame, width: int = 10) -> DataFrame:
    """Per engine and ``band`` of sizes (rounded down to a multiple of
    ``width`` percent): ``cycles``, where a half cycle counts 0.5, and the
    ``largest`` size.

    An offset counts once, with its largest N1, to three decimals.  Offsets and
    values that are null or not finite are left out, as are values of 9e15 and
    more.  An engine whose fan speed never changes has no row.
    """
    if width < 1:
        raise ValueError("bands are one percent wide at least")
    finite = reduce(lambda a, b: a & b, [F.abs(c) < float("inf") for c in (OFFSET, N1)])  # NaN is above infinity
    at = n1.where(finite).groupBy(*ENGINE_KEY, OFFSET).agg(F.round(F.round(F.max(N1), 3) * 1000).try_cast("long").alias("value"))
    part = F.floor(F.col(OFFSET) / PART_SECONDS).alias(PART)
    ordered = F.array_sort(F.collect_list(F.struct(OFFSET, "value")))
    parts = _settle(at.where("value IS NOT NULL").groupBy(*ENGINE_KEY, part).agg(ordered["value"].alias("points")))
    full = [parts]
    while not parts.where(f"{PART} <> 0").isEmpty():
        # Rounding towards zero keeps the order of parts and ends with one part per engine.
        joined = F.flatten(F.array_sort(F.collect_list(F.struct(PART, "points")))["points"]).alias("points")
        parts = _settle(parts.groupBy(*ENGINE_KEY, F.expr(f"{PART} DIV {JOINED_PARTS}").alias("_joined")).agg(joined)
                        .withColumnRenamed("_joined", PART))
        full.append(parts)

    def counted(rows: DataFrame, sizes, weight: float) -> DataFrame:
        return rows.select(*ENGINE_KEY, F.explode(sizes).alias("size"), F.lit(weight).alias("weight"))

    halves = F.expr("transform(slice(points, 2, size(points)), (p, i) -> abs(p - points[i]))")
    sizes = reduce(DataFrame.unionByName, [counted(p, F.col("sizes"), 1.0) for p in full], counted(parts, halves, 0.5))
    band = (F.floor(F.col("size") / (1000 * width)) * width).cast("long").alias("band")
    return sizes.groupBy(*ENGINE_KEY, band).agg(F.sum("weight").alias("cycles"), (F.max("size") / 1000).alias("largest"))
