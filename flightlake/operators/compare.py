"""The difference between two deliveries of one table, row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.joins import join_small

ADDED, REMOVED = "added", "removed"


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that tells a null from a value in the next column."""
    return F.xxhash64(*[part for c in df.columns for part in (F.col(c), F.col(c).isNull())])


def delivery_diff(first: DataFrame, second: DataFrame, key: str, order: str, width: float = 600.0) -> DataFrame:
    """Rows that a second delivery adds to the first, and rows that it removes.

    Rows are equal if all columns are; nulls equal each other, and so do NaNs.
    A row that occurs a times in the first delivery and b times in the second
    comes |a - b| times, under ``change`` and the columns of the first.

    Both deliveries are first summed up by ranges: ``width`` units of ``order``
    within each ``key``.  Rows are then compared only where the sums differ, so
    what did not change is read but never moved.
    """
    if [(f.name, f.dataType) for f in first.schema] != [(f.name, f.dataType) for f in second.schema]:
        raise ValueError("the deliveries differ in their columns")
    place = {"_key": F.col(key), "_range": F.floor(F.col(order) / F.lit(float(width))).cast("long")}
    sides = [(first, 1), (second, -1)]

    def sums(df: DataFrame, sign: int) -> DataFrame:
        h = df.select(*[c.alias(name) for name, c in place.items()], row_hash(df).alias("h"))
        halves = (F.col("h").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("h", 32))
        return h.groupBy(*place).agg(F.lit(sign).cast("long") * F.count("*"), *[sign * F.sum(x) for x in halves]).toDF(*place, "n", "low", "high")

    differing = (reduce(DataFrame.unionByName, [sums(*side) for side in sides]).groupBy(*place)
                 .agg(*[F.sum(c).alias(c) for c in ("n", "low", "high")]).where("n <> 0 OR low <> 0 OR high <> 0").select(*place))
    on = reduce(lambda a, b: a & b, [c.eqNullSafe(F.col(name)) for name, c in place.items()])
    rows = join_small(reduce(DataFrame.unionByName, [df.withColumn("_sign", F.lit(sign)) for df, sign in sides]), differing, on, "left_semi")
    counted = rows.groupBy(*first.columns).agg(F.sum("_sign").alias("_more")).where("_more <> 0")
    change = F.when(F.col("_more") > 0, REMOVED).otherwise(ADDED).alias("change")
    return counted.select(change, *first.columns, F.explode(F.sequence(F.lit(1), F.abs("_more"))).alias("_copy")).drop("_copy")
