"""Ordered computations that stay parallel inside one huge group.

A single recording can hold a large share of all frames, so a window
partitioned by the recording alone would put all of it in one task.  These
helpers cut each group into buckets of its ordering column, do the row-level
work with windows over (group, bucket), and carry values across bucket
borders through per-bucket summaries, which are smaller than the rows by the
bucket size.  Results are exact: they equal a window over the whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.operators.joins import join_small
from flightlake.session import written

BUCKET = "_bucket"


def _bucketed(df: DataFrame, order: str, width: float) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(float(width))).cast("long"))


def _rejoin(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    on = [*keys, BUCKET]
    renamed = summary.select(*[F.col(c).alias(f"_s_{c}") if c in on else F.col(c) for c in summary.columns])
    cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(renamed[f"_s_{c}"]) for c in on])
    return rows.join(renamed, cond, "left").drop(*[f"_s_{c}" for c in on])


def with_neighbours(df: DataFrame, keys: list[str], order: str, cols: list[str], width: float) -> DataFrame:
    """Add ``prev`` and ``next``: structs of ``order`` and ``cols`` of the
    neighbouring rows in ``order`` within ``keys`` (null at the ends).

    Rows must be unique per (keys, order) and ``order`` non-null.  ``width``
    is the bucket size in units of ``order``.
    """
    d = _bucketed(df, order, width)
    row = F.struct(F.col(order).alias("o"), *[F.col(c) for c in cols])
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    d = d.withColumn("_row", row).withColumn("prev", F.lag("_row").over(w)).withColumn("next", F.lead("_row").over(w))
    summary = d.groupBy(*keys, BUCKET).agg(
        F.min_by("_row", F.col(order)).alias("_first"), F.max_by("_row", F.col(order)).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET)
    summary = summary.select(*keys, BUCKET, F.lag("_last").over(ws).alias("_prev_last"),
                             F.lead("_first").over(ws).alias("_next_first"))
    d = _rejoin(d, summary, keys)
    return d.select(*df.columns, F.coalesce("prev", "_prev_last").alias("prev"),
                    F.coalesce("next", "_next_first").alias("next"))


def carry_forward(df: DataFrame, keys: list[str], order: str, col: str, out: str, width: float) -> DataFrame:
    """Add ``out``: the last non-null ``col`` at or before each row in
    ``order`` within ``keys``."""
    d = _bucketed(df, order, width)
    w = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last(col, ignorenulls=True).over(w))
    summary = d.groupBy(*keys, BUCKET).agg(F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))
                                           .alias("_bucket_last"))
    ws = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, BUCKET, F.last("_bucket_last", ignorenulls=True).over(ws).alias("_carried"))
    d = _rejoin(d, summary, keys)
    return d.select(*df.columns, F.coalesce("_local", "_carried").alias(out))


def range_mean(df: DataFrame, keys: list[str], order: str, value: str, out: str, width: float) -> DataFrame:
    """Add ``out``: the mean of non-null ``value`` over rows of the same keys
    whose ``order`` lies in ``[order - width, order]``.

    Each row is also copied into the next bucket (buckets are ``width``
    wide), so every row's range lies within its own bucket's partition.
    The copy is generated in the same pass, so the input is read once.
    """
    if width <= 0:
        return df.withColumn(out, F.avg(value).over(Window.partitionBy(*keys, order)))
    shift = F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")
    both = (_bucketed(df, order, width).select("*", shift)
            .withColumn(BUCKET, F.col(BUCKET) + F.col("_shift"))
            .withColumn("_own", F.col("_shift") == 0))
    key_sql = ", ".join(f"`{k}`" for k in [*keys, BUCKET])
    mean = F.expr(
        f"avg(`{value}`) OVER (PARTITION BY {key_sql} ORDER BY `{order}` "
        f"RANGE BETWEEN {float(width)!r} PRECEDING AND CURRENT ROW)")
    return both.withColumn(out, mean).filter("_own").select(*df.columns, out)


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """Add ``previous``: a struct of ``cols`` of the row before, in the order of
    several columns (ascending, null first) within ``keys``; null for a first row.

    Rows are dealt out by ranges of keys and order, so a key with very many rows
    is shared by several tasks.  Only its last row of each task is carried on.
    """
    rows = written(df.repartitionByRange(*keys, *order).withColumn(BUCKET, F.spark_partition_id().cast("long")), "ordered_ranges")
    row = F.struct(*cols)
    found = rows.withColumn("previous", F.lag(row).over(Window.partitionBy(*keys, BUCKET).orderBy(*order)))
    last = rows.groupBy(*keys, BUCKET).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carried = (last.withColumn("_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)))
               .where("_last IS NOT NULL").withColumnsRenamed({c: f"_s_{c}" for c in [*keys, BUCKET]}))
    on = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in [*keys, BUCKET]])
    return join_small(found, carried, on, "left").select(*df.columns, F.coalesce("previous", "_last").alias("previous"))
