"""Database tables read in key ranges.

The key bounds filter rows (both ends included) and also split the read:
each of ``n`` partitions reads one key range through its own predicate, so
the database does the filtering and every task reads a bounded slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(key: str, lo: int, hi: int, n: int) -> list[str]:
    """``n`` predicates covering ``lo <= key <= hi`` exactly once each."""
    if n < 1 or hi < lo:
        raise ValueError("need n >= 1 and lo <= hi")
    span = hi - lo + 1
    cuts = [lo + (span * i) // n for i in range(n)] + [hi + 1]
    return [f"{key} >= {cuts[i]} AND {key} < {cuts[i + 1]}" for i in range(n) if cuts[i] < cuts[i + 1]]


def read_key_ranges(spark: SparkSession, url: str, table: str, key: str, lo: int, hi: int, n: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` where ``lo <= key <= hi`` in ``n`` key-range partitions.

    Credentials and driver class come from the caller in ``properties``.
    """
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, lo, hi, n),
                           properties=properties or {})
