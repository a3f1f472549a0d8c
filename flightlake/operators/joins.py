"""Joins whose strategy depends on a measured size.

A side is broadcast only after it has been computed and measured.  Beyond the
bound the join is left to a shuffle join, where adaptive execution splits
skewed keys (a recording or flight holding a large share of all frames) into
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.session import written

# Bytes of a join side that every executor may hold.
BROADCAST_BYTES = 64 << 20


def _row_bytes(side: DataFrame):
    """Bytes of a row: 8 for each column, and the length of its texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in side.schema if isinstance(f.dataType, T.StringType)]
    return sum(texts, F.lit(8 * len(side.columns))).cast("long")


def fits_broadcast(side: DataFrame) -> bool:
    """Whether a computed table of plain columns is small enough to broadcast."""
    limit = side.sparkSession.conf.get("flightlake.broadcastBytes", None)
    size = side.agg(F.sum(_row_bytes(side))).first()[0] or 0
    return size <= (int(limit) if limit else BROADCAST_BYTES)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, which is computed once, and broadcast if its size allows.

    ``on`` names columns of both sides, or compares columns by name.
    """
    small = written(small, "join_side")
    return big.join(F.broadcast(small) if fits_broadcast(small) else small, on, how)
