"""Uniformly shuffled shards of exact size.

Each row's place could be drawn by sorting all rows at random.  Instead, how
many rows each input part sends to each shard is drawn first, from the
distribution that such a sort would give (a multivariate hypergeometric one).
Every part then permutes its rows and deals them out by these counts, and each
shard permutes what it gets.
"""

from __future__ import annotations

import json
import math
import random
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from flightlake.session import written

PARTS = 4096


def hypergeometric(draw: random.Random, marked: int, others: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``marked + others`` are marked.

    Walks outwards from the likeliest count, so it takes about as many steps
    as the standard deviation.
    """
    low, high = max(0, n - others), min(n, marked)
    if low == high:
        return low

    def log_choose(a: int, b: int) -> float:
        return math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)

    mode = min(high, max(low, (n + 1) * (marked + 1) // (marked + others + 2)))
    p = math.exp(log_choose(marked, mode) + log_choose(others, n - mode) - log_choose(marked + others, n))
    left = draw.random() - p
    up = down = mode
    p_up = p_down = p
    while left > 0 and (up < high or down > low):
        if up < high:
            p_up *= (marked - up) * (n - up) / ((up + 1) * (others - n + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (others - n + down) / ((marked - down + 1) * (n - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def dealt_counts(parts: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each part sends to each shard; shard sizes differ by one at most."""
    draw, total = random.Random(seed), sum(parts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    rows = []
    for size in parts:
        row, open_rows = [], sum(room)
        for s in range(shards):
            got = hypergeometric(draw, room[s], open_rows - room[s], size)
            row.append(got)
            open_rows -= room[s]
            room[s] -= got
            size -= got
        rows.append(row)
    return rows


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 17, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards, in a uniformly random order.

    Returns the id, size (UTF-8 bytes of the text plus 1; 1 for null),
    text_crc32, shard and slot (0 to the shard's row count less 1, without
    gaps).  Row counts of shards differ by one at most.  Repeated rows get
    slots of their own.

    The input parts are the partitions the table is read in, folded to 4,096
    at most, so the drawn counts stay small at any scale.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.spark_partition_id() % PARTS).alias("part"), F.rand(seed).alias("first_draw"), F.rand(seed + 1).alias("second_draw")),
        "shard_rows")
    sizes = rows.groupBy("part").count().orderBy("part").collect()
    counts = dealt_counts([r["count"] for r in sizes], shards, seed)
    bounds = json.dumps([{"part": r["part"], "upto": list(accumulate(row))} for r, row in zip(sizes, counts)])
    dealt = (docs.sparkSession.range(1)
             .select(F.inline(F.from_json(F.lit(bounds), "array<struct<part: int, upto: array<long>>>"))))

    place = F.row_number().over(Window.partitionBy("part").orderBy("first_draw", "id")) - 1
    found = F.size(F.filter("upto", lambda end: end <= F.col("place")))
    # A shard is permuted in ranges of its second draw, so that no task needs a whole shard.
    sent = (rows.withColumn("place", place).join(F.broadcast(dealt), "part")
            .select("id", "size", "text_crc32", "second_draw", found.alias("shard"),
                    F.floor(F.col("second_draw") * PARTS).cast("int").alias("range")))
    sent = written(sent, "shard_sent")
    by_range = Window.partitionBy("shard").orderBy("range")
    starts = sent.groupBy("shard", "range").count().withColumn("start", F.sum("count").over(by_range) - F.col("count"))
    slot = F.col("start") + F.row_number().over(Window.partitionBy("shard", "range").orderBy("second_draw", "id")) - 1
    return (sent.join(starts.drop("count"), ["shard", "range"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", slot.alias("slot")))
