"""Frame-table operators: filters, duplicates, gaps and channel profiles.

The frame table is very wide (over a thousand columns), so these plans
shuffle whole rows only where the result needs them, and profiles read at full
cost only the channels that hold values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import text as X
from flightlake.layouts import FLIGHT_KEY, OFFSET
from flightlake.operators import ordered
from flightlake.operators.joins import fits_broadcast
from flightlake.session import materialise

# Columns per aggregation over the wide table.  Each chunk is its own scan
# reading only its columns, which keeps every generated projection small
# enough to compile; together the chunks read each column once.
CHUNK = 50
COMPILED_COLUMNS = 100
# Frames that a task compares at full width.
TASK_FRAMES = 20_000


def frames_after(frames: DataFrame, bound: float) -> DataFrame:
    """Frames whose offset is strictly above ``bound`` (null offsets excluded)."""
    return frames.filter(F.col(OFFSET) > F.lit(float(bound)))


def distinct_offsets(frames: DataFrame) -> DataFrame:
    return frames.select(OFFSET).distinct()


def dedup_frames(frames: DataFrame) -> DataFrame:
    """Distinct frame rows over all columns, nulls equal, text exact.

    Copies share their flight and offset, so a frame that is alone there stays
    where it is.  Only the others are compared at full width, in tasks of
    ``TASK_FRAMES``: a row of so many columns takes some 10 KB of memory,
    however well it is compressed in files.
    """
    pos = [FLIGHT_KEY, OFFSET]
    counts = materialise(frames.groupBy(*pos).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    rows = counts.agg(F.sum("rows")).first()[0]
    if not rows:
        return frames
    if not fits_broadcast(counts):
        return _distinct(frames, frames.count())
    small = F.broadcast(counts.select(*pos))
    on = [frames[c].eqNullSafe(small[c]) for c in pos]
    return frames.join(small, on, "left_anti").union(_distinct(frames.join(small, on, "left_semi"), rows))


def _distinct(frames: DataFrame, rows: int) -> DataFrame:
    """Distinct rows of about ``rows`` wide ones, dealt by their content so that each task holds few."""
    content = F.xxhash64(*[frames[c] for c in frames.columns])
    return frames.withColumn("_content", content).repartition(-(-rows // TASK_FRAMES), "_content").distinct().drop("_content")


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """(flight, offset) pairs delivered in more than one row, with the
    number of rows and of distinct rows among them."""
    pos = [FLIGHT_KEY, OFFSET]
    counts = materialise(frames.groupBy(*pos).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1"))
    if fits_broadcast(counts):
        small = F.broadcast(counts.select(*pos))
        on = reduce(lambda a, b: a & b, [frames[c].eqNullSafe(small[c]) for c in pos])
        candidates = frames.join(small, on, "left_semi")
    else:
        candidates = frames.join(counts.select(*pos), [frames[c].eqNullSafe(counts[c]) for c in pos], "left_semi")
    distinct_rows = candidates.distinct().groupBy(*pos).agg(F.count(F.lit(1)).alias("distinct_rows"))
    on = [counts[c].eqNullSafe(distinct_rows[c]) for c in pos]
    return counts.join(distinct_rows, reduce(lambda a, b: a & b, on)).select(
        counts[FLIGHT_KEY], counts[OFFSET], "rows", "distinct_rows")


def frame_gaps(frames: DataFrame, factor: float = 1.5, bucket_seconds: float = 60.0) -> DataFrame:
    """Gaps between neighbouring distinct offsets of a recording longer than
    ``factor`` times its usual step (the most frequent difference, ties to
    the smallest)."""
    # The distinct offsets feed several branches; they are computed once.
    offs = materialise(frames.select(FLIGHT_KEY, OFFSET).filter(F.col(OFFSET).isNotNull()).distinct())
    n = ordered.with_neighbours(offs, [FLIGHT_KEY], OFFSET, [], bucket_seconds)
    diffs = n.filter(F.col("next").isNotNull()).select(
        FLIGHT_KEY, F.col(OFFSET).alias("gap_start"), F.col("next.o").alias("gap_end"),
        (F.col("next.o") - F.col(OFFSET)).alias("diff"))
    steps = (diffs.groupBy(FLIGHT_KEY, "diff").count()
             .groupBy(FLIGHT_KEY)
             .agg(F.min_by("diff", F.struct(-F.col("count"), F.col("diff"))).alias("step")))
    return (diffs.join(steps, FLIGHT_KEY)
            .filter(F.col("diff") > F.lit(factor) * F.col("step"))
            .select(FLIGHT_KEY, "gap_start", "gap_end", "step"))


def _chunks(items: list, size: int = CHUNK) -> list[list]:
    return [items[i:i + size] for i in range(0, len(items), size)]


def in_chunks(items: list, columns: int) -> list[list]:
    """Cut a list of channels so that ``columns`` results for each stay within
    the width up to which Spark compiles a whole stage into one function."""
    return _chunks(items, (COMPILED_COLUMNS - 5) // columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def value_counts(frames: DataFrame, names: list[str]) -> dict[str, int]:
    """How many rows hold a value in each column: one number per column.

    Columns are counted in groups narrow enough for compiled code and batched
    reads; together they are read once.
    """
    chunks = in_chunks(names, columns=1)
    if not chunks:
        return {}
    parts = [frames.agg(F.array(*[F.count(c) for c in chunk]).alias("counts")).withColumn("chunk", F.lit(k)) for k, chunk in enumerate(chunks)]
    return {name: n for row in _union(parts).collect() for name, n in zip(chunks[row["chunk"]], row["counts"])}


def channel_null_profile(frames: DataFrame) -> DataFrame:
    """Per column: rows, non-null values and text values that are '' after
    trimming spaces (0 for numeric columns).

    Only text columns that hold values are searched for empty text.
    """
    names = [f.name for f in frames.schema.fields if f.name != FLIGHT_KEY]
    held, rows = value_counts(frames, names), frames.count()
    texts = [f.name for f in frames.schema.fields if held.get(f.name) and isinstance(f.dataType, T.StringType)]
    empty: dict[str, int] = {}
    for chunk in _chunks(texts):
        empty |= frames.agg(*[F.count(F.when(F.trim(c) == "", 1)).alias(c) for c in chunk]).first().asDict()
    return frames.sparkSession.createDataFrame(
        [(c, rows, held[c], empty.get(c, 0)) for c in names], "column_name string, rows long, non_null long, empty_text long")


def _channel_structs(frames: DataFrame, entries: list[tuple[str, str]]) -> Column:
    types = {f.name.upper(): (f.name, f.dataType) for f in frames.schema.fields}
    items = []
    for code, name in entries:
        col_name, dtype = types[code.upper()]
        c = F.col(col_name)
        text = c if isinstance(dtype, T.StringType) else F.lit(None).cast("string")
        items.append(F.struct(F.lit(name).alias("channel"), X.numeric_value(c, dtype).alias("value_num"),
                              text.alias("value_text"), c.isNotNull().alias("present")))
    return F.array(*items)


def channels_with_values(frames: DataFrame, entries: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The (code, name) pairs whose channels hold any value."""
    held = {c.upper() for c, n in value_counts(frames, sorted({code for code, _ in entries})).items() if n}
    return [e for e in entries if e[0].upper() in held]


def channel_numeric_stats(frames: DataFrame, entries: list[tuple[str, str]]) -> DataFrame:
    """Per named channel: count, min, max, mean and sample deviation of its
    values read as numbers.

    Columns are summed up side by side, so no frame is turned into a row per
    channel.  Channels without any number keep a row with n 0.
    """
    names = frames.sparkSession.createDataFrame([(n,) for _, n in entries], "channel string")
    types = {f.name.upper(): (f.name, f.dataType) for f in frames.schema.fields}
    parts = []
    for chunk in in_chunks(channels_with_values(frames, entries), columns=5):
        values = frames.select(*[X.numeric_value(F.col(types[code.upper()][0]), types[code.upper()][1]).alias(f"v{i}") for i, (code, _) in enumerate(chunk)])
        sums = {"n": F.count, "min": F.min, "max": F.max, "mean": F.avg, "stddev": F.stddev_samp}
        one = values.agg(*[f(f"v{i}").alias(f"{s}{i}") for i in range(len(chunk)) for s, f in sums.items()])
        parts.append(one.select(F.inline(F.array(*[F.struct(F.lit(name).alias("channel"), *[F.col(f"{s}{i}").alias(s) for s in sums])
                                                   for i, (_, name) in enumerate(chunk)]))))
    if not parts:
        parts = [frames.sparkSession.createDataFrame([], "channel string, n long, min double, max double, mean double, stddev double")]
    stats = names.join(F.broadcast(_union(parts)), "channel", "left")
    return stats.select(F.col("channel").alias("name"), F.coalesce("n", F.lit(0)).alias("n"),
                        "min", "max", "mean", "stddev")


def frames_long_format(frames: DataFrame, entries: list[tuple[str, str]]) -> DataFrame:
    """One row per frame and named channel holding a value."""
    parts = []
    for chunk in _chunks(channels_with_values(frames, entries) or entries[:1]):
        present = F.filter(_channel_structs(frames, chunk), lambda v: v["present"])
        parts.append(frames.select(FLIGHT_KEY, OFFSET, F.inline(present)))
    return _union(parts).select(FLIGHT_KEY, OFFSET, "channel", "value_num", "value_text")


def non_numeric_values(frames: DataFrame, prefix: str = "LP") -> DataFrame:
    """Text values of text channels that are not decimal numbers, counted."""
    text_cols = [f.name for f in frames.schema.fields
                 if isinstance(f.dataType, T.StringType) and f.name.upper().startswith(prefix)]
    held = [c for c, n in value_counts(frames, text_cols).items() if n] or text_cols[:1]
    parts = []
    for chunk in _chunks(held):
        arr = F.array(*[F.struct(F.lit(c).alias("code"), F.col(c).alias("value")) for c in chunk])
        odd = F.filter(arr, lambda v: v["value"].isNotNull() & X.decimal_text(v["value"]).isNull())
        parts.append(frames.select(F.inline(odd)))
    return _union(parts).groupBy("code", "value").agg(F.count(F.lit(1)).alias("frames"))


def recording_extent(frames: DataFrame) -> DataFrame:
    """Per recording: frame rows and the offset range (nulls ignored)."""
    return frames.groupBy(FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("frames"), F.min(OFFSET).alias("min_offset"), F.max(OFFSET).alias("max_offset"))


def stratified_sample(frames: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the frames of every recording.

    Each frame is kept when a hash of (recording, offset, seed) falls below
    the fraction, so every recording contributes the same expected share,
    the draw needs no shuffle, and a rerun (or a retried task) draws the
    same frames.  Repeated frames share their fate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    scale = 1 << 40
    h = F.pmod(F.xxhash64(F.col(FLIGHT_KEY), F.col(OFFSET), F.lit(int(seed))), F.lit(scale))
    return frames.filter(h < F.lit(int(fraction * scale)))
