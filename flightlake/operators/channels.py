"""Channel naming, the N1 routing and the per-engine time series.

The dictionary (code, name, ordinal) says which recorder columns to keep and
what to call them.  It is metadata: at most one row per recorder column, so
it is read to the driver to build a single projection.  Renaming happens in
one ``select`` — never a loop of ``withColumn`` — so the plan stays one
projection over a pruned scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import CONFIG_COLUMNS, FLIGHT_KEY, N1, N1_ROUTES, OFFSET, RESERVED_NAMES
from flightlake.operators.joins import join_small

CONFIGURED_FLIGHT = "_configured_flight"


def dictionary_entries(dictionary: DataFrame, layout_columns: list[str]) -> list[tuple[str, str]]:
    """(code, name) pairs in ordinal order.

    The dictionary is checked first, and one with problems stops the job.  A
    sound one has a row per layout column at most, so it fits the driver.
    """
    problem = dictionary_problems(dictionary, layout_columns).first()
    if problem is not None:
        raise ValueError(f"channel dictionary: {problem['problem']} for {problem['code']!r} named {problem['name']!r}")
    rows = dictionary.select("code", "name", "ordinal").collect()
    rows.sort(key=lambda r: (r["ordinal"] is None, r["ordinal"]))
    return [(r["code"], r["name"]) for r in rows]


def dictionary_problems(dictionary: DataFrame, layout_columns: list[str]) -> DataFrame:
    """Problems of a channel dictionary against a recorder layout.

    ``unknown_code``: the code names no layout column (case ignored);
    ``duplicate_code``: each row whose code occurs twice or more;
    ``duplicate_name``: each row whose name occurs twice or more, case ignored;
    ``reserved_name``: a name that collides with a column the main query adds.
    """
    spark = dictionary.sparkSession
    layout = spark.createDataFrame([(c.upper(),) for c in layout_columns], "ucode string")
    d = dictionary.select("code", "name", F.upper("code").alias("ucode"), F.upper("name").alias("uname"))
    from pyspark.sql import Window as W
    code_n = F.count(F.lit(1)).over(W.partitionBy("code"))
    name_n = F.count(F.lit(1)).over(W.partitionBy("uname"))
    d = d.withColumn("code_n", code_n).withColumn("name_n", name_n)
    known = d.join(F.broadcast(layout), "ucode", "left_semi").select("code", "name").distinct()
    unknown = d.select("code", "name").distinct().join(known, ["code", "name"], "left_anti") \
        .withColumn("problem", F.lit("unknown_code"))
    dup_code = d.filter("code_n > 1").select("code", "name", F.lit("duplicate_code").alias("problem"))
    dup_name = d.filter("name_n > 1").select("code", "name", F.lit("duplicate_name").alias("problem"))
    reserved = d.filter(F.col("uname").isin([r.upper() for r in RESERVED_NAMES])) \
        .select("code", "name", F.lit("reserved_name").alias("problem"))
    return unknown.unionByName(dup_code).unionByName(dup_name).unionByName(reserved)


def _resolve(frames: DataFrame, code: str) -> str:
    by_upper = {c.upper(): c for c in frames.columns}
    return by_upper[code.upper()]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named_channels(entries: list[tuple[str, str]]) -> list[str]:
    """An SQL expression for each channel under its name: a thousand texts are planned far sooner than column objects."""
    return [f"{_quoted(code)} AS {_quoted(name)}" for code, name in entries]


def name_channels(frames: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Frames with the dictionary's channels, renamed, in dictionary order."""
    entries = dictionary_entries(dictionary, frames.columns)
    return frames.selectExpr(FLIGHT_KEY, *named_channels(entries))


def n1_expression(frames: DataFrame, pos: Column, count: Column,
                  routes: dict[tuple[int, int], str] = N1_ROUTES) -> Column:
    """The N1 value chosen by (engine position, engine count), as a double.

    One flat CASE: each routed channel is read as a number on its own
    (ints and doubles as they are, text that is a decimal number), so
    mixed channel types never meet in one expression.
    """
    types = {f.name.upper(): f.dataType for f in frames.schema.fields}
    by_channel: dict[str, list[tuple[int, int]]] = {}
    for cell, channel in routes.items():
        by_channel.setdefault(channel, []).append(cell)
    expr = None
    for channel, cells in by_channel.items():
        cond = None
        for p, c in cells:
            one = (pos == F.lit(p)) & (count == F.lit(c))
            cond = one if cond is None else (cond | one)
        value = X.numeric_value(F.col(_resolve(frames, channel)), types[channel.upper()])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("double")) if expr is not None else F.lit(None).cast("double")


def join_configurations(frames: DataFrame, configurations: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Every frame row with every configuration row of its flight, and that row's columns named in ``kept``.

    Frames without a configuration drop out; repeated frames stay repeated.
    The configuration side is broadcast when its counted size allows;
    otherwise a shuffle join on the flight key, where adaptive execution
    splits a recording that holds a large share of the frames.
    """
    # The frame key and the configuration key differ only in case, which
    # Spark treats as the same name.  The configuration side's copy is renamed:
    # renaming the frame side's would copy every wide frame once more.
    flight = "adi_flight_record_number"
    conf = configurations.select(*CONFIG_COLUMNS, *kept).withColumnRenamed(flight, CONFIGURED_FLIGHT)
    joined = join_small(frames, conf, F.col(FLIGHT_KEY) == F.col(CONFIGURED_FLIGHT))
    return joined.drop(FLIGHT_KEY).withColumnRenamed(CONFIGURED_FLIGHT, flight)


def engine_timeseries(frames: DataFrame, configurations: DataFrame, dictionary: DataFrame,
                      routes: dict[tuple[int, int], str] = N1_ROUTES, kept: tuple[str, ...] = ()) -> DataFrame:
    """The main query: configuration columns, named channels, then N1; after them further configuration columns, if named."""
    entries = dictionary_entries(dictionary, frames.columns)
    needed = {c.upper() for c in (*routes.values(), *(code for code, _ in entries), FLIGHT_KEY)}
    pruned = frames.selectExpr(*[_quoted(c) for c in frames.columns if c.upper() in needed])
    joined = join_configurations(pruned, configurations, kept)
    n1 = n1_expression(pruned, F.col("engine_pos"), F.col("engine_pos_count"), routes)
    return joined.withColumn(N1, n1).selectExpr(*CONFIG_COLUMNS, *named_channels(entries), N1, *kept)


def engine_n1_timeseries(frames: DataFrame, configurations: DataFrame,
                         routes: dict[tuple[int, int], str] = N1_ROUTES) -> DataFrame:
    """Each configured engine's N1 at each frame of its flight (narrow)."""
    routed = sorted({_resolve(frames, c) for c in routes.values()}, key=frames.columns.index)
    pruned = frames.select(FLIGHT_KEY, OFFSET, *routed)
    joined = join_configurations(pruned, configurations)
    n1 = n1_expression(pruned, F.col("engine_pos"), F.col("engine_pos_count"), routes)
    return joined.select(*[F.col(c) for c in CONFIG_COLUMNS], F.col(OFFSET), n1.alias(N1))
