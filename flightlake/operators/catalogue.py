"""One catalogue of the flights of both record layouts, and checks across flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import FLIGHT_KEY, OFFSET

CURRENT, LEGACY = "current", "legacy"
# Catalogue column: its name in the current and in the legacy layout.
TEXTS = {"airline": ("CUSTOMER_ICAO_CODE", "CUSTOMER_CODE"), "tail": ("TAIL_NUMBER", "TAIL_NUMBER"), "flight_number": ("FLIGHT_NUMBER", "FLIGHT_NUMBER"),
         "depart": ("AIRPORT_DEPART", "AIRPORT_DEPART"), "destination": ("AIRPORT_DESTINATION", "AIRPORT_ARRIVAL")}
TIMES = {"flight_date": ("FLIGHT_DATE_EXACT", "FLIGHT_DATE_EXACT"), "decoded_at": ("DECODE_GENERATION_DATE", "DECODE_GENERATION_TIME")}
NUMBER = (FLIGHT_KEY, "FLIGHT_RECORD_NUMBER")


def flight_catalogue(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """One row per flight record number of either layout.

    A number in both layouts is taken from the current one.  Within a layout,
    the record decoded last counts (one without a decode time least), then the
    one that arrived last, of the last file and line.  Empty texts are null,
    and records without a number are left out.
    """
    rows = []
    for k, (layout, records) in enumerate(((CURRENT, current), (LEGACY, legacy))):
        texts = [X.empty_to_null(F.col(names[k])).alias(c) for c, names in TEXTS.items()]
        times = [X.utc_time(F.col(names[k])).alias(c) for c, names in TIMES.items()]
        rows.append(records.select(F.col(NUMBER[k]).alias("flight_record_number"), F.lit(layout).alias("layout"), *texts, *times,
                                   "received_at", "source_file", "line_no"))
    every = reduce(DataFrame.unionByName, rows).where("flight_record_number <> ''")
    columns = ["layout", *TEXTS, *TIMES]
    ranking = F.struct((F.col("layout") == CURRENT).alias("current"), "decoded_at", "received_at", "source_file", "line_no")
    best = every.groupBy("flight_record_number").agg(F.max_by(F.struct(*columns), ranking).alias("best"))
    return best.select("flight_record_number", *[F.col("best")[c].alias(c) for c in columns])


def recorded_seconds(frames: DataFrame) -> DataFrame:
    """(flight_record_number, recorded): from the first to the last finite offset of each recording, in seconds."""
    finite = frames.where(F.abs(OFFSET) < float("inf"))
    return finite.groupBy(F.col(FLIGHT_KEY).alias("flight_record_number")).agg((F.max(OFFSET) - F.min(OFFSET)).alias("recorded"))


def overlapping_flights(flights: DataFrame, recorded: DataFrame, margin_hours: float = 12.0, bucket_hours: float = 24.0) -> DataFrame:
    """Pairs of flights of one tail whose times overlap, each pair once.

    A flight takes its recorded time and a margin from its flight date on.  It
    is entered in every time bucket that it touches, and meets the flights that
    start in those, so a tail with very many flights is spread over its buckets.
    """
    micros = 1_000_000
    span = F.round((F.coalesce("recorded", F.lit(0.0)) + margin_hours * 3600) * micros).cast("long")
    known = (flights.where("tail IS NOT NULL AND flight_date IS NOT NULL").join(recorded, "flight_record_number", "left")
             .select("tail", F.col("flight_record_number").alias("flight"), F.unix_micros("flight_date").alias("start"), span.alias("span")))
    bucket = lambda at: F.floor(at / F.lit(bucket_hours * 3600 * micros)).cast("long")
    one = known.select("*", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("start") + F.col("span")))).alias("bucket")).alias("a")
    two = known.withColumn("bucket", bucket(F.col("start"))).alias("b")
    a, b = (lambda side: lambda c: F.col(f"{side}.{c}"))("a"), (lambda side: lambda c: F.col(f"{side}.{c}"))("b")
    earlier = (a("start") < b("start")) | ((a("start") == b("start")) & (a("flight") < b("flight")))
    apart = b("start") - a("start")
    pairs = one.join(two, (a("tail") == b("tail")) & (a("bucket") == b("bucket")) & earlier & (apart < a("span")))
    overlap = F.least(a("span") - apart, b("span")) / F.lit(float(micros))
    return pairs.select(a("tail"), a("flight").alias("first_flight"), b("flight").alias("second_flight"), overlap.alias("overlap_s"))


def readiness(flights: DataFrame, problems: dict[str, DataFrame]) -> DataFrame:
    """For every flight whether it is free of problems, and the names of those it has.

    Each problem comes with the flights that have it, in its first column.
    """
    named = [rows.select(F.col(rows.columns[0]).alias("flight"), F.lit(name).alias("problem")) for name, rows in problems.items()]
    found = reduce(DataFrame.unionByName, named).distinct().groupBy("flight").agg(F.sort_array(F.collect_list("problem")).alias("problems"))
    every = flights.select(F.col(flights.columns[0]).alias("flight")).distinct()
    known = F.coalesce("problems", F.array().cast("array<string>"))
    return every.join(found, "flight", "left").select(F.col("flight").alias("adi_flight_record_number"), (F.size(known) == 0).alias("ready"), known.alias("problems"))
