"""Flight-level analytics over accepted engine records.

A flight is an ``ADI_FLIGHT_RECORD_NUMBER``; its engine records repeat the
flight's attributes once per engine (and again when re-delivered or
re-decoded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import FLIGHT_KEY, OFFSET
from flightlake.operators.graph import connected_components
from flightlake.session import written

NO_AIRPORT = ("", "UNKN")


def _airport_known(c) -> F.Column:
    return c.isNotNull() & ~c.isin(*NO_AIRPORT)


def flight_attributes(records: DataFrame) -> DataFrame:
    """One row per flight from its record with the latest decode date, ties
    to the latest arrival, then the smallest FFD_ID text.

    A flight has a handful of records (engines times re-deliveries), so the
    window per flight is small.
    """
    w = Window.partitionBy(FLIGHT_KEY).orderBy(
        X.utc_time(F.col("DECODE_GENERATION_DATE")).desc_nulls_last(),
        F.col("received_at").desc_nulls_last(), F.col("FFD_ID").asc_nulls_last())
    best = records.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return best.select(
        FLIGHT_KEY, F.col("CUSTOMER_ICAO_CODE").alias("airline"), F.col("TAIL_NUMBER").alias("tail"),
        F.col("AIRCRAFT_TYPE").alias("aircraft_type"), F.col("FLIGHT_NUMBER").alias("flight_number"),
        F.col("AIRPORT_DEPART").alias("depart"), F.col("AIRPORT_DESTINATION").alias("destination"),
        X.utc_time(F.col("FLIGHT_DATE_EXACT")).alias("flight_date"))


def leg_summary(records: DataFrame, extent: DataFrame) -> DataFrame:
    """Flight attributes with engine-record and frame counts and duration.

    ``extent`` is the per-recording (frames, min_offset, max_offset).
    """
    attrs = flight_attributes(records)
    engines = records.groupBy(FLIGHT_KEY).agg(F.countDistinct("FFD_ID").alias("engine_records"))
    return (attrs.join(engines, FLIGHT_KEY).join(extent, FLIGHT_KEY, "left")
            .select(FLIGHT_KEY, "airline", "tail", "aircraft_type", "flight_number", "depart", "destination",
                    "flight_date", "engine_records", F.coalesce("frames", F.lit(0)).alias("frames"),
                    (F.col("max_offset") - F.col("min_offset")).alias("duration_s")))


def tail_utilisation(records: DataFrame) -> DataFrame:
    """Per tail: flights, first and last flight date, airports visited."""
    ap = F.explode(F.array("AIRPORT_DEPART", "AIRPORT_DESTINATION"))
    rows = records.select("TAIL_NUMBER", FLIGHT_KEY, X.utc_time(F.col("FLIGHT_DATE_EXACT")).alias("d"),
                          ap.alias("ap"))
    return rows.groupBy(F.col("TAIL_NUMBER").alias("tail")).agg(
        F.countDistinct(FLIGHT_KEY).alias("flights"), F.min("d").alias("first_flight"),
        F.max("d").alias("last_flight"),
        F.countDistinct(F.when(_airport_known(F.col("ap")), F.col("ap"))).alias("airports"))


def route_counts(records: DataFrame) -> DataFrame:
    """Distinct flights per airline and departure-destination pair."""
    return records.groupBy(F.col("CUSTOMER_ICAO_CODE").alias("airline"), F.col("AIRPORT_DEPART").alias("depart"),
                           F.col("AIRPORT_DESTINATION").alias("destination")).agg(
        F.countDistinct(FLIGHT_KEY).alias("flights"))


def approx_tails_per_airline(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tails per airline (HyperLogLog++) and exact record count."""
    return records.groupBy(F.col("CUSTOMER_ICAO_CODE").alias("airline")).agg(
        F.approx_count_distinct("TAIL_NUMBER", rsd).cast("double").alias("tails_estimate"),
        F.count(F.lit(1)).alias("records"))


def late_records(records: DataFrame, late_days: int = 180) -> DataFrame:
    """Accepted lines that arrived more than ``late_days`` after their flight."""
    flight = X.utc_time(F.col("FLIGHT_DATE_EXACT"))
    lag_s = F.unix_micros(F.col("received_at")) - F.unix_micros(flight)
    return (records.withColumn("flight_date", flight).withColumn("_lag", lag_s)
            .filter(F.col("_lag") > F.lit(int(late_days) * 86_400 * 1_000_000))
            .select("source_file", "line_no", "FFD_ID", FLIGHT_KEY, "flight_date", "received_at",
                    F.floor(F.col("_lag") / F.lit(86_400 * 1_000_000)).cast("int").alias("lag_days")))


def monthly_rollup(typed: DataFrame) -> DataFrame:
    """Distinct flights per month by manufacturer and type, with
    subtotals per manufacturer and month, per month, and overall.

    ``typed`` carries the record columns plus the type row's manufacturer
    ``VLD_ARFRMR_NM``.
    """
    rows = typed.select(F.col("VLD_ARFRMR_NM").alias("manufacturer"), F.col("AIRCRAFT_TYPE").alias("aircraft_type"),
                        X.month_start(X.utc_time(F.col("FLIGHT_DATE_EXACT"))).alias("month"), FLIGHT_KEY)
    g = rows.groupingSets(
        [["manufacturer", "aircraft_type", "month"], ["manufacturer", "month"], ["month"], []],
        "manufacturer", "aircraft_type", "month",
    ).agg(F.countDistinct(FLIGHT_KEY).alias("flights"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "type").when(F.col("_gid") == 2, "manufacturer")
             .when(F.col("_gid") == 6, "month").otherwise("all"))
    return g.select(level.alias("level"), "manufacturer", "aircraft_type", "month", "flights")


def rotation_chains(records: DataFrame) -> DataFrame:
    """Link each tail's flights into chains where each flight departs from
    the airport the previous one arrived at.

    Flights of one tail are ordered by flight date (nulls last), then
    record number.  A tail's flights are bounded by how often an aircraft
    can fly, so the window per tail stays small.
    """
    attrs = flight_attributes(records)
    w = Window.partitionBy("tail").orderBy(F.col("flight_date").asc_nulls_last(), F.col(FLIGHT_KEY))
    prev_dest = F.lag("destination").over(w)
    cont = (F.col("depart") == prev_dest) & _airport_known(F.col("depart")) & _airport_known(prev_dest)
    steps = attrs.withColumn("_n", F.row_number().over(w)).withColumn("_cont", F.coalesce(cont, F.lit(False)))
    steps = steps.withColumn("_start", F.when(~F.col("_cont"), F.struct(F.col("_n"), F.col(FLIGHT_KEY))))
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    chained = steps.withColumn("_s", F.last("_start", ignorenulls=True).over(wr))
    return chained.select("tail", FLIGHT_KEY, F.col("_s")[FLIGHT_KEY].alias("chain_start"),
                          (F.col("_n") - F.col("_s._n") + 1).cast("int").alias("chain_position"))


def airport_components(records: DataFrame) -> DataFrame:
    """Connected components of the airport graph (flights link airports),
    named by their smallest airport."""
    dep, dst = F.col("AIRPORT_DEPART"), F.col("AIRPORT_DESTINATION")
    links = records.filter(_airport_known(dep) & _airport_known(dst)).select(dep.alias("a"), dst.alias("b"))
    seen = records.select(F.explode(F.array(dep, dst)).alias("a")).filter(_airport_known(F.col("a")))
    found = written(connected_components(links.union(seen.select("a", F.col("a").alias("b"))).distinct()), "airport_networks")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("airport"), "component", "size")


def frames_extent(frames: DataFrame) -> DataFrame:
    return frames.groupBy(FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("frames"), F.min(OFFSET).alias("min_offset"), F.max(OFFSET).alias("max_offset"))
