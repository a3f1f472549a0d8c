"""Aircraft-type catalogue and engine configurations of flights.

The catalogue is a handful of rows per aircraft type; engine records grow
with flights.  Joins use exact text equality: case and spaces in a type code
matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import AIRCRAFT_TYPE_FIELDS, CONFIG_COLUMNS, ENGINE_INFO_FIELDS
from flightlake.operators.joins import join_small

ACTIVE_FLAG = "N"


def active_types(types: DataFrame) -> DataFrame:
    """Aircraft-type rows whose soft-delete flag is exactly ``N``."""
    return types.filter(F.col("LGCL_DEL_IND") == F.lit(ACTIVE_FLAG))


def flight_engine_types(records: DataFrame, types: DataFrame) -> DataFrame:
    """Engine records joined to their active aircraft type, adding the
    type's engine count.  A type active with two rows gives two rows."""
    t = active_types(types).select(
        F.col("AIRCRFT_TYP_CD").alias("AIRCRAFT_TYPE"), "NO_OF_ENGS")
    return join_small(records, t, "AIRCRAFT_TYPE").select(*ENGINE_INFO_FIELDS, "NO_OF_ENGS")


def _configuration() -> list[Column]:
    """Configuration columns of an engine record joined to its type; a non-integer position becomes null."""
    return [
        F.col("FFD_ID").alias("ffd_id"),
        F.col("ADI_FLIGHT_RECORD_NUMBER").alias("adi_flight_record_number"),
        X.integer_text(F.col("ENGINE_POSITION"), "int").alias("engine_pos"),
        F.col("NO_OF_ENGS").alias("engine_pos_count"),
    ]


def engine_configurations(records: DataFrame, types: DataFrame) -> DataFrame:
    """Distinct (ffd_id, flight, engine position, engine count) of records
    of active types; a non-integer position becomes null."""
    return flight_engine_types(records, types).select(*_configuration()).distinct()


def configurations_since(records: DataFrame, types: DataFrame) -> DataFrame:
    """The engine configurations with ``known_at``: when the first record and
    type that give one had both arrived.  It is null if an arrival has no time."""
    t = active_types(types).select(F.col("AIRCRFT_TYP_CD").alias("AIRCRAFT_TYPE"), "NO_OF_ENGS", F.col("received_at").alias("_type_at"))
    at = F.when(F.col("received_at").isNotNull() & F.col("_type_at").isNotNull(), F.greatest("received_at", "_type_at"))
    return (join_small(records, t, "AIRCRAFT_TYPE").select(*_configuration(), at.alias("_at"))
            .groupBy(*CONFIG_COLUMNS).agg(F.min("_at").alias("known_at")))


def type_conflicts(types: DataFrame) -> DataFrame:
    """Active types carrying two or more distinct engine counts."""
    return (
        active_types(types)
        .groupBy(F.col("AIRCRFT_TYP_CD").alias("aircraft_type"))
        .agg(F.array_sort(F.collect_set("NO_OF_ENGS")).alias("engine_counts"),
             F.count(F.lit(1)).alias("rows"))
        .filter(F.size("engine_counts") >= 2)
    )


def unknown_types(records: DataFrame, types: DataFrame) -> DataFrame:
    """Type codes on records that match no active catalogue type."""
    codes = active_types(types).select(F.col("AIRCRFT_TYP_CD").alias("AIRCRAFT_TYPE")).distinct()
    return (
        join_small(records.filter(F.col("AIRCRAFT_TYPE").isNotNull()), codes, "AIRCRAFT_TYPE", "left_anti")
        .groupBy(F.col("AIRCRAFT_TYPE").alias("aircraft_type"))
        .agg(F.count(F.lit(1)).alias("records"),
             F.countDistinct("ADI_FLIGHT_RECORD_NUMBER").alias("flights"))
    )


def position_coverage(configurations: DataFrame) -> DataFrame:
    """Per flight and engine count: positions present and missing in 1..count."""
    pos = F.col("engine_pos")
    in_range = F.when(pos.between(F.lit(1), F.col("engine_pos_count")), pos)
    # At most engine_pos_count distinct values per group, so the set is small.
    present = (
        configurations.filter(F.col("engine_pos_count").isNotNull())
        .groupBy("adi_flight_record_number", "engine_pos_count")
        .agg(F.array_sort(F.collect_set(in_range)).alias("present"))
    )
    full = F.sequence(F.lit(1), F.greatest(F.col("engine_pos_count"), F.lit(1)))
    missing = F.filter(full, lambda p: (p <= F.col("engine_pos_count")) & ~F.array_contains(F.col("present"), p))
    return present.select("adi_flight_record_number", "engine_pos_count", "present",
                          missing.alias("missing"))


def select_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.filter(F.col(column) == F.lit(value))


def types_by_manufacturer(types: DataFrame, manufacturer: str) -> DataFrame:
    return select_equals(types, "VLD_ARFRMR_NM", manufacturer).select(*AIRCRAFT_TYPE_FIELDS)


def flights_by_airline(records: DataFrame, airline: str) -> DataFrame:
    return select_equals(records, "CUSTOMER_ICAO_CODE", airline).select(*ENGINE_INFO_FIELDS)
