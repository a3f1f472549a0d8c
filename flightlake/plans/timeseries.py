"""The main per-engine time-series query and channel naming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import CONFIG_COLUMNS, FLIGHT_KEY
from flightlake.operators import channels, fleet, upkeep
from flightlake.operators.joins import join_small
from flightlake.plans import common
from flightlake.plans.common import (
    AIRCRAFT_TYPES_CTE,
    CONFIGURATIONS_CTE,
    ENGINE_N1_CTE,
    ENGINE_RECORDS_CTE,
    with_ctes,
)
from flightlake.session import run_folder, written
from flightlake.sources import feeds


def engine_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame of every configured engine: the four configuration
    columns, the dictionary's channels under their readable names, and the
    engine's N1 chosen by position and engine count."""
    return channels.engine_timeseries(common.frames(spark, folder), common.configurations(spark, folder),
                                      common.dictionary(spark, folder))


def engine_n1_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    """The main query's rows with only the configuration, offset and N1."""
    return channels.engine_n1_timeseries(common.frames(spark, folder), common.configurations(spark, folder))


ENGINE_N1_TIMESERIES_SQL = with_ctes(
    AIRCRAFT_TYPES_CTE, ENGINE_RECORDS_CTE, CONFIGURATIONS_CTE, ENGINE_N1_CTE,
    body="SELECT ffd_id, adi_flight_record_number, engine_pos, engine_pos_count, FRAME_OFFSET, N1 FROM n1_rows")


def name_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Recorder frames with the dictionary's channels renamed, in order."""
    return channels.name_channels(common.frames(spark, folder), common.dictionary(spark, folder))


def channel_dictionary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the channel dictionary against the recorder layout."""
    frames = common.frames(spark, folder)
    return channels.dictionary_problems(common.dictionary(spark, folder), frames.columns)


def engine_timeseries_refresh(spark: SparkSession, folder: str, store: str | None = None,
                              days: list[dt.date] | None = None) -> DataFrame:
    """The main query's result, kept in ``store`` and brought up to date as its inputs arrived.

    Each of ``days`` (UTC) ends a batch of what arrived before it; by default
    each year has one.  A recording arrives with its first delivery.  What has
    no time of arrival comes last.  A call with the store of an earlier one
    goes on from there; without one, a new folder is used.  All batches that
    wait are computed from one pass over the frames and added in their order.
    """
    store = store or run_folder(spark, "stored_timeseries")
    frames, dictionary = common.frames(spark, folder), common.dictionary(spark, folder)
    known = fleet.configurations_since(feeds.engine_records(spark, folder, ("received_at",)), feeds.aircraft_types(spark, folder, ("received_at",)))
    arrived = (feeds.read_table(spark, folder, "recorder_deliveries").groupBy(F.col(FLIGHT_KEY).alias("adi_flight_record_number"))
               .agg(F.min("received_at").alias("arrived_at")))
    day = F.when(F.col("known_at").isNotNull() & F.col("arrived_at").isNotNull(), X.utc_date(F.greatest("known_at", "arrived_at")))
    due = written(join_small(known, arrived, "adi_flight_record_number", "left").select(*CONFIG_COLUMNS, day.alias("day")), "due_configurations")
    if days is None:
        first, last = due.agg(F.min(F.year("day")), F.max(F.year("day"))).first()
        days = [dt.date(year + 1, 1, 1) for year in range(first, last + 1)] if first else []
    ended = F.size(F.filter(F.array(*map(F.lit, sorted(days))), lambda end: end <= F.col("day"))) if days else F.lit(0)
    batch = F.when(F.col("day").isNull(), len(days)).otherwise(ended)
    upkeep.refresh(store, frames, due.withColumn(upkeep.BATCH, batch), dictionary)
    return upkeep.stored_timeseries(store, frames, dictionary)
