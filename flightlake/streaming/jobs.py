"""Continuous ingest and streaming aggregation jobs.

Every job reads its input with Structured Streaming, keeps progress in a
checkpoint folder, and writes per-batch output that a replayed batch
replaces.  Aggregations are stored as mergeable partials (counts and sums)
per batch; the final result adds them up, so a late frame or line simply
contributes to a later batch's partial and is still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import text as X
from flightlake.layouts import ENGINE_INFO_FIELDS, ENGINE_KEY, FLIGHT_KEY, N1, OFFSET
from flightlake.operators import channels
from flightlake.sources import feeds, legacy
from flightlake.sources.tables import register_parquet_table
from flightlake.streaming.batches import BATCH, read_batches, read_stream, run_until_caught_up, write_batch

RECORD_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in ENGINE_INFO_FIELDS),
                              T.StructField("first_received_at", T.TimestampType())])
REJECT_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
                              T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType()),
                              T.StructField(feeds.REASON, T.StringType())])


def ingest_engine_records(spark: SparkSession, source: str, records: str, quarantine: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Stream engine record lines into a record table without duplicates.

    A record is its 13 text values; a re-delivered line adds nothing, a
    re-decoded record is a new row.  Each batch is written as it comes, without
    reading earlier ones; the copies are merged when the records are read, so
    the earliest arrival counts even if it was delivered last.  Rejected lines
    go to the quarantine folder.  Returns the records.
    """
    stream = read_stream(spark, source, spark.read.parquet(source).schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_engine_info(batch)
        write_batch(feeds.rejected(parsed).select(*REJECT_SCHEMA.fieldNames()), quarantine, batch_id)
        new = (feeds.accepted(parsed, keep=("received_at",)).groupBy(*ENGINE_INFO_FIELDS)
               .agg(F.min("received_at").alias("first_received_at")))
        write_batch(new, records, batch_id)

    run_until_caught_up(stream, checkpoint, handle)
    return (read_batches(spark, records, RECORD_SCHEMA).groupBy(*ENGINE_INFO_FIELDS)
            .agg(F.min("first_received_at").alias("first_received_at")))


ARRIVAL_SCHEMA = T.StructType([T.StructField("arrival_date", T.DateType()), T.StructField("lines", T.LongType()),
                               T.StructField("accepted", T.LongType()), T.StructField("late", T.LongType())])


def arrivals_per_day(spark: SparkSession, source: str, partials: str, checkpoint: str, late_days: int = 180,
                     max_files: int | None = None) -> DataFrame:
    """Per arrival day (UTC): lines received, accepted, and accepted late.

    Each batch stores its per-day counts; the result sums all batches.
    """
    stream = read_stream(spark, source, spark.read.parquet(source).schema, max_files)
    late_us = int(late_days) * 86_400 * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parse_engine_info(batch)
        ok = F.col(feeds.REASON).isNull()
        lag = F.unix_micros(F.col("received_at")) - F.unix_micros(X.utc_time(F.col("FLIGHT_DATE_EXACT")))
        counts = parsed.groupBy(X.utc_date(F.col("received_at")).alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("lines"), F.count(F.when(ok, 1)).alias("accepted"),
            F.count(F.when(ok & (lag > F.lit(late_us)), 1)).alias("late"))
        write_batch(counts, partials, batch_id)

    run_until_caught_up(stream, checkpoint, handle)
    return (read_batches(spark, partials, ARRIVAL_SCHEMA).groupBy("arrival_date")
            .agg(*[F.sum(c).alias(c) for c in ("lines", "accepted", "late")]))


WINDOW_SCHEMA = T.StructType([T.StructField("adi_flight_record_number", T.StringType()),
                              T.StructField("ffd_id", T.StringType()),
                              T.StructField("engine_pos", T.IntegerType()),
                              T.StructField("engine_pos_count", T.IntegerType()),
                              T.StructField("window_start", T.DoubleType()), T.StructField("frames", T.LongType()),
                              T.StructField("n1_sum", T.DoubleType()), T.StructField("n1_n", T.LongType())])


def n1_minute_windows(spark: SparkSession, frames_source: str, configurations: DataFrame, partials: str,
                      checkpoint: str, window: float = 60.0, max_files: int | None = None) -> DataFrame:
    """Per engine and event-time window (offset rounded down to a multiple
    of ``window`` seconds): frames and mean non-null N1, over all frames
    whatever their arrival order."""
    schema = spark.read.parquet(frames_source).schema
    stream = read_stream(spark, frames_source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        n1 = channels.engine_n1_timeseries(batch, configurations)
        start = (F.floor(F.col(OFFSET) / F.lit(float(window))) * F.lit(float(window))).cast("double")
        part = n1.groupBy(*ENGINE_KEY, start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("frames"), F.sum(N1).alias("n1_sum"), F.count(N1).alias("n1_n"))
        write_batch(part.select(*WINDOW_SCHEMA.fieldNames()), partials, batch_id)

    run_until_caught_up(stream, checkpoint, handle)
    total = read_batches(spark, partials, WINDOW_SCHEMA).groupBy(*ENGINE_KEY, "window_start").agg(
        F.sum("frames").alias("frames"), F.sum("n1_sum").alias("s"), F.sum("n1_n").alias("n"))
    return total.select(*ENGINE_KEY, "window_start", "frames",
                        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("n1_avg"))


def append_frames(spark: SparkSession, frames_source: str, table_folder: str, checkpoint: str, table: str,
                  max_files: int | None = None) -> DataFrame:
    """Append newly delivered frames to the external frame table.

    Spark's file sink commits each batch's files in the folder's metadata
    log, so a batch interrupted and replayed after a restart is written
    once; readers of the folder see committed files only.
    """
    schema = spark.read.parquet(frames_source).schema
    stream = read_stream(spark, frames_source, schema, max_files)
    q = (stream.writeStream.format("parquet").option("path", table_folder)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return register_parquet_table(spark, table, table_folder)


LEGACY_SCHEMA = legacy.TEXT_TABLE_SCHEMA


def append_legacy_frames(spark: SparkSession, source: str, table_folder: str, checkpoint: str,
                         max_files: int | None = None) -> DataFrame:
    """Load legacy frame lines into the decimal frame table once per
    (source_file, line_no), across re-deliveries and restarts."""
    stream = read_stream(spark, source, spark.read.parquet(source).schema, max_files)
    key = ["source_file", "line_no"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(legacy.frame_rows(batch).dropDuplicates(key), table_folder, batch_id)

    run_until_caught_up(stream, checkpoint, handle)
    return read_batches(spark, table_folder, LEGACY_SCHEMA).drop(BATCH).dropDuplicates(key)


WAITING_SCHEMA = T.StructType([T.StructField("adi_flight_record_number", T.StringType()), T.StructField("announced_at", T.TimestampType()),
                               T.StructField("delivered_at", T.TimestampType())])
OVERDUE_SCHEMA = T.StructType([T.StructField("adi_flight_record_number", T.StringType()), T.StructField("announced_at", T.TimestampType()),
                               T.StructField("due_at", T.TimestampType())])
CLOCK_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("latest", T.TimestampType())])


def overdue_recordings(spark: SparkSession, records: str, deliveries: str, run: str, days: int = 30,
                       max_files: int | None = None) -> DataFrame:
    """Flights whose frames did not arrive within ``days`` of their first engine record.

    Both feeds are read as one stream, each in the order of arrival.  After each
    batch ``run`` holds the first announcement and the first delivery of every
    flight so far, and how far each feed has been read.  A flight is reported
    by the batch that shows it to be overdue: once the feed that lags behind has
    passed its due time too, so frames still to be read can't come in time.
    When both feeds are read to their end, the later one tells the time.

    A batch starts from the state that the one before it left, and replaces
    its own output if it runs again.  So neither restarts nor repeated lines
    report a flight twice or lose one.
    """
    due = F.timestamp_micros(F.unix_micros("announced_at") + F.lit(days * 86_400_000_000)).alias("due_at")
    late = (F.col("announced_at").isNotNull() & (F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("due_at"))))

    def stream(source: str, feed: str) -> DataFrame:
        rows = read_stream(spark, source, spark.read.parquet(source).schema, max_files)
        if feed == "records":
            parsed = feeds.parse_engine_info(rows)
            number = F.when(F.col(feeds.REASON).isNull(), F.col(FLIGHT_KEY))
        else:
            parsed, number = rows, F.col(FLIGHT_KEY)
        return parsed.select(F.lit(feed).alias("feed"), number.alias("adi_flight_record_number"), "received_at")

    def state(name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return read_batches(spark, f"{run}/{name}", schema).where(F.col(BATCH) == batch_id).drop(BATCH)

    def overdue(flights: DataFrame, now: DataFrame) -> DataFrame:
        return flights.withColumn("due_at", due).where(late).join(F.broadcast(now), F.col("due_at") < F.col("now")).select(*OVERDUE_SCHEMA.names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = lambda feed: F.min(F.when(F.col("feed") == feed, F.col("received_at")))
        new = batch.where("adi_flight_record_number IS NOT NULL").groupBy("adi_flight_record_number").agg(
            at("records").alias("announced_at"), at("deliveries").alias("delivered_at"))
        before, clock_before = state("flights", WAITING_SCHEMA, batch_id - 1), state("clock", CLOCK_SCHEMA, batch_id - 1)
        flights = before.unionByName(new).groupBy("adi_flight_record_number").agg(
            *[F.min(c).alias(c) for c in ("announced_at", "delivered_at")])
        clock = clock_before.unionByName(batch.select("feed", F.col("received_at").alias("latest"))).groupBy("feed").agg(F.max("latest").alias("latest"))
        write_batch(flights, f"{run}/flights", batch_id)
        write_batch(clock, f"{run}/clock", batch_id)
        both_read = state("clock", CLOCK_SCHEMA, batch_id).agg(F.when(F.count("latest") == 2, F.min("latest")).alias("now"))
        now = overdue(state("flights", WAITING_SCHEMA, batch_id), both_read)
        reported = read_batches(spark, f"{run}/overdue", OVERDUE_SCHEMA).where(F.col(BATCH) < batch_id)
        write_batch(now.join(reported, "adi_flight_record_number", "left_anti"), f"{run}/overdue", batch_id)

    run_until_caught_up(stream(records, "records").unionByName(stream(deliveries, "deliveries")), f"{run}/checkpoint", handle)
    clock = read_batches(spark, f"{run}/clock", CLOCK_SCHEMA).agg(F.max("latest").alias("now"), F.max(BATCH).alias(BATCH))
    last = clock.first()[BATCH]
    reported = read_batches(spark, f"{run}/overdue", OVERDUE_SCHEMA).drop(BATCH)
    rest = overdue(state("flights", WAITING_SCHEMA, -1 if last is None else last), clock.select("now"))
    return reported.unionByName(rest.join(reported, "adi_flight_record_number", "left_anti"))
