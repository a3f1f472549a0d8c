"""Streaming plumbing: file-stream sources and idempotent batch sinks.

Progress lives in each query's checkpoint folder.  Batch sinks write one
folder per batch id, replacing it if the batch runs again after a restart,
so a batch's output is never written twice.  State that must survive
restarts (which records exist, partial aggregates) lives in those folders,
not in executor memory, so it is not bounded by it either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Stream a folder of Parquet files, with or without partition folders, or a single file.

    File streams list folders or patterns, so a single file is turned into a
    pattern that matches its name only.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.format("binaryFile").load(path).select("path").inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}")
    return reader.parquet(f"{folder}/[{name[0]}]{name[1:]}" if single else path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows, replacing any earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All batches written so far (with their batch id), or no rows."""
    whole = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(whole).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], whole)


def register_batches(spark: SparkSession, name: str, folder: str, schema: T.StructType) -> DataFrame:
    """Register the batches written so far as the table ``name``, with their batch id."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}, {BATCH} bigint) USING parquet PARTITIONED BY ({BATCH}) LOCATION '{folder}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_merged(spark: SparkSession, name: str, merged: DataFrame) -> DataFrame:
    """Store the merged batches as the table ``name``, in which each record is one row.

    The batches themselves stay as they are; the table is replaced with each call.
    """
    merged.write.saveAsTable(name, format="parquet", mode="overwrite")
    return spark.table(name)


def run_until_caught_up(stream: DataFrame, checkpoint: str, handle, name: str | None = None) -> None:
    """Process everything available now, in batches, then stop.

    A later call with the same checkpoint resumes after the last committed
    batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
