"""Session settings and the shared work folder.

Jobs that write intermediate folders, stream checkpoints or lineage
checkpoints put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a session on one machine (a laptop, a test)
may have none; a private folder is then created and set.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings these jobs are planned for: adaptive execution re-plans joins and
# splits skewed partitions at run time; timestamps are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate output."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="flightlake-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: it needs a checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder path, unique to one run of ``job``, under the work root."""
    return f"{work_root(spark)}/flightlake/{job}/{uuid.uuid4().hex}"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While readers of many folders are made, a task lists many of them.

    Left to itself Spark starts a task for each folder, which takes far longer
    than to list it.  A smaller number that the session sets stays.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


DATABASE = "flightlake"


def ensure_database(spark: SparkSession, name: str = DATABASE) -> str:
    """The database the loaders write to, created if absent.

    A new database gets its own folder under the work root, so managed
    tables never collide with folders left by other sessions' catalogs.
    """
    if not spark.catalog.databaseExists(name):
        location = f"{work_root(spark)}/warehouse/{name}-{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def qualified(spark: SparkSession, table: str) -> str:
    """``table`` inside the loaders' database."""
    return table if "." in table else f"{ensure_database(spark)}.{table}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once as compressed Parquet in the shared folder and
    read it back: later uses neither repeat the work nor depend on the
    executors that did it."""
    folder = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialise(df):
    """Compute an intermediate once and cut its lineage: a reliable
    checkpoint in the session's checkpoint folder, which survives the loss
    of executors and is read back by every later use."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
