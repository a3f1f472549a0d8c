"""Delivered text files as rows of lines, the form every record loader starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlake.session import few_listing_tasks, written


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, line) for every line of every file in a folder
    and below it; source_file is the file's path as a URI.

    A line ends at a line feed, a carriage return or both.  Large files are
    read in blocks by many tasks: a line's number is its place in its block
    plus the lines of the blocks before, of which only the counts move.
    """
    with few_listing_tasks(spark):
        files = spark.read.option("recursiveFileLookup", "true").text(folder)
    rows = written(
        files.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), "text_lines")
    counts = rows.groupBy("source_file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    upto = Window.partitionBy("source_file").orderBy("block")
    blocks = counts.select("source_file", "block", (F.sum("n").over(upto) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(blocks, ["source_file", "block"]).select(
        "source_file", (F.col("place") + F.col("shift") + 1).cast("int").alias("line_no"), "line")
