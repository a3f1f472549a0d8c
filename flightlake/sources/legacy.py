"""Legacy inputs: frame CSV files delivered as lines, and flight files.

Legacy frame files are one recording each: a header ``Offset,LP0,...,LP10``
then one row per frame.  The legacy text table declares the offset and
LP0..LP4 as bare DECIMAL, which is DECIMAL(10,0): a numeric cell rounds
half away from zero to a whole number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlake.functions import text as X
from flightlake.layouts import LEGACY_FRAME_COLUMNS
from flightlake.session import few_listing_tasks

TEXT_TABLE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, dtype) for name, dtype in LEGACY_FRAME_COLUMNS])


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return; keep file, line number and text."""
    return lines.select("source_file", "line_no", F.regexp_replace("line", "\r$", "").alias("line"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor a header (first cell ``Offset``)."""
    cleaned = clean_lines(lines)
    first = F.lower(F.substring_index(F.col("line"), ",", 1))
    return cleaned.filter((F.col("line") != F.lit("")) & (first != F.lit("offset")))


def _cell(cells, i: int, dtype: T.DataType):
    c = F.get(cells, i)
    if isinstance(dtype, T.DecimalType):
        t = F.trim(c)
        return F.when(t.rlike(X.DECIMAL_PATTERN), t.try_cast(dtype.simpleString()))
    return X.integer_text(F.trim(c), "int")


def frame_rows(lines: DataFrame) -> DataFrame:
    """Data lines bound by position to the declared decimal and int columns;
    missing trailing cells, empty cells and non-numbers are null."""
    rows = data_lines(lines)
    cells = F.split(F.col("line"), ",", -1)
    cols = [_cell(cells, i, dtype).cast(dtype).alias(name) for i, (name, dtype) in enumerate(LEGACY_FRAME_COLUMNS)]
    return rows.select("source_file", "line_no", *cols)


def offset_values(lines: DataFrame) -> DataFrame:
    """The first cell of every data line as a double (null if not a number)."""
    return data_lines(lines).select(X.decimal_text(F.substring_index(F.col("line"), ",", 1)).alias("offset"))


def offset_summary(lines: DataFrame) -> DataFrame:
    """Max, min, mean, sample deviation and count of legacy frame offsets."""
    o = offset_values(lines)
    return o.agg(F.max("offset").alias("MAX_OFFSET"), F.min("offset").alias("MIN_OFFSET"),
                 F.avg("offset").alias("AVG_OFFSET"), F.stddev_samp("offset").alias("STD_OFFSET"),
                 F.count("offset").alias("CNT_OFFSET"))


def write_files(lines: DataFrame, folder: str) -> None:
    """Write the delivered lines back as text files, one folder per source
    file, lines in order, so file readers see the files as delivered."""
    (clean_lines(lines).repartition("source_file").sortWithinPartitions("source_file", "line_no")
     .select("source_file", "line").write.partitionBy("source_file").mode("errorifexists").text(folder))


def read_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The text files below ``folder`` with header names and inferred types.
    A cell ``N/A`` is a missing value, so it does not turn its column into text."""
    with few_listing_tasks(spark):
        return (spark.read.option("header", "true").option("inferSchema", "true").option("nullValue", "N/A")
                .option("recursiveFileLookup", "true").csv(folder))
