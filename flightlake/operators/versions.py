"""Current versions of keyed records and merges into keyed tables.

A record table keeps one current row per key.  Merging incoming rows is a
single aggregation over the current table and the new rows: the greatest
row by a total ordering wins, so the result does not depend on arrival
order or batching, and merging the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import AIRCRAFT_TYPE_FIELDS, ENGINE_INFO_FIELDS


def latest(rows: DataFrame, key: str, ranking: list[Column], cols: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``ranking`` struct is greatest.

    Struct comparison puts nulls lowest, so a null ranks below any value.
    ``max_by`` aggregates map-side first, so a frequent key is no hot spot.
    """
    row = F.struct(*[F.col(c) for c in cols])
    best = rows.groupBy(key).agg(F.max_by(row, F.struct(*ranking)).alias("_best"))
    return best.select(*[F.col("_best")[c].alias(c) for c in cols])


def engine_record_ranking() -> list[Column]:
    """Latest decode first, then latest arrival, greatest file, greatest line."""
    return [X.utc_time(F.col("DECODE_GENERATION_DATE")), F.col("received_at"), F.col("source_file"),
            F.col("line_no")]


def aircraft_type_ranking() -> list[Column]:
    """Highest validation job first, then latest arrival, greatest file, greatest line."""
    return [F.col("JOB_CONTROL_ID"), F.col("received_at"), F.col("source_file"), F.col("line_no")]


def current_engine_records(records: DataFrame) -> DataFrame:
    """Current version per FFD_ID of records carrying their line columns."""
    cols = [*ENGINE_INFO_FIELDS, "received_at", "source_file", "line_no"]
    return latest(records, "FFD_ID", engine_record_ranking(), cols)


def current_aircraft_types(types: DataFrame) -> DataFrame:
    cols = [*AIRCRAFT_TYPE_FIELDS, "received_at", "source_file", "line_no"]
    return latest(types, "AIRCRFT_TYP_CD", aircraft_type_ranking(), cols)


def merge_into_table(spark: SparkSession, table: str, root: str, incoming: DataFrame, merge) -> DataFrame:
    """Merge ``incoming`` into the external Parquet table ``table``.

    ``merge(current_or_none, incoming)`` returns the new content.  The new
    content is written to a fresh version folder under ``root`` and the
    table is then pointed at it.  So readers always find a whole table, and a
    failed run leaves the previous version in place.
    """
    import uuid

    current = spark.table(table) if spark.catalog.tableExists(table) else None
    merged = merge(current, incoming)
    folder = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(folder)
    if current is None:
        spark.catalog.createTable(table, path=folder, source="parquet")
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    return spark.table(table)


def merge_engine_records(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    rows = incoming if current is None else current.unionByName(incoming)
    return current_engine_records(rows)


def merge_aircraft_types(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    rows = incoming if current is None else current.unionByName(incoming)
    return current_aircraft_types(rows)
