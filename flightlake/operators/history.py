"""What was known when: changes between versions of a record, and the catalogue row in force at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions import text as X
from flightlake.layouts import ENGINE_INFO_FIELDS
from flightlake.operators import ordered
from flightlake.operators.joins import join_small

LINE = ("received_at", "source_file", "line_no")


def record_changes(records: DataFrame) -> DataFrame:
    """Each field of an engine record that differs from the record's version before.

    Versions of an FFD_ID are ordered by decode time (null first), arrival, file
    and line.  Case and spaces matter, '' is a value, and a null differs from
    any text.  A repeated version changes nothing.  Applied in order to the first
    version, the changes give the current one.
    """
    key, fields = ENGINE_INFO_FIELDS[0], ENGINE_INFO_FIELDS[1:]
    decoded = records.withColumn("_decoded", X.utc_time(F.col("DECODE_GENERATION_DATE")))
    compared = ordered.with_previous(decoded, [key], ["_decoded", *LINE], list(fields)).where("previous IS NOT NULL")
    changes = F.array(*[F.struct(F.lit(f).alias("field"), F.col("previous")[f].alias("old_value"), F.col(f).alias("new_value")) for f in fields])
    differs = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return (compared.select("source_file", "line_no", key, "received_at", F.inline(differs))
            .select("source_file", "line_no", "field", key, "old_value", "new_value", "received_at"))


def types_in_force(records: DataFrame, types: DataFrame) -> DataFrame:
    """Every engine record with the aircraft-type row that was in force when it arrived.

    That is the row of its type that had arrived last by then; of rows that
    arrived together, the one of the highest job, then of the last file and
    line.  Records of types unknown at that time keep nulls.  Each type row
    gets the time at which another replaced it, so that one row matches at
    most, and rows that arrive later never change earlier answers.
    """
    ranking = F.struct("JOB_CONTROL_ID", "source_file", "line_no")
    row = F.struct("NO_OF_ENGS", "LGCL_DEL_IND", "JOB_CONTROL_ID")
    at = types.where("AIRCRFT_TYP_CD IS NOT NULL").groupBy("AIRCRFT_TYP_CD", F.col("received_at").alias("type_received_at")).agg(
        F.max_by(row, ranking).alias("type"))
    replaced = F.lead("type_received_at").over(Window.partitionBy("AIRCRFT_TYP_CD").orderBy("type_received_at"))
    in_force = at.withColumn("_until", replaced)
    on = ((F.col("AIRCRAFT_TYPE") == F.col("AIRCRFT_TYP_CD")) & (F.col("received_at") >= F.col("type_received_at"))
          & (F.col("_until").isNull() | (F.col("received_at") < F.col("_until"))))
    return join_small(records, in_force, on, "left").select(
        "source_file", "line_no", "FFD_ID", "AIRCRAFT_TYPE", "received_at", "type.NO_OF_ENGS", "type.LGCL_DEL_IND", "type.JOB_CONTROL_ID",
        "type_received_at")
