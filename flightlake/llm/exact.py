"""Exact duplicates: documents whose texts are equal apart from white space.

Hashes of the texts are counted first.  A text whose hash occurs once has no
copy, so only the others move to be compared.  They are combined three times,
always by the whole text: within each task, then among the tasks of one salt,
then among the salts.  So a text that a third of all documents repeat never
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from flightlake.operators.joins import join_small
from flightlake.session import written

WHITE_SPACE = " \t\n\x0b\f\r"


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Rows of (row, keep_id, group_size, kept, text_sha256), where ``row``
    holds the document's own columns.

    Of equal texts, the row with the most characters in its original text
    stays, then the one with the smallest id.  A null text counts as empty;
    all empty texts are equal.  Rows repeated with the same id are marked
    alike.

    ``digest`` names a text in joins.  Texts with one digest are still told
    apart by their content.
    """
    text = without_space(F.col(text_column))
    rows = docs.select(F.col(id_column).alias("id"), F.char_length(F.coalesce(text_column, F.lit(""))).alias("chars"),
                       text.alias("content"), (F.spark_partition_id() % salts).alias("salt"))
    rows = rows.withColumn("digest", digest(F.col("content")))
    repeated = rows.groupBy("digest").count().where("count > 1").select("digest")
    best, size = F.min(F.struct((-F.col("chars")).alias("less"), "id")).alias("best"), F.count("*").alias("n")
    salted = join_small(rows, repeated, "digest", "left_semi").groupBy("digest", "salt", "content").agg(best, size)
    texts = (salted.repartition("digest").groupBy("digest", "content")
             .agg(F.min("best").alias("best"), F.sum("n").alias("n")))
    per_digest = texts.groupBy("digest").agg(
        F.count("*").alias("texts"), F.min("best").alias("best"), F.sum("n").alias("n"))
    shared = written(per_digest.select("digest", "texts", F.col("best.id").alias("first_id"), "n"), "shared_texts")

    marked = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), text.alias("content"))
    marked = marked.withColumns({"digest": digest(F.col("content")), "text_sha256": F.sha2("content", 256)})
    alike = shared.where("texts = 1").select("digest", "first_id", "n")
    clashing = shared.where("texts > 1").select("digest")
    if clashing.isEmpty():
        found = join_small(marked.drop("content"), alike, "digest", "left")
    else:  # different texts with one digest: tell them apart by content
        exact = texts.join(clashing, "digest", "left_semi").select("digest", "content", F.col("best.id").alias("first_id"), "n")
        found = (marked.join(clashing, "digest", "left_anti").join(alike, "digest", "left").select(*marked.columns, "first_id", "n")
                 .unionByName(marked.join(exact, ["digest", "content"]).select(*marked.columns, "first_id", "n")))
    keep_id = F.coalesce("first_id", "id")
    return found.select("row", keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
                        keep_id.eqNullSafe(F.col("id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents that stay, with their own columns."""
    return mark_copies(docs, **options).where("kept").select("row.*")
