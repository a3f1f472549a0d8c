"""The corpus operators applied to the tables of a folder: documents, pages and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from flightlake.llm import archives, exact, mixing, near, pages, pieces, quality, repeats, runs, sharding, tokenfiles
from flightlake.sources.feeds import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model() -> str:
    """The tokenizer model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_table(spark, folder, "documents")
    return mixing.with_repetitions(docs).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"), "repetitions")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learnt quality score for every document."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of the text decoded from them."""
    encoded = pieces.encode(read_table(spark, folder, "documents"), piece_model())
    return pieces.decode(encoded, piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one at most."""
    rows = sharding.shard_rows(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each text, and how many copies it has."""
    found = exact.mark_copies(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through WARC archives, in index order."""
    found = archives.archived(read_table(spark, folder, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and how many documents it is linked to."""
    return near.near_copies(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files, with a checksum of the ids read back from them."""
    found = tokenfiles.round_trip(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The most repetitive run of words of every document, with digests of all its runs and of the text without them."""
    found = runs.periodic_runs(docs)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    more = lambda r, best: best["length"].isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda b, r: F.when(more(r, b), r).otherwise(b))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
