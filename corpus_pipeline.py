"""From raw documents to token ids: quality rules, exact copies, near copies, source mix, pieces.

Each stage works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm import exact, mixing, near, pieces, quality
from flightlake.llm.queries import piece_model
from flightlake.session import written
from flightlake.sources.feeds import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the fixed limits and the learnt rules."""
    return quality.keep_good(docs, read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document, and the text that they stand for."""
    return pieces.decode(pieces.encode(docs, piece_model()), piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing and reading back each result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
