"""Quality scores and quality rules learnt from labelled documents.

Both fit boosted trees (``trees``) on statistics of whole documents and apply
them in vectorised batches.  The classifier is free to use every figure as it
likes.  The rules add fixed limits and monotonic constraints, so that more
repetition or more symbols can never make a document look better.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from flightlake.llm.textstats import SHARES, document_stats, text_stats
from flightlake.llm.trees import Forest, fit
from flightlake.session import written

# How the rules' score may move as a figure grows.
DIRECTION = {"symbol_share": -1, "upper_share": -1, "exclaim_share": -1, "repeat_word_share": -1,
             "dup_line_share": -1, "distinct_word_share": 1}
SAMPLE_ROWS = 50_000
FOLDS = 5


def held_out(id_column: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from: a fifth, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % FOLDS == 0


def fit_on_labels(stats: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  monotone: dict[str, int] | None = None, sample_rows: int = SAMPLE_ROWS) -> Forest:
    """Fit trees on the labelled documents that are not held out.

    Labels other than 0 and 1 are ignored.  At most ``sample_rows`` documents
    are used, those with the smallest hash of their id, so the fit costs the
    same at any scale.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(id_column)).select(id_column, F.col(label).cast("int").alias("label_"))
    sample = (stats.join(known, id_column).orderBy(F.xxhash64(id_column), id_column, "label_")
              .limit(sample_rows).select("label_", *SHARES).toArrow())
    y = sample.column(0).to_numpy().astype(float)
    x = np.stack([sample.column(c).to_numpy() for c in SHARES], 1) if len(y) else np.zeros((0, len(SHARES)))
    return fit(x, y, np.array([(monotone or {}).get(c, 0) for c in SHARES]))


def score(forest: Forest, *shares: Column) -> Column:
    """The forest's score (0 to 1) of the SHARES of a document."""
    @F.arrow_udf("double")
    def run(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.scores(np.stack([c.to_numpy(zero_copy_only=False) for c in columns], 1)))

    return run(*shares)


def with_score(stats: DataFrame, forest: Forest) -> DataFrame:
    """Statistics of documents with the forest's ``score`` added."""
    return stats.withColumn("score", score(forest, *map(F.col, SHARES)))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality as ``labels.quality`` marks it.

    Returns doc_id, held_out, score and predicted (1 from ``threshold``).  An
    empty or null text is scored like any other, from figures that are all 0.
    """
    stats = written(document_stats(docs), "quality_stats")
    scored = with_score(stats, fit_on_labels(stats, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def fixed_limits(n_words: Column, n_repeat_words: Column, min_words: int, max_repeat_percent: int) -> Column:
    """Whether a document fails for too few words, or too many in three-word runs that it repeats."""
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
                     keep_from: float = 0.3) -> DataFrame:
    """Decide for every document whether it is fit to keep.

    A document fails the fixed limits with fewer than ``min_words`` words, or
    with more than ``max_repeat_percent`` percent of its words inside
    three-word runs that the text repeats.  Of the others, those whose
    monotonic score reaches ``keep_from`` are kept.  An empty or null text
    fails.  Returns doc_id, the counts, base_failed, score and kept.
    """
    stats = written(document_stats(docs), "rule_stats")
    forest = fit_on_labels(stats, labels, monotone=DIRECTION)
    failed = fixed_limits(F.col("n_words"), F.col("n_repeat_words"), min_words, max_repeat_percent)
    return with_score(stats, forest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= keep_from)).alias("kept"), "score")


def keep_good(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, keep_from: float = 0.3) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, with their own columns.

    Documents carry their statistics along, so none is looked up again.
    """
    rows = written(docs.select(F.struct("*").alias("row"), text_stats("text").alias("stats")), "documents_with_stats")
    forest = fit_on_labels(rows.select("row.doc_id", "stats.*"), labels, monotone=DIRECTION)
    failed = fixed_limits(F.col("stats.n_words"), F.col("stats.n_repeat_words"), min_words, max_repeat_percent)
    return rows.where(~failed).where(score(forest, *[F.col(f"stats.{c}") for c in SHARES]) >= keep_from).select("row.*")
