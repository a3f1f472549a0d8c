"""Statistics of whole documents, computed in vectorised passes over Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from flightlake.llm.words import Block, blocks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["mean_word_chars", "symbol_share", "upper_share", "digit_share", "mark_share", "exclaim_share",
          "distinct_word_share", "repeat_word_share", "dup_line_share", "words_per_line", "log_words"]


def _class_of(*chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for part in chars for c in part]] = True
    return table


SYMBOL = _class_of("#*$%&|<>")
UPPER = _class_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = UPPER | _class_of("abcdefghijklmnopqrstuvwxyz")
DIGIT = _class_of("0123456789")
MARK = _class_of(".,;:?")
EXCLAIM = _class_of("!")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def block_stats(b: Block) -> dict[str, np.ndarray]:
    """COUNTS and SHARES of every text in a block."""
    starts, ends, at = b.words()
    n_words = np.diff(at)
    text_of = np.repeat(np.arange(b.n), n_words)
    in_word = np.zeros(len(b.data) + 1, np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    lead = (b.data & 0xC0) != 0x80  # first byte of a code point
    word_chars = b.per_text(in_word & lead)

    number, different = b.numbers(starts, ends)
    k = len(different) + 1
    own, word = np.unique(text_of * k + number, return_inverse=True)  # words of different texts differ
    distinct = np.bincount(own // k, minlength=b.n)

    # Windows of three words that begin with a repeated pair may be repeated.
    covered = np.zeros(len(starts), bool)
    _, pair = np.unique(word[:-1] * len(own) + word[1:], return_inverse=True)
    first = np.flatnonzero(np.bincount(pair)[pair] > 1) if len(pair) else np.zeros(0, np.int64)
    first = first[first + 2 < len(starts)]
    first = first[text_of[first + 2] == text_of[first]]
    twice, _ = _repeated(pair[first] * len(own) + word[first + 2])
    for step in range(3):
        covered[first[twice] + step] = True
    n_repeat = np.bincount(text_of[covered], minlength=b.n)

    cut = b.breaks()
    newline = b.data == 10
    line_starts = np.flatnonzero(cut[:-1] | np.concatenate(([False], newline[:-1]))) if len(b.data) else np.zeros(0, np.int64)
    line_ends = np.append(line_starts[1:], len(b.data))
    line_ends = np.where((line_ends > line_starts) & newline[line_ends - 1], line_ends - 1, line_ends) if len(line_starts) else line_ends[:0]
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(b.offsets, line_starts, "right") - 1
    line, lines = b.numbers(line_starts, line_ends)
    _, again = _repeated(line_text * (len(lines) + 1) + line)
    n_lines = np.bincount(line_text, minlength=b.n)
    n_dup_lines = np.bincount(line_text[again], minlength=b.n)

    n_symbols = b.per_text(SYMBOL[b.data])
    chars, some = np.maximum(word_chars, 1), np.maximum(n_words, 1)
    letters = np.maximum(b.per_text(LETTER[b.data]), 1)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat,
        "mean_word_chars": word_chars / some, "symbol_share": n_symbols / chars,
        "upper_share": b.per_text(UPPER[b.data]) / letters, "digit_share": b.per_text(DIGIT[b.data]) / chars,
        "mark_share": b.per_text(MARK[b.data]) / some, "exclaim_share": b.per_text(EXCLAIM[b.data]) / some,
        "distinct_word_share": distinct / some, "repeat_word_share": n_repeat / some,
        "dup_line_share": n_dup_lines / np.maximum(n_lines, 1), "words_per_line": n_words / np.maximum(n_lines, 1),
        "log_words": np.log1p(n_words),
    }


STATS = T.StructType([*(T.StructField(c, T.LongType()) for c in COUNTS), *(T.StructField(c, T.DoubleType()) for c in SHARES)])


@F.arrow_udf(STATS)
def text_stats(text: pa.Array) -> pa.Array:
    """COUNTS and SHARES of whole texts.  A null text has no words: all its figures are 0."""
    parts = [block_stats(b) for b in blocks(text)]
    column = lambda c, kind: pa.array(np.concatenate([p[c] for p in parts]).astype(kind) if parts else np.zeros(0, kind))
    return pa.StructArray.from_arrays([*(column(c, np.int64) for c in COUNTS), *(column(c, np.float64) for c in SHARES)], [*COUNTS, *SHARES])


def document_stats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, COUNTS (long) and SHARES (double)."""
    return docs.select(id_column, text_stats(text_column).alias("stats")).select(id_column, "stats.*")
