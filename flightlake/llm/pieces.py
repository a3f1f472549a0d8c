"""SentencePiece encoding through a table of distinct words.

Spaces become markers in front of words, and no piece of the model runs past
the start of the next marker.  So a text's ids are those of its marked words,
one after the other.  Each distinct marked word is segmented once and its ids are
kept in a table, from which they are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from flightlake.llm.words import Block, IdTable, blocks

MARKER = "▁"
TABLE_WORDS = 600_000


def load_model(path: str):
    """A SentencePiece model whose pieces keep to single marked words."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    crossing = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if MARKER in p.lstrip(MARKER)]
    if crossing:
        raise ValueError(f"pieces of {path} cross markers, for example {crossing[0]!r}")
    return model


def word_table(path: str) -> IdTable:
    """An empty table for the ids of distinct marked words."""
    model = load_model(path)
    marker = model.piece_to_id(MARKER)

    def encode(words: list[str]) -> list[list[int]]:
        # The model puts a marker in front of a text, but not in front of an empty one.
        return [ids if word else [marker] for word, ids in zip(words, model.encode(words, num_threads=1))]

    return IdTable(encode, TABLE_WORDS)


def marked_words(b: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each marked word without its first marker, and each
    text's offsets among them.

    A marked word is a run of spaces with what follows up to the next space.
    The first word of a text gets its marker from the model, and the others
    lose their first space, so equal words look the same at either place.
    """
    space, cut = b.data == 32, b.breaks()[:-1]
    begins = cut.copy()
    begins[1:] |= space[1:] & ~space[:-1]
    starts = np.flatnonzero(begins)
    at = np.searchsorted(starts, b.offsets)
    ends = np.append(starts[1:], len(b.data))
    return starts + ~cut[starts], ends, at


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``ids`` (the text's piece ids, without begin or end) of every document.

    Equal to the library's own encoding of the whole text.  A null or empty
    text has no ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model_path)
        for batch in batches:
            for b in blocks(pc.replace_substring(batch.column(1), MARKER, " ")):
                ids, at = table.lookup(b, *marked_words(b))
                found = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(b.first, b.n), found], ["id", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column))


def decode(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """The id, ``ids`` and ``decoded``, the text that the ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = model.decode(pc.fill_null(part.column(1), []).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return (encoded.select(F.col(id_column).alias("id"), "ids").mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_column))
