"""Keyed pseudonyms: stable names for identifiers, which only the holder of a secret can trace back."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_tokens(rows: DataFrame, tokens: dict[str, str], secret: str) -> DataFrame:
    """Add a token column for each text column that ``tokens`` maps to one.

    A token is a keyed hash (HMAC-SHA-256) of the column's name and the exact
    text, so equal texts share a token within their column only.  A null has a
    token too.  The secret travels inside the function that tasks run: it is in
    no plan, setting or log.  Call this on distinct identifiers, not on frames.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    names, key = rows.columns, secret.encode()

    def token(column: str, text: str | None) -> str:
        message = b"\0" if text is None else b"\1" + text.encode()
        return hmac.new(key, column.encode() + b"\0" + message, hashlib.sha256).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([token(c, text) for text in batch.column(names.index(c)).to_pylist()], pa.string()) for c in tokens]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*names, *tokens.values()])

    schema = T.StructType([*rows.schema, *(T.StructField(t, T.StringType()) for t in tokens.values())])
    return rows.mapInArrow(run, schema)
