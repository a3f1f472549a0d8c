"""Digests and counts of the corpus queries, recomputed text by text."""

import hashlib
import os
import re
from collections import Counter

import pytest

from flightlake.llm import pieces, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_piece_digests(spark, folder, texts):
    model = pieces.load_model(queries.piece_model())
    found = {r[0]: tuple(r)[1:] for r in queries.piece_digests(spark, folder).collect()}
    ids = {i: model.encode(t) for i, t in texts.items()}
    assert found == {i: (len(x), sha(",".join(map(str, x))), sha(model.decode(x))) for i, x in ids.items()}


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        data, gone = texts[i].encode(), set()
        for p in range(len(data) - 99):
            window = hash(data[p : p + 100])
            if window in seen:
                gone.update(range(p, p + 100))
            seen.add(window)
        expected[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), sha(bytes(b for p, b in enumerate(data) if p not in gone)))
    assert {r[0]: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_taken_words(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r["size"] == len(WORD.findall(texts[r.doc_id])) and r.taken in {k * r["size"] for k in range(4)} for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.target] += r.taken
    assert sum(taken.values()) == pytest.approx(sum(len(WORD.findall(t)) for t in texts.values()), rel=0.1)


def test_page_texts_count_code_points(spark, folder):
    assert all(r.n_chars == len(r.text) for r in queries.page_texts(spark, folder).collect())
