"""Token files: round trips against the tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from corpus_rows import SCHEMA, documents
from flightlake.llm import tokenfiles
from flightlake.llm.words import IdTable, blocks
from flightlake.session import run_folder


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_all_ids_in_order(spark, tokenizer):
    rows = [(i * 7 % 101, *row) for i, (_, *row) in enumerate(documents())] + [(None, "no id", "", "", 0), (5, "same id", "", "", 0), (5, None, "", "", 0)]
    folder = run_folder(spark, "token_files_test")
    manifest = tokenfiles.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), folder, tokenizer, end_id=50256, parts=5)
    parts = manifest.orderBy("part").collect()
    assert len(parts) > 1 and sum(p.documents for p in parts) == len(rows)
    found = sorted(tokenfiles.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    model = tokenfiles.ChunkTable(tokenizer).model
    texts = {}
    for i, text, *_ in rows:
        texts.setdefault(i, []).append([*model.encode(text or "", add_special_tokens=False).ids, 50256])
    start = 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert not any(texts.values())
    ids = [r.doc_id for r in found]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_chunks_give_the_ids_of_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenfiles, "TABLE_CHUNKS", 500)
    r, table = random.Random(8), tokenfiles.ChunkTable(tokenizer)
    # Space characters of Unicode take part in runs of white space.
    parts = ["a", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "12", ".", "é", "日", "“", "\x1c", "<|endoftext|>",
             "\u00a0", "\u0085", "\u2003", "\u2028", "\u3000", "\u202f"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(16))) for _ in range(5000)]
    for b in blocks(pa.array(texts), 2000):
        ids, at = table.encode(b)
        for k in range(b.n):
            assert ids[at[k] : at[k + 1]].tolist() == table.model.encode(texts[b.first + k], add_special_tokens=False).ids


def test_new_strings_are_encoded_one_at_a_time():
    met, waiting = [], []

    def encode(strings):
        for s in strings:
            met.append(s)
            waiting.append(s)
            yield [len(s)] * len(s)
            waiting.remove(s)
            assert not waiting

    table = IdTable(encode, 4)
    for text, new in (("a bb a", ["a", "bb"]), ("bb ccc", ["ccc"]), ("a dddd ccc", ["a", "dddd", "ccc"]), ("a", [])):
        met.clear()
        b = next(blocks(pa.array([text, None])))
        ids, at = table.lookup(b, *b.words())
        assert ids.tolist() == [len(w) for w in text.split() for _ in w] and at.tolist() == [0, len(ids), len(ids)]
        assert met == new


def test_only_tokenizers_that_allow_it_read_chunks():
    level = {"type": "ByteLevel", "add_prefix_space": False}
    assert tokenfiles.spaces_begin_chunks({"pre_tokenizer": level})
    assert not tokenfiles.spaces_begin_chunks({"pre_tokenizer": level | {"add_prefix_space": True}})
    assert not tokenfiles.spaces_begin_chunks({"pre_tokenizer": level, "normalizer": {"type": "Lowercase"}})
    assert not tokenfiles.spaces_begin_chunks({"pre_tokenizer": None})


def test_no_documents(spark, tokenizer):
    assert tokenfiles.round_trip(spark.createDataFrame([], SCHEMA), tokenizer).collect() == []
