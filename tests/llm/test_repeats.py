"""Repeated passages against a search over every window."""

import random

import numpy as np
import pytest

from corpus_rows import SCHEMA, documents
from flightlake.llm import repeats
from flightlake.llm.repeats import WINDOW, remove_repeats, repeated_windows


def plain_spans(rows):
    seen, found = set(), {}
    for i, text, *_ in sorted(rows):
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - WINDOW + 1):
            w = data[p : p + WINDOW]
            if w in seen:
                gone.update(range(p, p + WINDOW))
            seen.add(w)
        edges = sorted(gone)
        spans = [(a, z + 1) for a, z in zip([x for x in edges if x - 1 not in gone], [x for x in edges if x + 1 not in gone])]
        found[i] = (len(data), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    return found


@pytest.mark.parametrize("task_rows", [500_000, 50])
def test_spans_equal_a_plain_search(spark, monkeypatch, task_rows):
    monkeypatch.setattr(repeats, "TASK_ROWS", task_rows)
    r = random.Random(6)
    rows = [row for row in documents(n=30) if len(row[1] or "") < 20000]
    passages = ["".join(r.choice("abcdé fgh") for _ in range(n)) for n in (90, 99, 100, 101, 140, 700)]
    noise = lambda: "".join(r.choice("xyzü \n") for _ in range(r.randrange(0, 120)))
    rows += [(500 + i, noise() + "".join(r.choice(passages) + noise() for _ in range(3)), "en", "web", 0) for i in range(60)]
    rows += [(900, "a" * 350, "en", "web", 0), (901, "b" + "a" * 99, "en", "web", 0), (902, "ab" * 130, "en", "web", 0), (3000, "a" * 130, "", "", 0)]
    r.shuffle(rows)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert {x.doc_id: (x.n_bytes, [tuple(s) for s in x.spans], bytes(x.kept)) for x in found} == plain_spans(rows)


def test_aligned_strings_give_repeated_windows():
    r = random.Random(3)
    strings, lead, group = [], [], []
    for k in range(300):
        before, after = r.randrange(4), r.randrange(4)
        strings.append(bytes(r.choice(b"xy") for _ in range(before)) + b"key%d" % (k // 60) + bytes(r.choice(b"xy") for _ in range(after)))
        lead.append(before)
        group.append(k // 60)
    seen, expected = set(), set()
    for k, s in enumerate(strings):
        for p in range(len(s) - 5):
            at = (group[k], p - lead[k], s[p : p + 6])
            if at in seen:
                expected.add((k, p))
            seen.add(at)
    found = repeated_windows(np.array(group), strings, np.array(lead), key=4, window=6)
    assert set(zip(*(x.tolist() for x in found))) == expected and expected


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
