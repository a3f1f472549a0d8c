"""Periodic runs of words against a search over every period."""

import random

import numpy as np
import pytest

from corpus_rows import SCHEMA, documents
from flightlake.llm.runs import find_runs, periodic_runs


def plain_runs(symbols, min_length, min_periods):
    found, n = [], len(symbols)
    for p in range(1, n // min_periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and symbols[j] == symbols[j + p]:
                j += 1
            length = j - i + p
            whole = symbols[i : i + length]
            if length >= max(min_length, min_periods * p) and not any(whole[q:] == whole[:-q] for q in range(1, p)):
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found)


@pytest.mark.parametrize("least", [(6, 4), (3, 2), (9, 3), (2, 2)])
def test_runs_equal_a_plain_search(least):
    r = random.Random(5)
    for case in range(400):
        symbols = [r.randrange(1 + case % 3) for _ in range(r.randrange(50))]
        if symbols and case % 2:
            start, period = r.randrange(len(symbols)), r.randrange(1, 9)
            symbols[start:] = (symbols[start : start + period] * 50)[: len(symbols) - start]
        assert find_runs(np.array(symbols, np.int64), *least) == plain_runs(symbols, *least)


def test_long_repetitive_texts_take_one_pass():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.tile(np.arange(500), 300)) == [(0, 150_000, 500)]


def test_texts_are_cut_to_their_first_period(spark):
    # Made up for the test; neighbours in one batch must not form runs together.
    texts = {1: "go go go", 2: "go go go go  go\ngo", 3: "x a b c a b c\ta b c a b c a y z", 4: None, 5: "", 6: " \n ", 7: "one",
             8: "no no no no no no yes yes yes yes yes yes yes"}
    docs = spark.createDataFrame([(i, t, [i]) for i, t in texts.items()], "doc_id long, text string, runs array<int>").coalesce(1)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {1: ([], "go go go"), 2: ([(0, 6, 1)], "go"), 3: ([(1, 13, 3)], "x a b c y z"), 4: ([], ""), 5: ([], ""),
                     6: ([], ""), 7: ([], "one"), 8: ([(0, 6, 1), (6, 7, 1)], "no yes")}


def test_other_texts_keep_their_words(spark):
    rows = documents()
    found = {r.doc_id: r for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    import re
    assert len(found) == len(rows)
    assert all(found[i].collapsed == " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows if not found[i].runs)
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
