"""Near copies against a comparison of all pairs."""

import random
import re

import pytest

from corpus_rows import SCHEMA, documents
from flightlake.llm import near

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_pairs(rows, threshold=0.8):
    """Each document's number of links and the smallest id it is connected to."""
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, root = dict.fromkeys(sets, 0), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
                links[a] += 1
                links[b] += 1
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (find(i), links[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    """Documents with a group of 90 edited copies, and a chain in which each text is like its neighbours only."""
    r = random.Random(2)
    found = documents(n=30)
    base = [f"w{k}" for k in range(200)]
    for i in range(90):
        words = list(base)
        for _ in range(r.randrange(0, 6)):
            words[r.randrange(200)] = f"edit{r.random()}"
        found.append((1000 + i, " ".join(words), "en", "web", 0))
    for i in range(8):
        found.append((3000 - i, " ".join(f"c{k}" for k in range(25 * i, 25 * i + 300)), "en", "web", 0))
    return found


@pytest.mark.parametrize("block_rows", [256, 16])
def test_links_equal_those_of_all_pairs(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(near, "BLOCK_ROWS", block_rows)
    found = near.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.near_id, r.links) for r in found} == all_pairs(rows)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for group, _ in all_pairs(rows).values()})


def test_no_documents(spark):
    assert near.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fewer_matches_are_asked_of_looser_joins():
    strict, loose = near.least_matches(0.8, 1e-6), near.least_matches(0.5, 1e-6)
    assert all(a > b for a, b in zip(strict[1:], loose[1:])) and list(strict) == sorted(strict)
    assert strict[-1] < 0.8 * near.HASHES
