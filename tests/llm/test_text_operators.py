"""Corpus operators against plain versions that read one text at a time."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import SCHEMA, documents
from flightlake.llm import exact, mixing, pieces, quality, queries, sharding, textstats, trees

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def test_counts_equal_plain_ones(docs, rows):
    found = {r[0]: tuple(r)[1:6] for r in textstats.document_stats(docs).collect()}
    assert found == {i: plain_counts(t) for i, t, *_ in rows}


def test_trees_learn_and_keep_the_order():
    r = np.random.default_rng(3)
    x = r.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (r.random(4000) < 0.1)).astype(float)
    forest = trees.fit(x, y, np.array([1, 0, -1]))
    assert ((forest.scores(x) > 0.5) == (x[:, 0] > 0.5)).mean() > 0.97
    grid = np.tile(r.random((50, 3)), (21, 1))
    grid[:, 0] = np.repeat(np.linspace(0, 1, 21), 50)
    assert (np.diff(forest.scores(grid).reshape(21, 50), axis=0) >= -1e-12).all()
    grid[:, 2] = grid[:, 0]
    grid[:, 0] = 0.4
    assert (np.diff(forest.scores(grid).reshape(21, 50), axis=0) <= 1e-12).all()
    assert np.allclose(trees.fit(x[:0], y[:0]).scores(x[:5]), 0.5)


def test_flat_trees_equal_a_walk_of_single_rows():
    r = np.random.default_rng(4)
    x = r.normal(size=(300, 4))
    forest = trees.fit(x, (x[:, 1] * x[:, 2] > 0).astype(float), trees=12, depth=3)
    for row, score in zip(x[:40], forest.scores(x)):
        total = forest.base
        for feature, threshold, leaf in zip(forest.feature, forest.threshold, forest.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


@pytest.mark.parametrize("query", [queries.document_quality, queries.document_verdicts])
def test_held_out_labels_are_predicted(spark, data_dir, query):
    folder = os.path.join(data_dir, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = [r for r in query(spark, folder).collect() if r.doc_id in labels and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    good = [r for r in found if labels[r.doc_id] == 1]
    bad = [r for r in found if labels[r.doc_id] == 0]
    if query is queries.document_quality:
        assert sum(r.predicted == labels[r.doc_id] for r in found) / len(found) > 0.97
    else:
        assert sum(r.kept for r in good if not r.base_failed) > 0.98 * sum(not r.base_failed for r in good)
        assert sum(r.kept for r in bad) < 0.1 * len(bad)


def test_copies_equal_a_plain_grouping(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    weak = lambda c: F.substring(F.sha2(c, 256), 1, 1)  # many different texts share a digest
    for digest in (F.xxhash64, weak):
        found = exact.mark_copies(docs, digest=digest).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if e[2]}


def test_clashing_columns_are_left_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "s"), (2, "ab", "y", "s")], "doc_id long, text string, Kept string, source string")
    assert [tuple(r) for r in exact.drop_copies(docs).collect()] == [(1, "a b", "x", "s")]
    assert mixing.mix(docs).columns == docs.columns


def test_mix_meets_its_targets(docs, rows):
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    per_source = Counter()
    for i, _, _, source, _ in rows:
        per_source[source] += sizes[i]
    order = sorted((s for s in per_source if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}
    held, total = {}, sum(per_source.values())
    while True:  # share what is left until no source is above its limit
        level = (total - sum(held.values())) / sum(w for s, w in weight.items() if s not in held)
        above = {s: 3.0 * per_source[s] for s in weight if s not in held and level * weight[s] > 3 * per_source[s]}
        if not above:
            break
        held |= above
    target = {s: held.get(s, level * weight[s]) for s in weight}
    found = mixing.with_repetitions(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "repetitions").collect()
    taken = Counter()
    for r in found:
        assert r["size"] == sizes[r.doc_id] and r.source_size == per_source[r.source]
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.repetitions <= 3
        taken[r.source] += r["size"] * r.repetitions
    largest = {s: max(sizes[i] for i, _, _, x, _ in rows if x == s) for s in target}
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    mixed = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert mixed == Counter({r.doc_id: r.repetitions for r in found if r.repetitions})


def test_shards_are_even_and_without_gaps(docs, rows):
    found = sharding.shard_rows(docs, shards=7).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        text = (rows[r.doc_id][1] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_drawn_counts_follow_the_distribution():
    draw, n = random.Random(5), 20000
    found = Counter(sharding.hypergeometric(draw, 6, 10, 5) for _ in range(n))
    from math import comb
    for k in range(6):
        assert found[k] / n == pytest.approx(comb(6, k) * comb(10, 5 - k) / comb(16, 5), abs=0.012)
    big = sharding.hypergeometric(draw, 10**10, 7 * 10**10, 10**6)  # far more rows than fit a draw by rows
    assert abs(big - 125000) < 3500
    counts = sharding.dealt_counts([5, 0, 17, 9], 4, 1)
    assert [sum(r) for r in counts] == [5, 0, 17, 9] and sorted(map(sum, zip(*counts))) == [7, 8, 8, 8]


def test_pieces_equal_the_library(spark, docs, rows, data_dir):
    model = pieces.load_model(queries.piece_model())
    for found in (pieces.decode(pieces.encode(docs, queries.piece_model()), queries.piece_model()),):
        for r in found.collect():
            ids = model.encode(rows[r.doc_id][1] or "")
            assert r.ids == ids and r.decoded == model.decode(ids)


def test_small_word_table_gives_the_same_pieces(rows, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(pieces, "TABLE_WORDS", 20)
    table, model = pieces.word_table(queries.piece_model()), pieces.load_model(queries.piece_model())
    for text in [t.replace("▁", " ") for _, t, *_ in rows if t]:
        for b in pieces.blocks(pa.array([text])):
            assert table.lookup(b, *pieces.marked_words(b))[0].tolist() == model.encode(text)


def test_long_words_with_one_polynomial_hash_differ(spark):
    # Two words made up for the test: hashes that sum up letters times powers can't tell them apart.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    text = f"{one} {two}\n{two} {one}\n{one} {two} {one}"
    docs = spark.createDataFrame([(1, text, "", "", 0)], SCHEMA)
    model = pieces.load_model(queries.piece_model())
    assert pieces.encode(docs, queries.piece_model()).first().ids == model.encode(text)
    found = textstats.document_stats(docs).first()
    assert tuple(found)[1:6] == plain_counts(text) and found.distinct_word_share == 2 / 7


@pytest.mark.parametrize("operator", [
    lambda d: textstats.document_stats(d), lambda d: exact.mark_copies(d), lambda d: exact.drop_copies(d), lambda d: mixing.mix(d),
    lambda d: sharding.shard_rows(d), lambda d: pieces.encode(d, queries.piece_model()),
    lambda d: quality.quality_scores(d, d.sparkSession.createDataFrame([], "doc_id long, quality int"))])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
