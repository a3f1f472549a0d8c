"""Near duplicates: documents whose sets of five-word shingles are alike.

1. Documents with one and the same shingle set form a class; only its
   smallest id goes on.
2. MinHash bands put alike classes into common buckets.  Each bucket links its
   members to its smallest one, and linked buckets form candidate groups.
3. Within a group, pairs are compared by their MinHash values, a few at a
   time.  A pair is dropped once the chance that it reaches the threshold is
   below a tolerance.  The others are compared exactly, by their shingles.

A group is cut into blocks, and each pair of blocks is a task's work of
bounded size.  Pairs stay in that task: it gives each document's number of
links, and as many links as are needed to connect the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlake.llm.words import Block, blocks, mix, ragged, window_hashes, word_hashes
from flightlake.operators.graph import connected_components
from flightlake.operators.joins import join_small
from flightlake.session import written

WIDTH = 5  # words in a shingle
BANDS, ROWS = 28, 5  # at 0.8 a pair shares no bucket once in 70,000 times
HASHES = BANDS * ROWS
STEP = 20  # MinHash values compared at a time
BLOCK_ROWS = 256

_seeds = np.random.default_rng(20240101).integers(1, 2**32, (2, HASHES), dtype=np.uint32)
FACTORS, SHIFTS = _seeds[0] | np.uint32(1), _seeds[1]


def shingles(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in order, and each text's offsets among them.

    A text with fewer than five words is one shingle; one without words has none.
    """
    starts, ends, at = b.words()
    hashes, counts = word_hashes(b, starts, ends), np.diff(at)
    text_of = np.repeat(np.arange(b.n), counts)
    windows = window_hashes(hashes, WIDTH)
    whole = np.flatnonzero(text_of[WIDTH - 1 :] == text_of[: len(windows)]) if len(windows) else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    few = [mix(np.bitwise_xor.reduce(mix(hashes[at[i] : at[i + 1]] + np.arange(1, counts[i] + 1, dtype=np.uint64)), keepdims=True))
           for i in short]
    found = np.concatenate([windows[whole], *few])
    text = np.concatenate((text_of[whole], short))
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    found, text = found[fresh], text[fresh]
    return found, np.searchsorted(text, np.arange(b.n + 1))


def min_hashes(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """HASHES MinHash values for each text (all ones for a text without shingles)."""
    out = np.full((len(at) - 1, HASHES), np.uint32(0xFFFFFFFF))
    some = np.flatnonzero(np.diff(at))
    if len(some):
        small = (found >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            out[some, k] = np.minimum.reduceat(small * FACTORS[k] + SHIFTS[k], at[:-1][some])
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    """Fixed-width binary values as rows of MinHash values."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _binaries(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


def signatures(docs: DataFrame) -> DataFrame:
    """Per document of (id, text): two hashes of its shingle set, its shingle count and its MinHash values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                found, at = shingles(b)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
                sets = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, b.n), *sets, pa.array(np.diff(at)), _binaries(min_hashes(found, at))],
                    ["id", "set_a", "set_b", "n_shingles", "hashes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, set_a long, set_b long, n_shingles long, hashes binary")


def buckets(classes: DataFrame) -> DataFrame:
    """(bucket, id) for every band of every row of (id, hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            bands = _matrix(batch.column(1)).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
            for k in range(ROWS):
                keys = mix(keys * np.uint64(0x100000001B3) + bands[:, :, k])
            rows = pa.array(np.repeat(np.arange(len(bands)), BANDS))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column(0).take(rows)], ["bucket", "id"])

    return classes.select("id", "hashes").mapInArrow(run, f"bucket long, id {classes.schema['id'].dataType.simpleString()}")


@cache
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each number of compared values (STEP, 2 * STEP, ...), the fewest
    matches with which a pair stays.

    Any similarity is equally likely at first.  After m matches in n values,
    the chance that it is at least t is that of m or fewer heads in n + 1
    throws of a coin that shows heads with chance t.
    """
    found = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = (1 - threshold) ** (n + 1), 0
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return tuple(found)


def alike_pairs(hashes: np.ndarray, sets: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray,
                threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs (left, right) of rows, those whose shingle sets reach the threshold."""
    matches = np.zeros(len(left), np.int32)
    for k, least in enumerate(least_matches(threshold, tolerance)):
        part = hashes[:, k * STEP : (k + 1) * STEP]
        matches += (part[left] == part[right]).sum(1, dtype=np.int32)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    _, numbers = np.unique(sets, return_inverse=True)
    has, size, good = np.zeros(len(sets) + 1, bool), np.diff(at), np.zeros(len(left), bool)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    cuts = np.flatnonzero(np.diff(left, prepend=-1, append=-1)) if len(left) else [0]
    for a, z in zip(cuts[:-1], cuts[1:]):
        own, others = numbers[at[left[a]] : at[left[a] + 1]], right[a:z]
        has[own] = True
        upto = np.concatenate(([0], np.cumsum(has[numbers[ragged(at[others], size[others])]])))
        common = np.diff(upto[np.concatenate(([0], np.cumsum(size[others])))])
        has[own] = False
        good[a:z] = common >= threshold * (len(own) + size[others] - common) - 1e-9
    return left[good], right[good]


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches into tables of equal keys, which may run over several batches."""
    held, last = [], None
    for batch in batches:
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], key, i
        if len(rows) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def compared(members: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Compare the blocks of (group, one, two, own, id, copies, hashes, shingles):
    per id of each pair of blocks its links there and the smallest id it is connected to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["group", "one", "two"]):
            group = group.combine_chunks()
            own, copies = group.column("own").to_numpy(), group.column("copies").to_numpy()
            ids = group.column("id").to_numpy()
            lists = group.column("shingles").combine_chunks()
            at = lists.offsets.to_numpy().astype(np.int64)
            sets = lists.values.to_numpy()
            one, two = group.column("one")[0].as_py(), group.column("two")[0].as_py()
            if one == two:
                left, right = np.triu_indices(len(ids), 1)
            else:
                a, b = np.flatnonzero(own == one), np.flatnonzero(own == two)
                left, right = np.repeat(a, len(b)), np.tile(b, len(a))
            left, right = alike_pairs(_matrix(group.column("hashes").combine_chunks()), sets, at, left, right, threshold, tolerance)
            if not len(left):
                continue
            links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
            least, before = ids.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, left, before[right])
                np.minimum.at(least, right, before[left])
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(least[some]), pa.array(links[some].astype(np.int64))],
                                             ["id", "least", "links"])

    return members.mapInArrow(run, "id long, least long, links long")


def near_copies(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """For every document (doc_id, text): near_id, the smallest id among all
    documents linked to it directly or through others; links, how many other
    documents have a similarity of at least ``threshold`` with it; and copies,
    how many have the very same shingles, itself included.

    Similarity is the share of common shingles among all shingles of two texts.
    Documents without words (null texts too) have no links.
    """
    sent = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    signed = written(signatures(sent), "signatures")
    classes = written(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(F.struct("id", "hashes")).alias("first"), F.count("*").alias("copies"))
        .select("set_a", "set_b", "first.id", "first.hashes", "copies"), "shingle_classes")

    members = buckets(classes)
    least = members.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = members.join(least, "bucket").where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    groups = connected_components(edges).toDF("id", "group")
    cut = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = written(groups.join(cut, "group").join(classes.select("id", "copies", "hashes"), "id")
                     .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "candidates")

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(0)):
                found, at = shingles(b)
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.slice(b.first, b.n) for c in batch.columns[1:]), lists],
                                                 [*batch.schema.names[1:], "shingles"])

    # Few documents are candidates: where their ids are few too, texts of others do not move.
    fields = "id long, group long, blocks int, copies long, hashes binary, own int"
    candidates = join_small(sent, placed.select("id"), "id", "left_semi")
    read = (candidates.join(placed, "id").select("text", *(f.split()[0] for f in fields.split(", ")))
            .mapInArrow(with_shingles, f"{fields}, shingles array<long>"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (read.select("*", other).withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other"))
             .drop("blocks", "other").repartition("group", "one", "two").sortWithinPartitions("group", "one", "two"))
    found = written(compared(pairs, threshold, tolerance), "near_links")

    linked = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b"))).toDF("id", "near_id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    own = (classes.select("set_a", "set_b", "id", "copies").join(links, "id", "left").join(linked, "id", "left")
           .select("set_a", "set_b", "copies", F.coalesce("near_id", "id").alias("near_id"),
                   (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (signed.select("id", "set_a", "set_b").join(own, ["set_a", "set_b"], "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("near_id", "id").alias("near_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies")))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, with its own columns: the one with the smallest id."""
    dropped = near_copies(docs, **options).where("doc_id <> near_id").select("doc_id").distinct()
    return join_small(docs, dropped, "doc_id", "left_anti").select(docs.columns)
