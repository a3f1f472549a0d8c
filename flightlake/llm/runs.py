"""Periodic runs of words: stretches of a text in which a group of words repeats over and over.

The suffixes of a text are grouped by what they begin with.  Two suffixes that
begin with the same words, fewer words apart than they share, mark a run.  To
find such pairs, the suffixes are united step by step, those with the longest
common prefixes first (as Kruskal's algorithm takes edges).  A group keeps its
positions in order, so the only pairs to look at are the neighbours that each
union brings together.  Texts are independent of each other: every task works
on its own rows, and nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlake.llm.words import Block, blocks

MIN_WORDS = 6
MIN_PERIODS = 4


def suffix_order(symbols: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``least`` symbols with another one, in
    order, and for each the place of its group (equal for such suffixes).

    Prefixes are doubled until all suffixes differ; only suffixes that are not
    told apart yet take part in a step.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    place = np.repeat(first, np.diff(first, append=n))  # of the group that holds each slot
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = place, -1
    slots, width, shared = np.arange(n), 1, None
    while True:
        sizes = np.bincount(place[slots], minlength=1)
        slots = slots[sizes[place[slots]] > 1]
        if shared is None and (width >= least or not len(slots)):
            shared, groups = slots, place.copy()
        if not len(slots):
            return order[shared], groups[shared]
        step = width if shared is not None else min(width, least - width)
        own = order[slots]
        key = place[slots] * (n + 1) + rank[np.minimum(own + step, n)] + 1
        put = np.argsort(key, kind="stable")
        own, key = own[put], key[put]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        order[slots] = own
        place[slots] = np.repeat(slots[first], np.diff(first, append=len(slots)))
        rank[own] = place[slots]
        width += step


def common_prefixes(symbols: np.ndarray, order: np.ndarray, groups: np.ndarray, least: int) -> np.ndarray:
    """What each suffix shares with the one before it in the order; 0 where a group begins."""
    before = np.full(len(symbols), -1)
    inner = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    before[order[inner]] = order[inner - 1]
    text, n, shared, last = symbols.tolist(), len(symbols), {}, -2
    held = 0
    some = np.flatnonzero(before >= 0)
    for at, other in zip(some.tolist(), before[some].tolist()):
        held = max(held - 1, least) if at == last + 1 else least
        stop = n - max(at, other)
        while held < stop and text[at + held] == text[other + held]:
            held += 1
        shared[at], last = held, at
    return np.array([shared.get(at, 0) for at in order.tolist()], np.int64)


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of symbols, in order.

    A run is a stretch with smallest period p, at least ``min_length`` and
    ``min_periods`` * p long, that no neighbouring symbol extends.
    """
    # The suffixes at a run's start and one period later share at least so much.
    least = min(max(min_length, min_periods * p) - p for p in range(1, min_length + 1))
    if len(symbols) <= least:
        return []
    order, groups = suffix_order(symbols, least)
    if not len(order):
        return []
    shared = common_prefixes(symbols, order, groups, least)
    text, positions = symbols.tolist(), order.tolist()
    members = [[p] for p in positions]
    root = list(range(len(positions)))
    found = []

    def joined(i: int, j: int, common: int) -> None:
        """Suffixes i < j are neighbours now; they share ``common`` symbols."""
        period = j - i
        length = period + common
        if length >= min_length and length >= min_periods * period and (i == 0 or text[i - 1] != text[j - 1]):
            found.append((i, length, period))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    edges = np.flatnonzero(shared)
    for slot in edges[np.argsort(-shared[edges], kind="stable")].tolist():
        common, a, b = int(shared[slot]), top(slot - 1), top(slot)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        root[b], members[b] = a, []
        added = -1
        for p, following in zip(small, small[1:] + [len(text)]):
            k = bisect_left(large, p)
            if k and large[k - 1] != added:
                joined(large[k - 1], p, common)
            if k < len(large) and large[k] < following:
                joined(p, large[k], common)
            large.insert(k, p)
            added = p
    return sorted(found)


def _collapsed(b: Block, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    kept_at = np.concatenate(([0], np.cumsum(kept)))[at]
    starts, ends = starts[kept], ends[kept]
    marks = np.zeros(len(b.data) + 1, np.int8)
    marks[starts] += 1
    followed = np.ones(len(starts), bool)
    followed[kept_at[1:][np.diff(kept_at) > 0] - 1] = False  # the last word of a text
    data = np.append(b.data, np.uint8(32))
    data[ends[followed]] = 32  # the byte behind a word that others follow is white space
    np.subtract.at(marks, np.minimum(ends + followed, len(b.data)), 1)
    taken = np.cumsum(marks[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(taken, dtype=np.int64)))[b.offsets]
    return pa.LargeStringArray.from_buffers(b.n, pa.py_buffer(offsets), pa.py_buffer(data[:-1][taken]))


def periodic_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_periods: int = MIN_PERIODS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its id, ``runs`` (start, length and period in words,
    in order) and ``collapsed``, the text with each run cut to its first period.

    A word stays unless some run holds it behind that run's first period.  Words
    are joined by single spaces.  A null text counts as empty: no runs, and an
    empty collapsed text.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column(1)):
                starts, ends, at = b.words()
                words, _ = b.numbers(starts, ends)
                text_of = np.repeat(np.arange(b.n), np.diff(at))
                # A word counts as another symbol in each text, so no run crosses texts.
                _, symbols = np.unique(text_of * (words.max(initial=0) + 1) + words, return_inverse=True)
                found = find_runs(symbols, min_length, min_periods)
                runs, cut = [[] for _ in range(b.n)], np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    text = text_of[start]
                    runs[text].append({"start": start - at[text], "length": length, "period": period})
                    cut[start + period] += 1
                    cut[start + length] -= 1
                kept = np.cumsum(cut[:-1]) == 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(b.first, b.n), pa.array(runs, spans), _collapsed(b, starts, ends, at, kept).cast(pa.string())],
                    ["id", "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(run, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
            .withColumnRenamed("id", id_column))
