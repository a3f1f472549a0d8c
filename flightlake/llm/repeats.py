"""Remove passages that repeat an earlier passage byte for byte.

A byte goes if it lies in a string of WINDOW bytes that also starts earlier: in
a document with a smaller id, or further ahead in the same one.

A suffix array over all documents would have to pass through one task.  So the
strings are first dealt out by what they contain:

1. The anchor of a window is its ANCHOR bytes with the smallest hash.  Equal
   windows have equal anchors at the same place.  Neighbouring windows with
   one anchor form a run, and runs of equal content are settled by hash: all
   but the earliest go.
2. Runs that share only part of their windows remain.  They are cut into two
   pieces by the side on which a window reaches further past its anchor, and
   pieces meet in tasks by the KEY bytes that their windows all hold.
3. Equal windows lie at the same distance from those bytes, so the pieces of a
   task are laid one above the other and merged as positional Burrows-Wheeler
   transforms are: column by column towards the front, the order so far is
   refined by one more byte, and each piece's common prefix with the one above
   it follows from the order before.  Suffixes are never compared.  Pieces whose
   common prefix reaches WINDOW bytes form an interval; its earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlake.llm.words import Block, blocks, ragged
from flightlake.session import written

WINDOW = 100
ANCHOR = 40
REACH = (WINDOW - ANCHOR) // 2
KEY = ANCHOR + REACH
TASK_ROWS = 500_000  # rows that a task looks at together, more only if they share an anchor
_LOW = np.uint64(0xFFFFFFFF)

RUN = "anchor long, content long, id long, start long, windows int, lead int, kind int"
SETTLED, FIRST = 0, 1  # kinds of runs: repeats of earlier ones, and the earliest of their content


def runs(b: Block) -> tuple[np.ndarray, ...]:
    """Text, first window, number of windows, and anchor's distance from the
    first window, for each run of a block; then anchor and content hashes."""
    n = len(b.data) - ANCHOR + 1
    if n <= WINDOW - ANCHOR:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    at = np.arange(n)
    hashes = b.hashes(at, at + ANCHOR)
    least = (hashes & ~_LOW) | at.astype(np.uint64)
    width, span = WINDOW - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    # Windows may not run past the end of their text.
    sizes = np.maximum(np.diff(b.offsets) - WINDOW + 1, 0)
    window = ragged(b.offsets[:-1], sizes)
    text = np.repeat(np.arange(b.n), sizes)
    anchor = (least[window] & _LOW).astype(np.int64)
    fresh = np.ones(len(window), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    count = np.diff(first, append=len(window))
    start, anchor, text = window[first], anchor[first], text[first]
    return text, start, count, anchor - start, hashes[anchor], b.hashes(start, start + count + WINDOW - 1)


def settle(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sort runs by anchor and content, and mark all but the earliest of each content as settled."""
    order = np.lexsort((table["start"], table["id"], table["content"], table["anchor"]))
    table = {k: v[order] for k, v in table.items()}
    again = np.zeros(len(order), bool)
    again[1:] = (table["anchor"][1:] == table["anchor"][:-1]) & (table["content"][1:] == table["content"][:-1])
    table["kind"] = np.where(again, SETTLED, table["kind"])
    return table


def _batch(table: dict[str, np.ndarray], fields: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(table[f.name], f.type) for f in fields], schema=fields)


def _schema(text: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(f.split()[0], kinds[f.split()[1]]) for f in text.split(", ")])


def document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of (id, text) rows.  Repeats within a block are settled here, so a
    passage that very many documents share sends one run a block."""
    fields = _schema(RUN)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for b in blocks(batch.column(1)):
            text, start, count, lead, anchor, content = runs(b)
            yield _batch(settle({
                "anchor": anchor.view(np.int64), "content": content.view(np.int64), "id": ids[b.first + text],
                "start": start - b.offsets[text], "windows": count, "lead": lead, "kind": np.full(len(text), FIRST)}), fields)


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by their first column, which no group of equal keys spans."""
    held, n, enough = [], 0, rows
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < enough:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(0).to_numpy()
        if cut := int(np.searchsorted(keys, keys[-1])):
            yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), len(table) - cut
        enough = max(rows, 2 * n)  # a large group is not looked through with every batch
    if n:
        yield pa.Table.from_batches(held)


def settled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all runs with the same anchors: the repeats, and those earliest of
    their content that share an anchor with other contents."""
    for whole in whole_groups(batches, TASK_ROWS):
        yield from _settled_among({c: whole.column(c).to_numpy() for c in whole.schema.names})


def _settled_among(table: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    done = table["kind"] == SETTLED
    rest = settle({k: v[~done] for k, v in table.items()})
    first, anchor = rest["kind"] == FIRST, rest["anchor"]
    own = anchor[first]
    near = np.zeros(len(own), bool)
    near[1:] = own[1:] == own[:-1]
    near[:-1] |= near[1:].copy()
    keep = ~first
    keep[np.flatnonzero(first)[near]] = True
    fields = _schema(RUN)
    for t in ({k: v[done] for k, v in table.items()}, {k: v[keep] for k, v in rest.items()}):
        batch = _batch(t, fields)
        for at in range(0, len(batch), 100_000):
            yield batch.slice(at, 100_000)


PIECE = "key long, id long, start long, lead int, piece binary"


def pieces_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the runs of (id, text, starts, windows, leads) rows into their two pieces."""
    fields = _schema(PIECE)
    for batch in batches:
        lists = [batch.column(k) for k in (2, 3, 4)]
        for b in blocks(batch.column(1)):
            own = [c.slice(b.first, b.n) for c in lists]
            counts = np.array([len(x) for x in own[0]])
            start, windows, lead = (x.flatten().to_numpy().astype(np.int64) for x in own)
            text = np.repeat(np.arange(b.n), counts)
            ids = np.repeat(batch.column(0).slice(b.first, b.n).to_numpy(), counts)
            # Windows that start REACH or more before the anchor, then the others.
            before = np.clip(lead - REACH + 1, 0, windows)
            data = b.data.tobytes()
            for begin, size, key_at in ((start, before, lead - REACH), (start + before, windows - before, lead - before)):
                some = np.flatnonzero(size)
                at = b.offsets[text[some]] + begin[some]
                # The bytes that all windows of a piece hold begin at its last window or at the anchor.
                key = at + key_at[some]
                keys = b.hashes(key, key + KEY)
                strings = [data[a:z] for a, z in zip(at, at + size[some] + WINDOW - 1)]
                yield _batch({"key": keys.view(np.int64), "id": ids[some], "start": begin[some],
                              "lead": key_at[some], "piece": strings}, fields)


def refined(order: np.ndarray, common: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Refine an order of suffixes by one byte in front of them.

    ``common`` is each row's common prefix with the row above it, or -1 where
    a group begins; rows never leave their group.
    """
    group = np.cumsum(common < 0)
    key = group * 256 + byte[order]
    put = np.argsort(key, kind="stable")
    above, below = put[:-1], put[1:]
    same = np.flatnonzero(key[above] == key[below])
    # Two rows that meet now had some rows between them, which bound what they share.
    ranges = np.stack((above[same], below[same]), 1).ravel() + 1
    found = np.zeros(len(order), np.int64)
    found[same + 1] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1 if len(same) else 0
    found[common < 0] = -1
    return order[put], found


def repeated_windows(group: np.ndarray, strings: list[bytes], lead: np.ndarray, key: int = KEY,
                     window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(string, offset) of every window that an earlier string of its group has at the same place.

    Strings come with their groups in order.  All strings of a group hold the
    same ``key`` bytes, each at its own ``lead``.
    """
    size = np.array([len(s) for s in strings])
    front, back = lead.max(), (size - lead).max()
    table = np.full((front + back, len(strings)), 0xFF, np.uint8)  # a byte that UTF-8 never has
    row = np.repeat(np.arange(len(strings)), size)
    column = ragged(front - lead, size)
    table[column, row] = np.frombuffer(b"".join(strings), np.uint8)
    order, common = np.arange(len(strings)), np.zeros(len(strings), np.int64)
    common[np.flatnonzero(np.diff(group, prepend=group[0] - 1))] = -1
    found = []
    for at in range(front + back - 1, -1, -1):
        if front <= at < front + key:  # the same byte in all rows of a group
            common[common >= 0] += 1
        else:
            order, common = refined(order, common, table[at])
        alike = common >= window
        if alike.any():
            first = np.flatnonzero(~alike)
            earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(first, append=len(order)))
            later = order[order > earliest]
            later = later[(at >= front - lead[later]) & (at + window <= front - lead[later] + size[later])]
            found.append((later, at - front + lead[later]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (row[:0], row[:0])


SPAN = "id long, start long, windows int"


def repeated_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated windows of pieces, among those with the same key."""
    for table in whole_groups(batches, TASK_ROWS // 10):
        yield from _repeated_among(table)


def _repeated_among(table: pa.Table) -> Iterator[pa.RecordBatch]:
    key, ids, start, lead = (table.column(k).to_numpy() for k in range(4))
    order = np.lexsort((start, ids, key))
    _, group, counts = np.unique(key[order], return_inverse=True, return_counts=True)
    shared = counts[group] > 1
    rows, group = order[shared], group[shared]
    if not len(rows):
        return
    string, offset = repeated_windows(group, table.column(4).take(pa.array(rows)).to_pylist(), lead[rows].astype(np.int64))
    rows, fields = rows[string], _schema(SPAN)
    yield _batch({"id": ids[rows], "start": start[rows] + offset, "windows": np.ones(len(rows), np.int32)}, fields)


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of (id, text, starts, windows) rows out of their texts."""
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, starts, windows in zip(batch.column(1), batch.column(2), batch.column(3)):
            data = (text.as_py() or "").encode()
            sizes.append(len(data))
            if not starts.is_valid or not len(starts):
                removed.append([])
                kept.append(data)
                continue
            begin = starts.values.to_numpy()
            end = begin + windows.values.to_numpy() + WINDOW - 1
            order = np.argsort(begin, kind="stable")
            begin, end = begin[order], np.maximum.accumulate(end[order])
            fresh = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
            spans = list(zip(begin[fresh].tolist(), end[np.append(fresh[1:], len(end)) - 1].tolist()))
            removed.append([{"start": s, "end": e} for s, e in spans])
            edges = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])))
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans_type),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For every document (doc_id, text): n_bytes, the removed ``spans`` (byte
    offsets, in order, apart from each other) and the ``kept`` bytes.

    A null text counts as empty.  Kept bytes are binary, since a passage may
    begin or end within a character.  Document ids must be distinct.
    """
    sent = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    # Settled runs need no others, so a passage in very many documents does not gather in one task.
    place = F.when(F.col("kind") == SETTLED, F.xxhash64("id", "start")).otherwise(F.col("anchor"))
    found = written(sent.mapInArrow(document_runs, RUN).repartition(place).sortWithinPartitions("anchor").mapInArrow(settled_runs, RUN), "runs")
    lists = lambda *names: [F.collect_list(n).alias(n) for n in names]
    open_runs = found.where(F.col("kind") == FIRST).groupBy("id").agg(*lists("start", "windows", "lead"))
    cut = sent.join(open_runs, "id").select("id", "text", "start", "windows", "lead").mapInArrow(pieces_of_runs, PIECE)
    partly = written(cut.repartition("key").sortWithinPartitions("key").mapInArrow(repeated_pieces, SPAN), "repeated_windows")
    spans = (found.where(F.col("kind") == SETTLED).select("id", "start", "windows").union(partly)
             .groupBy("id").agg(*lists("start", "windows")))
    return (sent.join(spans, "id", "left").select("id", "text", "start", "windows")
            .mapInArrow(without_spans, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))
