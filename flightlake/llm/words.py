"""Words, lines and hashes of many texts at once, as numpy arrays.

A block is a run of texts laid end to end as UTF-8 bytes.  A word is a
maximal run of bytes outside space and tab..carriage return, so words never
depend on the locale.  Hashes of byte ranges come from one running sum:
with an odd base b, ``sum(byte[i] * b**i)`` over a range times ``b**-start``
(both modulo 2**64) depends only on the bytes of the range.  Long ranges can be
made up that share such a hash; where words are told apart, ``numbers`` and
``word_hashes`` compare or read all their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of the ranges, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)


@dataclass
class Block:
    """Texts ``first`` .. ``first + len(offsets) - 1`` of an Arrow column."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # byte offsets of the texts, one more than texts

    def __post_init__(self) -> None:
        self.n = len(self.offsets) - 1
        self._prefix: np.ndarray | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array in each text."""
        c = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(c[self.offsets])

    def breaks(self) -> np.ndarray:
        """Marks the first byte of every text."""
        b = np.zeros(len(self.data) + 1, bool)
        b[self.offsets] = True
        return b

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and each text's offsets among them."""
        w, cut = ~_SPACE[self.data], self.breaks()
        before = np.concatenate(([False], w[:-1])) & ~cut[:-1]
        after = np.concatenate((w[1:], [False])) & ~cut[1:]
        starts, ends = np.flatnonzero(w & ~before), np.flatnonzero(w & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def numbers(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """A number for each range, the same for equal bytes only, and the bytes that each number stands for.

        Ranges are in order and do not overlap.
        """
        edges = np.concatenate(([0], np.stack((starts, ends), 1).ravel(), [len(self.data)]))
        inside = np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))
        data, offsets = self.data[inside], np.concatenate((np.zeros(1, np.int64), np.cumsum(ends - starts)))
        ranges = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        found = ranges.dictionary_encode()
        return found.indices.to_numpy().astype(np.int64), found.dictionary

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each range."""
        power, inverse = _grown_powers(len(self.data) + 1)
        if self._prefix is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)]
            self._prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        return mix((self._prefix[ends] - self._prefix[starts]) * inverse[starts])


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of about ``limit`` bytes; a longer
    text is a block of its own.  Null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        upto = min(upto, len(texts))
        yield Block(at, data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at])
        at = upto


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words in a row, by its first word."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, np.uint64)
    for k in range(width):
        h = h * np.uint64(0x100000001B3) + word_hashes[k : k + n]
    return mix(h)


def word_hashes(b: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every block; each distinct word is read once."""
    number, distinct = b.numbers(starts, ends)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[number]


class IdTable:
    """Token ids of the distinct strings met so far.

    ``encode`` gives the ids of each string of a list, in order.  The table starts anew when it
    would hold more than ``limit`` strings, so its memory is bounded; they are
    then encoded again when met.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], limit: int) -> None:
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, new: list[bytes]) -> None:
        sizes: list[int] = []

        def measured() -> Iterator[list[int]]:
            for ids in self.encode([s.decode() for s in new]):
                sizes.append(len(ids))
                yield ids

        found = np.fromiter(chain.from_iterable(measured()), np.uint32)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)))
        self.ids = np.concatenate((self.ids, found))

    def lookup(self, b: Block, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ranges of a block laid end to end, and each text's
        offsets among them.  ``at`` are each text's offsets among the ranges."""
        number, distinct = b.numbers(starts, ends)
        distinct = distinct.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        if len(self.known) + len(distinct) > self.limit:
            self._clear()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(self.known) + np.arange(len(new))
            self._learn([distinct[k] for k in new.tolist()])
        place = place[number]
        sizes = self.starts[place + 1] - self.starts[place]
        return self.ids[ragged(self.starts[place], sizes)], np.concatenate(([0], np.cumsum(sizes)))[at]
