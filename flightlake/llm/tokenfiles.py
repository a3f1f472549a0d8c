"""Token ids of all documents in flat binary files that training jobs map into memory.

``part-*.ids`` holds the ids of one range of documents end to end, as unsigned
integers of 16 bits (32 for vocabularies that need them), and ``part-*.index``
a record (doc_id, end) per document, where ``end`` counts the part's ids up to
the end of that document.  The manifest, a Parquet table, lists the parts in
order with their ``base``: how many ids all parts before them hold.

Files are written by the tasks.  A part's name is new for each attempt, and only
the parts of finished attempts get into the manifest, so a lost executor or a
task that ran twice leaves nothing behind that readers would see.
"""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flightlake.llm.textstats import LETTER, MARK
from flightlake.llm.words import Block, IdTable, blocks
from flightlake.session import run_folder

RECORD = np.dtype([("doc_id", "<i8"), ("end", "<u8")])
NO_ID = -(1 << 63)  # stands for a missing document id
TABLE_CHUNKS = 600_000
READ_IDS = 1 << 20
PARTS = "part string, width int, documents long, tokens long"


def spaces_begin_chunks(settings: dict) -> bool:
    """Whether a tokenizer (its JSON file) reads a text in pieces that begin with white space.

    That holds for byte-level pieces without an added first space, as no
    piece of theirs runs from a character into white space behind it, or from
    a letter into a mark.  Special ids must not stand for texts with a mark.
    """
    pre = settings.get("pre_tokenizer") or {}
    if any(MARK[list(token["content"].encode())].any() for token in settings.get("added_tokens") or []):
        return False
    return pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True) and not settings.get("normalizer")


def chunks(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before each run of white space, and between a letter and a mark
    behind it: start of every chunk, and each text's offsets among them.

    Cuts are made at ASCII white space only, and not behind other Unicode
    space characters, since those belong to the same run.
    """
    space = (b.data == 32) | ((b.data >= 9) & (b.data <= 13))
    begins = b.breaks()[:-1]
    begins[1:] |= space[1:] & ~space[:-1]
    at = np.flatnonzero(begins)
    for size, codes in ((2, "\u0085\u00a0"), (3, "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")):
        late = at[at >= size]
        late = late[b.data[late - 1] >= 0x80]
        before = sum(b.data[late - size + k].astype(np.int64) << 8 * (size - 1 - k) for k in range(size))
        begins[late[np.isin(before, [int.from_bytes(c.encode()) for c in codes])]] = False
    begins |= b.breaks()[:-1]
    begins[1:] |= LETTER[b.data[:-1]] & MARK[b.data[1:]]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, b.offsets)


class ChunkTable:
    """A tokenizer that encodes each distinct chunk once and joins ids back by position."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.width = 2 if self.model.get_vocab_size() <= 1 << 16 else 4
        with open(path, encoding="utf-8") as f:
            self.cuts = spaces_begin_chunks(json.load(f))
        self.table = IdTable(lambda texts: (e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)), TABLE_CHUNKS)

    def encode(self, b: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts laid end to end, and each text's offsets among them."""
        starts, at = chunks(b) if self.cuts else (b.offsets[:-1], np.arange(b.n + 1))
        return self.table.lookup(b, starts, np.append(starts[1:], len(b.data))[: len(starts)], at)


@lru_cache(maxsize=1)
def chunk_table(path: str) -> ChunkTable:
    """The table of a tokenizer; a Python worker keeps it for the tasks that follow."""
    return ChunkTable(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, parts: int | None = None) -> DataFrame:
    """Write the ids of all documents (doc_id, text) in ascending order of doc_id, and return the manifest.

    ``end_id`` follows each document.  ``tokenizer`` is the path of a tokenizer's
    JSON file; texts are encoded whole, without special ids of its own.  A null
    text counts as empty and a null doc_id comes first.  Documents with the same
    id stand next to each other.  ``folder`` must be shared by all executors.
    """
    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    root = f"{root}/tokens"
    keys = ["doc_id", "tie"]
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    ranges = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, _ = fs.FileSystem.from_uri(folder)
        table, documents, tokens = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            if not table:
                table = chunk_table(tokenizer)
                part = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
                store.create_dir(root, recursive=True)
                ids_file, index_file = (store.open_output_stream(f"{root}/{part}.{kind}") for kind in ("ids", "index"))
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for b in blocks(batch.column(2)):
                ids, at = table.encode(b)
                whole = np.insert(ids, at[1:], end_id).astype(f"<u{table.width}")
                records = np.empty(b.n, RECORD)
                records["doc_id"] = doc_ids[b.first : b.first + b.n]
                records["end"] = tokens + at[1:] + np.arange(1, b.n + 1)
                ids_file.write(whole)
                index_file.write(records.tobytes())
                documents, tokens = documents + b.n, tokens + len(whole)
        if table:
            ids_file.close()
            index_file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "width": pa.array([table.width], pa.int32()), "documents": [documents], "tokens": [tokens]})

    if sys.byteorder != "little":
        raise RuntimeError("token files are written on little-endian machines only")
    (sent.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).mapInArrow(write, PARTS)
     .write.parquet(f"{folder}/sizes"))
    # One row per file, so this sum over all of them is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.schema(PARTS).parquet(f"{folder}/sizes")
    sizes.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")
    return spark.read.schema(f"{PARTS}, base long").parquet(f"{folder}/manifest")


def mapped(store: fs.FileSystem, path: str, kind: np.dtype | str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the store is a file system, read otherwise."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files in ``folder``: doc_id, ``start`` (the
    ids before it), ``n_tokens`` (with the end id) and ``ids``, its ids as
    unsigned little-endian integers of 32 bits."""
    _, root = fs.FileSystem.from_uri(folder)
    parts = spark.read.schema(f"{PARTS}, base long").parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/tokens/{row['part']}"
                ids, index = mapped(store, f"{path}.ids", f"<u{row['width']}"), mapped(store, f"{path}.index", RECORD)
                ends, at = index["end"].astype(np.int64), 0
                starts = np.concatenate(([0], ends[:-1]))
                while at < len(ends):
                    upto = max(at + 1, int(np.searchsorted(ends, starts[at] + READ_IDS, "right")))
                    first, last = starts[at], ends[upto - 1]
                    edges = (np.append(starts[at:upto], last) - first) * 4
                    doc_ids = np.array(index["doc_id"][at:upto])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["base"] + starts[at:upto]), pa.array(ends[at:upto] - starts[at:upto]),
                         pa.LargeBinaryArray.from_buffers(pa.large_binary(), upto - at, [None, pa.py_buffer(edges), pa.py_buffer(ids[first:last].astype("<u4"))]).cast(pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    at = upto

    return parts.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def round_trip(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the documents into new token files in the shared folder, and read those back."""
    folder = run_folder(docs.sparkSession, "token_files")
    write_token_files(docs, folder, tokenizer, end_id)
    return read_token_files(docs.sparkSession, folder)
