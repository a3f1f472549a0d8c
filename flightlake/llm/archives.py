"""Web pages as WARC archives, and one ordered index over all of them.

Each record is a gzip member of its own, so a reader can seek to the offset that
the index gives and unpack that record alone.  Reading an archive gives a run of
index entries sorted by URL key and time.  The runs are then merged: each task
takes one range of keys from every run and merges them with a tournament of
losers, so the index is in order across all tasks and no task holds more than a
range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flightlake.session import run_folder, written

END = "\r\n\r\n"
CRAWLED_AT = "2024-01-01T00:00:00Z"
INDEX = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, url string, archive string, offset long")


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five bytes of the digest give eight letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, time_column: str | None = None, file_bytes: int = 256 << 20) -> None:
    """Write a record for every page (page_id, url, html) as gzipped WARC files
    of about ``file_bytes`` at most.

    Of equal payloads, the page with the smallest id becomes a response and
    the others revisits that refer to it.  A null html is an empty payload; a
    null url is left out of its record.  Without ``time_column`` all records
    carry the same crawl time.  The folder's manifest lists the archives of
    finished tasks; readers go by it, so files of lost ones do not count.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    own = pages.select(
        "page_id", F.coalesce("html", F.lit("")).alias("html"), base32_sha1(payload).alias("digest"),
        F.translate(F.regexp_replace("url", "[\r\n]+", "%0A"), "\0", "").alias("url"),
        (F.coalesce(F.date_format(time_column, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit(CRAWLED_AT)) if time_column else F.lit(CRAWLED_AT)).alias("at"))
    first = written(own.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first_payloads")
    sent = own.join(first, "digest", "left")
    revisit = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("page_id")), F.lit("\r\nWARC-Date: "), F.col("at"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
            name(F.col("first_id")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        file, done = None, []
        for batch in batches:
            for value in batch.column(0):
                member = gzip.compress(value.as_py().encode() + END.encode(), 6, mtime=0)
                if file is None or file.tell() + len(member) > file_bytes:
                    if file:
                        file.close()
                    done.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(f"{root}/archives", recursive=True)
                    file = store.open_output_stream(f"{root}/archives/{done[-1]}", compression=None)
                file.write(member)
        if file:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["archive"])

    sent.select(record.alias("value")).mapInArrow(write, "archive string").write.parquet(f"{folder}/manifest")


def url_key(url: str) -> str:
    """The host's names from the last to the first, then path and query, in lower case."""
    try:
        parts = urlsplit(url.lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().rstrip(b"\r\n").decode():
        key, _, value = line.partition(":")
        found[key.lower()] = value.strip()
    return found


def read_members(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and unpacked content of every gzip member of a stream."""
    at, data = 0, stream.read(1 << 20)
    while data:
        member, parts, size = zlib.decompressobj(31), [], 0
        while not member.eof:
            if not data:
                raise ValueError(f"the record at {at} is cut off")
            parts.append(member.decompress(data))
            size += len(data) - len(member.unused_data)
            data = member.unused_data or stream.read(1 << 20)
        yield at, b"".join(parts)
        at += size


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Record headers, HTTP headers and payload of one record."""
    stream = io.BytesIO(member)
    stream.readline()
    headers = _headers(stream)
    end = stream.tell() + int(headers["content-length"])
    http = _headers(stream)
    payload = stream.read(end - stream.tell())
    if stream.read() != END.encode():
        raise ValueError(f"record {headers.get('warc-record-id')} does not end where its length says")
    return headers, http, payload


def _entry(at: int, headers: dict, http: dict, payload: bytes, archive: str) -> tuple:
    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{archive}: payload at {at} differs from its digest")
    number = lambda name: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
    url = headers.get("warc-target-uri")
    return (url_key(url or ""), headers["warc-date"], number("warc-record-id"), kind, number("warc-refers-to"),
            int(http["content-length"]), digest, url, archive, at)


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The index entries of every archive, each archive's in order and numbered by ``place``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/archives/{name}", compression=None) as stream:
                    entries = sorted(_entry(at, *read_record(member), name) for at, member in read_members(stream))
                for at in range(0, len(entries), 10_000):
                    part = entries[at : at + 10_000]
                    columns = [*map(list, zip(*part)), list(range(at, at + len(part)))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    text, number = pa.string(), pa.int64()
    fields = pa.schema([(c.split()[0], number if c.split()[1] == "long" else text) for c in f"{INDEX}, place long".split(", ")])
    archives = spark.read.schema("archive string").parquet(f"{folder}/manifest")
    return archives.repartition(max(1, archives.count())).mapInArrow(run, f"{INDEX}, place long")


def merged(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: yields (run, place) in the order of their items.

    A tree over the runs keeps the loser of each match at its node.  Taking
    the winner replays only the matches on its way up.  Equal items come in
    the order of their runs.
    """
    k = len(runs)
    places = [0] * k

    def beats(a: int, b: int) -> bool:
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b]) and (places[a] < len(runs[a]) or a < b)
        x, y = runs[a][places[a]], runs[b][places[b]]
        return x < y or (x == y and a < b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k > 1 else 0
    while k and places[best] < len(runs[best]):
        yield best, places[best]
        places[best] += 1
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_index(runs: DataFrame, entries_per_range: int = 100_000) -> DataFrame:
    """Merge runs of index entries into one index ordered by URL key, time and page.

    Ranges are cut by all three, so one address with very many captures is
    shared by several tasks.  Read in the order of its partitions, the result
    is in order throughout.
    """
    runs = written(runs, "index_runs")
    ranges = max(1, -(-runs.count() // entries_per_range))
    names = runs.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by([("archive", "ascending"), ("place", "ascending")])
        keys = list(zip(*(table.column(c).to_pylist() for c in names[:3])))
        archives = table.column("archive").to_pylist()
        starts = [i for i, a in enumerate(archives) if i == 0 or a != archives[i - 1]]
        order = [starts[r] + p for r, p in merged([keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])])]
        yield from table.take(order).drop_columns("place").to_batches(max_chunksize=10_000)

    return runs.repartitionByRange(ranges, *names[:3]).mapInArrow(merge, INDEX)


def archived(pages: DataFrame, time_column: str | None = None) -> DataFrame:
    """Write all pages into new archives in the shared folder, read those
    back, and return their merged index: one row per page."""
    folder = run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, time_column)
    return capture_index(index_runs(pages.sparkSession, folder))
