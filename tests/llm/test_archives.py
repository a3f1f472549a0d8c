"""WARC archives: round trips, revisits and the merged index."""

import base64
import gzip
import hashlib
import random

from flightlake.llm import archives
from flightlake.session import run_folder

SCHEMA = "page_id long, url string, html string, archive string"
# Pages made up for the test; the extra column has the name of a result column.
PAGES = [(5, "http://www.B.example/x?q=1", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "x"), (2, "http://b.example/x?q=1", "same", None),
         (9, "https://a.example", "same", None), (3, None, None, None), (4, "", "", None), (7, "http://[bad/", "same", None),
         (8, "http://a.example/\r\nHost: x", "long " * 50000, None)]


def test_every_page_comes_back(spark):
    found = {r.page_id: r for r in archives.archived(spark.createDataFrame(PAGES, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        first = min(p for p, _, h, _ in PAGES if (h or "") == (html or ""))
        r = found[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", first))


def test_one_record_can_be_read_at_its_offset(spark):
    folder = run_folder(spark, "archives_test")
    archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), folder, file_bytes=700)
    html = {p: h or "" for p, _, h, _ in PAGES}
    entries = archives.index_runs(spark, folder).collect()
    assert len(entries) == len(PAGES) and 1 < len({e.archive for e in entries}) < len(PAGES)
    for entry in entries:
        with open(f"{folder.removeprefix('file://')}/archives/{entry.archive}", "rb") as f:
            f.seek(entry.offset)
            _, member = next(archives.read_members(f))
        assert member.startswith(b"WARC/1.1\r\n")
        headers, _, payload = archives.read_record(member)
        assert headers["warc-record-id"] == f"<urn:page:{entry.page_id}>"
        assert payload.decode() == (html[entry.page_id] if entry.record_type == "response" else "")
    whole = gzip.open(f"{folder.removeprefix('file://')}/archives/{entries[0].archive}").read()
    assert whole.count(b"WARC/1.1\r\nWARC-Type") == sum(e.archive == entries[0].archive for e in entries)


def test_index_is_in_order_across_tasks(spark):
    r = random.Random(4)  # one address has most captures
    rows = [(i, "http://hot.example/" if r.random() < 0.7 else f"http://h{r.randrange(50)}.example/{i}", str(i), None) for i in range(900)]
    folder = run_folder(spark, "archives_test")
    archives.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(6), folder)
    index = archives.capture_index(archives.index_runs(spark, folder), entries_per_range=100)
    keys = [(e.url_key, e.captured_at, e.page_id) for e in index.collect()]
    assert keys == sorted(keys) and len(keys) == 900
    assert index.rdd.getNumPartitions() == 9


def test_merge_equals_a_sort():
    r = random.Random(1)
    for k in range(9):
        runs = [sorted(r.randrange(20) for _ in range(r.randrange(12))) for _ in range(k)]
        found = list(archives.merged(runs))
        assert [runs[a][b] for a, b in found] == sorted(x for run in runs for x in run)
        assert found == sorted(found, key=lambda p: (runs[p[0]][p[1]], p))


def test_no_pages(spark):
    assert archives.archived(spark.createDataFrame([], SCHEMA)).collect() == []
