"""Files as they are delivered: plain text, and recorder CSV without a flight key."""

import pytest
from flightlake.session import LISTING_TASKS
from flightlake.sources.textfiles import read_lines


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    texts = {"a.txt": " x \n\n\"q\"\r\nlast", "b.txt": "".join(f"line {i}\n" for i in range(500)), "empty.txt": ""}
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_lines(spark, str(tmp_path / "in")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    found = sorted((r.source_file.rsplit("/", 1)[1], r.line_no, r.line) for r in rows)
    assert found == [("a.txt", 1, " x "), ("a.txt", 2, ""), ("a.txt", 3, '"q"'), ("a.txt", 4, "last"),
                     *(("b.txt", i + 1, f"line {i}") for i in range(500))]


def test_a_task_lists_many_folders(spark, tmp_path):
    context = spark.sparkContext
    most = 4 * context.defaultParallelism
    folders = max(40, most + 10)
    for i in range(folders):
        (tmp_path / "in" / f"name={i}").mkdir(parents=True)
        (tmp_path / "in" / f"name={i}" / "part.txt").write_text(f"line {i}\n")
    before = spark.conf.get(LISTING_TASKS)
    context.setJobGroup("listing", "read many folders")
    try:
        rows = read_lines(spark, str(tmp_path / "in")).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.line for r in rows) == sorted(f"line {i}" for i in range(folders))
    assert spark.conf.get(LISTING_TASKS) == before
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= most
