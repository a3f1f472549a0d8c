"""A prefix trie over conversations: which beginnings they share, and what sharing them saves.

A node stands for one sequence of first turns (role and text).  It is named by
a hash of the whole sequence, so conversations meet in it without being sorted
by text.  Sums over subtrees are rolled up by bands of depth: within a band of
fixed height every node adds to its ancestors there, and the completed totals
of the band's roots then go on to the band above.  The band roots form a trie
of their own, BAND times as low, so deep conversations take few rounds, and no
node is copied more than BAND times in one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flightlake.session import written

BAND = 32
PRIME, FACTOR = (1 << 127) - 1, 0x5851F42D4C957F2D14057B7EF767814F
ID_RANGE = 4096
STEP = "part int, conv_id long, depth long, key binary, parent binary, chars long, last boolean"


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and chain the turns of sorted (conv_id, turn digest, chars) rows of
    one task.  A conversation begins with a row without digest; one that began
    in an earlier task goes on from 0 here, until ``_continued`` sees to it."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    current, depth, value, held = None, 0, 0, None
    for batch in batches:
        rows = [] if held is None else [held]
        for conv_id, digest, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is None:
                depth, before, value = 0, 0, 1
            else:
                if conv_id != current:
                    depth, value = 0, 0
                before, value = value, (value * FACTOR + int.from_bytes(digest, "big")) % PRIME
                depth += 1
            if rows and conv_id != current:
                rows[-1][-1] = True
            current = conv_id
            rows.append([part, conv_id, depth, _bytes(value), _bytes(before), chars, False])
        if rows:
            held = rows.pop()
            yield _steps(rows)
    if held is not None:
        held[-1] = True
        yield _steps([held])


def _steps(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in STEP.split(", ")])


def _continued(steps: DataFrame) -> DataFrame:
    """Carry depth and hash over from task to task, for conversations that several tasks share.

    Only the last conversation of a task can go on in the next one, so the
    list of what to carry over is no longer than that of the tasks.
    """
    ends = steps.where("last").select("part", "conv_id", "depth", "key")
    shared = ends.groupBy("conv_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_list(F.struct("part", "depth", "key"))).alias("parts"))
    carried = {}
    for conv_id, parts in shared.where("n > 1").select("conv_id", "parts").collect():
        depth, value = parts[0]["depth"], int.from_bytes(parts[0]["key"], "big")
        for part in parts[1:]:
            carried[part["part"], conv_id] = depth, value, part is parts[-1]
            depth, value = depth + part["depth"], (value * pow(FACTOR, part["depth"], PRIME) + int.from_bytes(part["key"], "big")) % PRIME
        carried[parts[0]["part"], conv_id] = 0, 0, False
    if not carried:
        return steps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, conv_id, depth, key, parent, chars, last in zip(*(c.to_pylist() for c in batch.columns)):
                base, value, final = carried[part, conv_id]
                if value:
                    power = pow(FACTOR, depth - 1, PRIME)
                    parent = _bytes((value * power + int.from_bytes(parent, "big")) % PRIME)
                    key = _bytes((value * power * FACTOR + int.from_bytes(key, "big")) % PRIME)
                rows.append([part, conv_id, depth + base, key, parent, chars, last and final])
            yield _steps(rows)

    spans = F.col("conv_id").isin([conv_id for _, conv_id in carried])
    return steps.where(~spans).unionByName(steps.where(spans).mapInArrow(run, STEP))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning of every conversation: (conv_id, depth, key, parent, chars, last).

    ``key`` names the sequence of its first ``depth`` turns, ``parent`` that of
    one turn less, ``chars`` counts the characters of the last of them, and
    ``last`` marks the whole conversation.  Depth 0 is the same for all.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 15)
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("place"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), digest.alias("digest"), F.char_length(text).cast("long").alias("chars"))
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    nothing = {"place": F.lit(0), "turn": F.lit(None).cast("long"), "role": F.lit(""), "digest": F.lit(None).cast("binary"), "chars": F.lit(0).cast("long")}
    order = ["conv_id", "place", "turn", "role", "digest"]
    rows = said.unionByName(ids.distinct().withColumns(nothing)).where("conv_id IS NOT NULL")
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = (rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
             .select("conv_id", "digest", "chars").mapInArrow(_chained, STEP))
    return _continued(written(steps, "conversation_steps")).drop("part")


def _rolled_up(paths: DataFrame, values: DataFrame, deepest: int, unit: int = 1) -> DataFrame:
    """Sum the values of nodes over their subtrees, at depths that ``unit`` divides.

    ``values`` are rows (conv_id, depth, n_leaves, saved_tokens), where conv_id
    is any conversation through the node.
    """
    band = unit * BAND
    sums = [F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    level = paths.where(F.col("depth") % unit == 0).select("conv_id", "depth", "key").alias("p")
    v = values.alias("v")
    numbers = ["v.conv_id", "p.depth", "v.n_leaves", "v.saved_tokens", "key"]
    if deepest >= band:
        top = F.col("v.depth") - F.col("v.depth") % band
        roots = v.join(level, (F.col("v.conv_id") == F.col("p.conv_id")) & (top == F.col("p.depth"))).select(*numbers)
        whole = _rolled_up(paths, written(roots.groupBy("key").agg(*sums).drop("key"), "band_roots"), deepest, band)
        below = whole.where("depth > 0").select("conv_id", (F.col("depth") - unit).alias("depth"), "n_leaves", "saved_tokens")
        v = values.unionByName(below).alias("v")
    of_band = lambda side: F.floor(F.col(f"{side}.depth") / band)
    ancestors = v.join(level, (F.col("v.conv_id") == F.col("p.conv_id")) & (of_band("v") == of_band("p")) & (F.col("p.depth") <= F.col("v.depth")))
    return written(ancestors.select(*numbers).groupBy("key").agg(*sums), "subtree_totals")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each key, which come in order and in parts (key, ids)."""
    current, digest = None, None
    for batch in batches:
        keys, found = [], []
        for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if key == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                keys.append(current)
                found.append(digest.hexdigest())
            current, digest = key, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def ends_digests(steps: DataFrame) -> DataFrame:
    """For every node at which conversations end, a SHA-256 of their ids, in order and joined by commas.

    Ids are first joined within ranges of ID_RANGE numbers; the joined texts of
    a node are then read one after the other, so none is held as a whole.
    """
    ranges = steps.where("last").groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return (ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
            .mapInArrow(_joined_ids, "key binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over conversations of (conv_id, turn, role, text).

    Turns are taken in the order of ``turn``, null first, those with the same
    number by role and a digest of their text.  A null role or text counts as
    empty; rows without a conv_id belong to no conversation.  ``conversations``
    may list further ids, whose conversations have no turns.  Per node:

    - conv_id, the smallest id of the conversations that begin with it; depth,
      its number of turns; and parent_conv_id, its parent's conv_id
    - n_convs, how many conversations begin with it; n_children; and n_leaves,
      the childless nodes below it, itself included
    - saved_tokens, the characters of repeated turns that its subtree stores once
    - ends_sha256, a digest of the ids of the conversations that end at it
    """
    steps = written(prefixes(turns, conversations), "conversation_prefixes")
    nodes = steps.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                     F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
    nodes = written(nodes, "trie_nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie_nodes")
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _rolled_up(steps, own, deepest).select("key", "n_leaves", "saved_tokens")
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(totals, "key").join(ends_digests(steps), "key", "left")
            .withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))).join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
