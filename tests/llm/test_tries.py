"""The conversation trie against one built in memory, over turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from flightlake.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, key string"
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in sorted(conversations.items()):
        ends[tuple(said)].append(c)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n], sha(",".join(map(str, ends[n]))))
                  for n, m in members.items())


@pytest.mark.parametrize("band", [2, 3, 32])
def test_nodes_equal_plain_ones(spark, monkeypatch, band):
    monkeypatch.setattr(tries, "BAND", band)
    r = random.Random(band)
    conversations = {c: [(r.choice("ua"), r.choice(["hi", "", "no"])) for _ in range(r.randrange(7))] for c in range(60)}
    # One conversation holds most turns and is spread over many tasks; two others begin like it.
    conversations[61] = [(r.choice("ua"), str(r.randrange(3))) for _ in range(400)]
    conversations[62], conversations[9000] = conversations[61][:150], conversations[61][:150] + [("u", "end")]
    rows = [(c, t * 2 - 5, role, text or r.choice(["", None]), "x") for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    r.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [(x[0], x[1], -1 if x[2] is None else x[2], *x[3:]) for x in tries.prefix_trie(turns, ids).collect()]
    assert sorted(found) == plain_trie(conversations)


def test_turns_without_number_come_first(spark):
    turns = [(1, None, "u", "a", ""), (1, 1, None, None, ""), (2, 5, "u", "a", ""), (2, 6, "", "", ""), (2, 6, "", "", "")]
    found = {(r.depth, r.conv_id): r.n_convs for r in tries.prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert found == {(0, 1): 2, (1, 1): 2, (2, 1): 2, (3, 2): 1}


def test_no_conversations(spark):
    assert tries.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
