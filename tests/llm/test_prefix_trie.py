"""The prefix trie against one built turn by turn in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from freightdesk.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(rows, silent=()):
    """Rows of the report, node by node."""
    paths = {c: [] for c in silent}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), set()).add(conv)
    children, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves[node] = leaves.get(node, 0) or 1
        saved[node] = saved.get(node, 0) + own
        if node:
            up = node[:-1]
            children[up] = children.get(up, 0) + 1
            leaves[up] = leaves.get(up, 0) + leaves[node]
            saved[up] = saved.get(up, 0) + saved[node]
    return sorted((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children.get(node, 0), leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node)).encode()).hexdigest(),
    ) for node, convs in members.items())


def report(spark, rows, silent=None):
    ids = None if silent is None else spark.createDataFrame([(c,) for c in silent], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("a column of the user"))
    return sorted(tuple(r) for r in prefix_trie.trie_report(turns.repartition(4), ids).collect())


@pytest.mark.parametrize("length", [4, 90], ids=["shallow", "three levels of bands"])
def test_every_node_equals_the_plain_trie(spark, length):
    rng = random.Random(length)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, length)):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", "same words here" if rng.random() < 0.97 else f"other {rng.randint(0, 2)}"))
    rows += [(100, None, None, None), (100, 0, "user", "same words here"), (101, 0, "user", ""), (102, 0, None, ""), (102, 0, None, "")]
    assert report(spark, rows, [100, 300, 200]) == plain_trie(rows, [100, 300, 200])


def test_no_conversations(spark):
    assert report(spark, []) == []
    assert report(spark, [], [5]) == plain_trie([], [5])


def test_a_popular_end_is_digested_in_pieces(spark):
    ends = spark.range(50_000).select(F.struct(F.lit(1).cast("long").alias("a"), F.lit(2).cast("long").alias("b")).alias("node"), F.col("id").alias("conv_id"))
    want = hashlib.sha256(",".join(map(str, range(50_000))).encode()).hexdigest()
    assert [r["ends_sha256"] for r in prefix_trie.id_digests(ends).collect()] == [want]
