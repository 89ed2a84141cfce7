"""The trie of shared conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns.  It is named by a 128-bit
fingerprint: the exclusive or of one hash per turn and place, so that those of a
whole path come from running aggregates, and a parent's from its child's.

Subtree totals are rolled up in bands of a fixed number of levels.  A node's
values go only to its ancestors in its own band.  The tops of the bands form a
trie of their own, as many times lower; it is rolled up in the same way, and each
finished top then passes its total into the band above.  So no node is multiplied
by more than a band's height, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightdesk.llm.mixing import word_count
from freightdesk.operators.ranking import with_global_row_number
from freightdesk.session import reliable_checkpoint

BAND = 8
#: Turns whose running fingerprint is worked out in one piece.
STRETCH = 1024
#: A parent with more than this share of all nodes is looked up apart; there are at most 1000.
HUB_SHARE = 1000


def _fingerprint(*parts: str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *parts).alias(name) for seed, name in ((1, "a"), (2, "b"))]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text (null: empty) and ``depth``, each turn's place from 1 by ``turn`` (null first), role and text.

    All conversations are sorted as one, so a long one needs no task of its own.
    """
    plain = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered, _ = with_global_row_number(plain, order, "_row")
    first = numbered.groupBy("conv_id").agg(F.min("_row").alias("_first"))
    return numbered.join(first, "conv_id").select("conv_id", "role", "text", (F.col("_row") - F.col("_first") + 1).alias("depth"))


def conversation_steps(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth``, ``words``, and the nodes it leads to (``node``) and from (``parent``)."""
    hashed = numbered_turns(turns).select(
        "conv_id", "depth", word_count().alias("words"), *_fingerprint("depth", "role", "text"),
        F.call_function("div", F.col("depth"), F.lit(STRETCH)).alias("_stretch"),
    )
    so_far = Window.partitionBy("conv_id", "_stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = hashed.groupBy("conv_id", "_stretch").agg(F.bit_xor("a").alias("_a"), F.bit_xor("b").alias("_b"))
    before = stretches.select("conv_id", "_stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_a", "_b")])
    running = hashed.withColumns({f"_own{c}": F.bit_xor(c).over(so_far) for c in "ab"}).join(before, ["conv_id", "_stretch"])
    here = {c: F.col(f"_own{c}").bitwiseXOR(F.col(f"_{c}")) for c in "ab"}
    return running.select(
        "conv_id", "depth", "words", F.struct(*[here[c].alias(c) for c in "ab"]).alias("node"),
        F.struct(*[here[c].bitwiseXOR(F.col(c)).alias(c) for c in "ab"]).alias("parent"),
    )


def subtree_totals(paths: DataFrame, nodes: DataFrame, values: list[str], height: int = BAND) -> DataFrame:
    """(node, *values) with each value summed over the node's subtree.

    ``paths`` has (conv_id, depth, node) for every node on every path, and ``nodes`` one
    row per node with a ``conv_id`` whose path holds it.  Depths start at 0.
    """
    band = F.call_function("div", F.col("depth"), F.lit(height))
    chains = paths.groupBy("conv_id", band.alias("_band")).agg(
        F.array_sort(F.collect_list(F.struct("depth", "node")))["node"].alias("_chain")  # at most ``height`` nodes
    )
    sums = [F.sum(v).alias(v) for v in values]

    def spread(rows: DataFrame) -> DataFrame:
        """Each row's values at the node of its depth and at that node's ancestors in the band."""
        above = F.slice("_chain", F.lit(1), (F.col("depth") % height + 1).cast("int"))
        reached = rows.withColumn("_band", band).join(chains, ["conv_id", "_band"])
        return reached.select(F.explode(above).alias("node"), *values).groupBy("node").agg(*sums)

    within = reliable_checkpoint(spread(nodes.select("conv_id", "depth", *values)))
    tops = nodes.where(F.col("depth") % height == 0).select("node", "conv_id", band.alias("depth"))
    if not tops.where("depth > 0").take(1):
        return within
    top_paths = paths.where(F.col("depth") % height == 0).select("conv_id", band.alias("depth"), "node")
    finished = subtree_totals(top_paths, tops.join(within, "node"), values, height)
    passed_on = tops.where("depth > 0").join(finished, "node").withColumn("depth", F.col("depth") * height - 1)
    return reliable_checkpoint(within.unionByName(spread(passed_on)).groupBy("node").agg(*sums))


def _parents(nodes: DataFrame) -> DataFrame:
    """(node, parent_conv_id) for all nodes but the root; children of very many-branched nodes are not shuffled."""
    children = nodes.where("depth > 0").select("node", "parent")
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = nodes.count() // HUB_SHARE
    hubs = named.where(F.col("n_children") > limit).drop("n_children")
    to_hubs = children.join(F.broadcast(hubs), "parent")
    others = children.join(F.broadcast(hubs.select("parent")), "parent", "left_anti").join(named.drop("n_children"), "parent")
    return to_hubs.unionByName(others).drop("parent")


def build_trie(turns: DataFrame, silent: DataFrame | None = None, height: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    Nodes: node, conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (words that need not be stored or computed again, in the
    whole subtree).  Ends: conv_id, node.  A null role or text is empty.  ``silent``
    (conv_id) adds conversations that may have no turns; they end at the root.  Without any
    conversation there are no nodes.
    """
    steps = reliable_checkpoint(conversation_steps(turns))
    everyone = steps.select("conv_id") if silent is None else steps.select("conv_id").unionByName(silent.select("conv_id"))
    start = everyone.distinct().selectExpr(
        "conv_id", "0L AS depth", "0L AS words", "struct(0L AS a, 0L AS b) AS node", "CAST(NULL AS struct<a: bigint, b: bigint>) AS parent"
    )
    paths = reliable_checkpoint(start.unionByName(steps))
    grouped = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
    )
    children = grouped.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = reliable_checkpoint(grouped.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    }))
    totals = subtree_totals(paths, nodes, ["n_leaves", "saved_tokens"], height)
    trie = nodes.drop("n_leaves", "saved_tokens", "words", "parent").join(totals, "node").join(_parents(nodes), "node", "left")
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return trie, last


def id_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the comma-joined conversation ids that end at each node, in ascending order.

    A popular node may have very many, so ids are joined range by range, and only
    the joined stretches pass through the digest, one at a time.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            a, b, ids = (c.to_pylist() for c in rows.columns)
            begins = [k for k in range(len(ids)) if not k or (a[k], b[k]) != (a[k - 1], b[k - 1])]
            yield pa.RecordBatch.from_pylist([
                {"a": a[k], "b": b[k], "first": ids[k], "ids": ",".join(map(str, ids[k:end]))}
                for k, end in zip(begins, [*begins[1:], len(ids)])
            ], pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
        current, digest = None, hashlib.sha256()
        for rows in batches:
            done = []
            for row in rows.to_pylist():
                node = (row["a"], row["b"])
                if node == current:
                    digest.update(b",")
                else:
                    if current is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = node, hashlib.sha256()
                digest.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current, digest.hexdigest())))], schema)

    order = ["a", "b", "conv_id"]
    ranged = ends.select("node.a", "node.b", F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange(*order).sortWithinPartitions(*order)
    stretches = ranged.mapInArrow(joined, "a long, b long, first long, ids string")
    together = stretches.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    digests = together.mapInArrow(digested, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def trie_report(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """Every node with its counts and a digest of the conversations that end there."""
    trie, ends = build_trie(turns, silent)
    nothing = hashlib.sha256().hexdigest()
    return trie.join(id_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
