"""Exact ranked search for given queries, with ball trees over sparse term vectors.

A document is a vector with one value per query term that it holds, and its score
for a query is the sum of the values of the query's terms: an inner product with
a vector of ones.  Tasks build ball trees over the vectors of a few thousand
documents at a time.  No document of a ball can score more than the ball's centre
plus the radius times the length of the query vector (both per group of terms), so a search opens balls
from the highest bound down and stops at the first that cannot reach the hits it
has.  Bounds are rounded up; documents are scored in whole numbers.

The texts are read once, for the term counts.  Queries come in blocks of a bounded
number of terms, each searched on its own, so any number of them can be given.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.llm.textbytes import LOWER, byte_class, text_chunks, word_hashes, word_spans
from freightdesk.session import reliable_checkpoint

HITS = 50
#: Query terms, repeats included, that are searched at a time.
BLOCK_TERMS = 50_000
#: Documents in one tree and, at most, in one leaf; groups of terms with a radius of their own.
TREE, LEAF, GROUPS = 4096, 16, 4096
#: How often the two halves of a ball are dealt anew around their centres.
REFINED = 3
#: Relative excess of every bound over its computed value; double precision errs by far less.
SAFETY = 1e-6

TERM_BYTES = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per term, and the first term of each text (n + 1)."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, TERM_BYTES)
    return word_hashes(data, starts, ends), first


def query_blocks(queries: DataFrame, key: str, limit: int = BLOCK_TERMS) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Queries as (key, distinct sorted term hashes), in blocks of at most ``limit`` terms or one longer query."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            hashes, first = term_hashes(data, offsets)
            packed = pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), packed], ["key", "terms"])

    block: list[tuple[str, np.ndarray]] = []
    held = 0
    rows = queries.select(F.col(key).cast("string").alias("key"), "text").distinct().mapInArrow(terms, "key string, terms binary")
    for row in rows.toLocalIterator():
        own = np.frombuffer(row["terms"], np.uint64)
        if block and held + len(own) > limit:
            yield block
            block, held = [], 0
        if len(own):
            block.append((row["key"], own))
            held += len(own)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_terms, and how often each term of ``vocabulary`` (sorted hashes) occurs, as numbers and counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows, data, offsets in text_chunks(batches):
            hashes, first = term_hashes(data, offsets)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            at = np.flatnonzero(known[place] == hashes)
            owner = np.searchsorted(first, at, side="right") - 1
            pairs, counts = np.unique(owner * len(known) + place[at], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(ends, pa.array(pairs % len(known), pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())),
            ], ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class BallTree:
    """Balls within balls over sparse whole-number vectors, given as rows of (terms, values) between ``ends``.

    A ball has one centre and a radius for each of up to ``groups`` groups of terms, so
    that only the groups a query touches widen its bound.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int, leaf: int = LEAF, groups: int = GROUPS) -> None:
        self.ends, self.terms, self.values, self.size, self.leaf = ends, terms, values, size, leaf
        self.groups = min(groups, size)
        self.group = np.arange(size) * self.groups // size
        self.squares = self._sums(values.astype(np.float64) ** 2, ends)
        self.balls: list[tuple[np.ndarray, np.ndarray]] = []  # centres and radii
        self.parts: list[tuple[int, int] | np.ndarray] = []  # two balls, or the rows of a leaf
        self._build(np.arange(len(ends) - 1))
        self.centres = np.empty((size, len(self.balls)))
        self.radii = np.empty((self.groups, len(self.balls)))
        for ball, (centre, radii) in enumerate(self.balls):
            self.centres[:, ball], self.radii[:, ball] = centre, radii
        self.balls.clear()

    @staticmethod
    def _sums(entries: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, entries.dtype), np.cumsum(entries)])
        return total[ends[1:]] - total[ends[:-1]]

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of ``rows``, and the ends of each row among them."""
        sizes = self.ends[rows + 1] - self.ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.arange(ends[-1]) + np.repeat(self.ends[rows] - ends[:-1], sizes), ends

    def _radii(self, terms: np.ndarray, values: np.ndarray, ends: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Per group of terms, the greatest distance of a row from ``centre``, rounded up."""
        n = len(ends) - 1
        place = np.repeat(np.arange(n), np.diff(ends)) * self.groups + self.group[terms]  # ascending
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        group = place[begins] % self.groups
        own = centre[terms]
        centres = np.bincount(self.group, centre**2, self.groups)
        # Rows without terms of a group lie as far from its centre as the centre from zero.
        furthest = np.where(np.bincount(group, minlength=self.groups) < n, 0.0, -centres)
        if len(begins):
            np.maximum.at(furthest, group, np.add.reduceat((values - own) ** 2 - own**2, begins))
        return np.sqrt(np.maximum(furthest + centres, 0) + SAFETY**2 * (centres + np.bincount(self.group[terms], values**2, self.groups)))

    def _build(self, rows: np.ndarray) -> int:
        at, ends = self._entries(rows)
        terms, values = self.terms[at], self.values[at].astype(np.float64)
        centre = np.bincount(terms, values, self.size) / len(rows)
        ball = len(self.parts)
        self.balls.append((centre, self._radii(terms, values, ends, centre)))
        self.parts.append(rows)
        if len(rows) > self.leaf:
            def distances(point: np.ndarray) -> np.ndarray:
                return self.squares[rows] - 2 * self._sums(values * point[terms], ends) + point @ point

            # Halves by which of two centres is nearer, always of equal size, also among copies.
            one = self._dense(rows[distances(centre).argmax()])
            other = self._dense(rows[distances(one).argmax()])
            half = len(rows) // 2
            for _ in range(REFINED):
                order = np.argsort(distances(one) - distances(other), kind="stable")
                first = np.zeros(len(rows), bool)
                first[order[:half]] = True
                mine = np.repeat(first, np.diff(ends))
                one = np.bincount(terms[mine], values[mine], self.size) / half
                other = np.bincount(terms[~mine], values[~mine], self.size) / (len(rows) - half)
            self.parts[ball] = self._build(rows[first]), self._build(rows[~first])
        return ball

    def _dense(self, row: int) -> np.ndarray:
        own = slice(self.ends[row], self.ends[row + 1])
        return np.bincount(self.terms[own], self.values[own], self.size)

    def search(self, query: np.ndarray, floor: tuple[int, int], hits: list[tuple[int, int]], ids: np.ndarray, most: int) -> int:
        """Add the best rows for the terms ``query`` to ``hits``, a heap of (score, -id); returns the number scored.

        ``floor`` is what a hit must exceed while the heap has room.
        """
        touched, terms = np.unique(self.group[query], return_counts=True)
        reach = np.sqrt(terms) @ self.radii[touched]
        bounds = (self.centres[query].sum(axis=0) + reach) * (1 + SAFETY) + 1
        wanted = np.zeros(self.size, np.int64)
        wanted[query] = 1
        queue, scored = [(-bounds[0], 0)], 0
        while queue:
            bound, ball = heapq.heappop(queue)
            if -bound < (hits[0] if len(hits) == most else floor)[0]:
                break
            part = self.parts[ball]
            if isinstance(part, tuple):
                for inner in part:
                    heapq.heappush(queue, (-bounds[inner], inner))
                continue
            at, ends = self._entries(part)
            scores = self._sums(self.values[at] * wanted[self.terms[at]], ends)
            scored += len(part)
            least = (hits[0] if len(hits) == most else floor)[0]
            for k in np.flatnonzero(scores >= least):
                found = (int(scores[k]), -int(ids[part[k]]))
                if len(hits) < most:
                    if found > floor:
                        heapq.heappush(hits, found)
                elif found > hits[0]:
                    heapq.heapreplace(hits, found)
        return scored


def search_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", hits: int = HITS) -> DataFrame:
    """The ``hits`` best documents of ``docs`` (doc_id, text) for each of ``queries`` (key, text): key, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  Rare terms weigh more, repeats and terms of long documents less.
    Only scores above 0 count; equal ones rank by doc_id.  Queries without terms find
    nothing, repeated ones are searched once, and documents without an id are not
    found, though they count in the statistics.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "key string, doc_id long, score long")
    for block in query_blocks(queries, key):
        found = found.unionByName(_search_block(docs, block, hits))
    best_first = Window.partitionBy("key").orderBy(F.desc("score"), "doc_id")
    # Every tree may send its best; groups of tasks are thinned out before a query's hits meet.
    few = found.withColumn("_group", F.spark_partition_id() % 64)
    thinned = few.withColumn("_nth", F.row_number().over(Window.partitionBy("key", "_group").orderBy(F.desc("score"), "doc_id"))).where(F.col("_nth") <= hits)
    ranked = thinned.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= hits)
    return ranked.select(F.col("key").cast(queries.schema[key].dataType).alias(key), "rank", "doc_id", "score")


def _search_block(docs: DataFrame, block: list[tuple[str, np.ndarray]], most: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    counted = reliable_checkpoint(count_terms(docs, vocabulary))
    n_docs, n_terms = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per query term
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((weights, [(key, np.searchsorted(vocabulary, terms)) for key, terms in block]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in queries]
        for rows in _grouped(batches, TREE):
            ids, lengths, terms, counts = (c.combine_chunks() for c in rows.columns)
            ends = terms.offsets.to_numpy().astype(np.int64)
            terms, counts = terms.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            size = 50 + 50 * lengths.to_numpy() * n_docs // n_terms
            values = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(size, np.diff(ends))))
            # Trees only have the terms that occur in them, so that balls stay small.
            own, numbers = np.unique(terms, return_inverse=True)
            tree = BallTree(ends, numbers, values, len(own))
            for heap, (_, query) in zip(heaps, queries):
                place = np.minimum(np.searchsorted(own, query), len(own) - 1)
                held = place[own[place] == query]
                if len(held):
                    tree.search(held, (1, -(1 << 63)), heap, ids.to_numpy(), most)
        found = [(key, -other, score) for heap, (key, _) in zip(heaps, queries) for score, other in heap]
        keys, doc_ids, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())], ["key", "doc_id", "score"]
        )

    some = counted.where("doc_id is not null and size(terms) > 0")
    return some.mapInArrow(run, "key string, doc_id long, score long")


def _grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``size`` rows, the last one smaller."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while batch.num_rows:
            taken = batch.slice(0, size - rows)
            held.append(taken)
            rows += taken.num_rows
            batch = batch.slice(taken.num_rows)
            if rows == size:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents nearest to each benchmark item in wording."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(docs, items)
