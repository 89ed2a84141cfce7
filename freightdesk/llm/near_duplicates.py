"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets decide.

1. One pass over the texts gives each document the size and digest of its
   shingle set, and the band values of its MinHash signature.  Documents with
   the same digest are one class and go on as its lowest id.
2. Classes that share a band value are tied into families, the connected
   candidates.  Only members of families have their texts read again.
3. Within a family, full sets are compared in blocks of bounded size: every
   block with itself and with every other, each pair of blocks in a task of its
   own.  A task reports which members belong together, never all pairs.
4. The components of those links are the groups of near duplicates.

A signature has ``ROWS * BANDS`` coordinates.  Two documents at the similarity
of 0.8 share no band with a probability of (1 - 0.8**8)**72, about 2 in a
million; more similar ones are safer still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from freightdesk.llm.graph import connected_components, with_lowest
from freightdesk.llm.textbytes import LOWER, byte_class, mix64, text_chunks, with_text_columns, word_hashes, word_spans
from freightdesk.session import reliable_checkpoint

ROWS, BANDS = 8, 72
#: Size of the circle that the second permutation shuffles.
CIRCLE = 1 << 20
WORD_BYTES = byte_class([(0x09, 0x0D), (0x20, 0x20)])
BLOCK_SETS, BLOCK_SHINGLES = 2000, 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, one of none has none."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    words = word_hashes(data, starts, ends)
    key = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        key = mix64(key + words[k : k + len(key)])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= size:
            yield np.unique(key[a : b - size + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for k in range(a, b):
                short = mix64(short + words[k : k + 1])
            yield short
        else:
            yield np.empty(0, np.uint64)


def set_digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set of shingles."""
    parts = mix64(shingles), mix64(shingles ^ np.uint64(0x5851F42D4C957F2D))
    return tuple(int(p.sum(dtype=np.uint64).astype(np.int64)) for p in parts)


class CirculantMinHash:
    """All signature coordinates from two permutations.

    The first permutation scatters the shingles over a circle of positions.  The second
    gives each position a rank; coordinate k of a signature is the lowest rank
    among the set's positions after the circle has been turned by k.  So the
    coordinates of one shingle lie next to each other in memory.
    """

    def __init__(self, seed: int = 11) -> None:
        ranks = np.random.default_rng(seed).permutation(CIRCLE).astype(np.uint32)
        self.turned = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: ROWS * BANDS]]), ROWS * BANDS)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit value per band; equal values mean equal coordinates."""
        places = mix64(shingles + np.uint64(0x632BE59BD9B4E019)) % np.uint64(CIRCLE)
        lowest = np.full(ROWS * BANDS, CIRCLE, np.uint32)
        for at in range(0, len(places), 128):
            np.minimum(lowest, self.turned[places[at : at + 128]].min(axis=0), out=lowest)
        rows = lowest.reshape(BANDS, ROWS).astype(np.uint64)
        value = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            value = mix64(value + rows[:, k] + np.uint64(k))
        return value.view(np.int64)


def _signatures(size: int):
    hasher: list[CirculantMinHash] = []

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        if not hasher:
            hasher.append(CirculantMinHash())
        counts, digests, bands = [], [], []
        for shingles in shingle_sets(data, offsets, size):
            counts.append(len(shingles))
            digests.append(set_digest(shingles))
            bands.append(hasher[0].bands(shingles) if len(shingles) else None)
        flat = np.concatenate([b for b in bands if b is not None] or [np.empty(0, np.int64)])
        ends = np.cumsum([0] + [0 if b is None else BANDS for b in bands])
        return [
            pa.array(counts, pa.int64()),
            pa.array([d[0] for d in digests], pa.int64()),
            pa.array([d[1] for d in digests], pa.int64()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
        ]

    return compute


def _linked(sets: list[np.ndarray], ours: np.ndarray, theirs: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``ours`` (rows) and ``theirs`` (columns) are similar enough, by exact set sizes."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set adds to no intersection
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    common = np.zeros((len(ours), len(theirs)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table[ours] @ table[theirs].T
    union = sizes[ours][:, None] + sizes[theirs][None] - common
    return (100 * common >= percent * union) & (union > 0)


def _together(linked: np.ndarray, ours: np.ndarray, theirs: np.ndarray, n: int) -> np.ndarray:
    """The lowest member that each of n members is tied to through ``linked``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        if linked.any():
            np.minimum.at(label, ours, np.where(linked, label[theirs][None], n).min(axis=1))
            np.minimum.at(label, theirs, np.where(linked, label[ours][:, None], n).min(axis=0))
        label = label[label]
        if (label == before).all():
            return label


def _compare_blocks(percent: int):
    """Stream rows sorted by (family, first, second), and report who belongs together in each pair of blocks."""

    def resolve(rows: list[tuple]) -> tuple[list[int], list[int]]:
        ids, blocks, raw = zip(*rows)
        sets, blocks = [np.frombuffer(r, np.uint64) for r in raw], np.array(blocks)
        everyone = np.arange(len(ids))
        ours, theirs = (everyone, everyone) if blocks.min() == blocks.max() else (
            everyone[blocks == blocks.min()], everyone[blocks == blocks.max()],
        )
        label = _together(_linked(sets, ours, theirs, percent), ours, theirs, len(ids))
        moved = np.flatnonzero(label != everyone)
        return [ids[k] for k in moved], [ids[label[k]] for k in moved]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        a: list[int] = []
        b: list[int] = []
        for batch in batches:
            for family, first, second, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, first, second) != key:
                    if len(rows) > 1:
                        found = resolve(rows)
                        a += found[0]
                        b += found[1]
                    key, rows = (family, first, second), []
                rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            a, b = [], []
        if len(rows) > 1:
            a, b = resolve(rows)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) links between class representatives that connect every group of near duplicates."""
    banded = classes.select(F.col("representative").alias("a"), F.explode("bands").alias("band"))
    ties = with_lowest(banded, "band", "a", "b").select("a", "b").where("a <> b").distinct()
    families = connected_components(ties)
    members = reliable_checkpoint(
        classes.drop("bands").join(families, F.col("representative") == F.col("node")).drop("node")
    )
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = members.groupBy("component").agg(parts.cast("int").alias("parts"))
    placed = members.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("representative"), F.col("parts")).cast("int")
    )

    def full_sets(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        sets = list(shingle_sets(data, offsets, size))
        wanted = zip(*(rows.column(rows.schema.get_field_index(c)).to_pylist() for c in ("digest_a", "digest_b")))
        # Another row may carry the same id with another text.
        return [pa.array([s.tobytes() if set_digest(s) == w else None for s, w in zip(sets, wanted)], pa.binary())]

    texts = docs.select(F.col("doc_id").alias("representative"), "text").join(placed.hint("shuffle_hash"), "representative")
    full = with_text_columns(texts, [StructField("shingles", BinaryType())], full_sets, keep_text=False).where("shingles is not null")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = (
        full.select("component", "representative", "block", "shingles", other.alias("other"))
        .select(
            "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
            "representative", "block", "shingles",
        )
        .repartition("component", "first", "second").sortWithinPartitions("component", "first", "second", "representative")
    )
    return paired.mapInArrow(_compare_blocks(percent), StructType([StructField("a", LongType()), StructField("b", LongType())]))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when ``percent`` or more of the union of their
    shingle sets is common to both.  ``component_id`` is the lowest doc_id that
    links reach, and only that document is kept.  Documents without words link
    to nothing.  Rows that repeat a doc_id get a row each; rows without a doc_id
    link to nothing and are kept, with a null component.
    """
    fields = [StructField(c, LongType()) for c in ("n_shingles", "digest_a", "digest_b")]
    signed = reliable_checkpoint(
        with_text_columns(
            docs.select("doc_id", "text"), [*fields, StructField("bands", ArrayType(LongType()))],
            _signatures(shingle_words), keep_text=False,
        )
    )
    classes = (
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest_a", "digest_b", "n_shingles")
        .agg(F.min("doc_id").alias("representative"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
    )
    classes = reliable_checkpoint(classes)
    groups = connected_components(_links(docs, classes.drop("copies"), shingle_words, percent))
    moved = (
        classes.drop("bands").join(groups, F.col("representative") == F.col("node"), "left")
        .where("copies > 1 or component <> representative")
        .select("digest_a", "digest_b", F.coalesce("component", "representative").alias("component"))
    )
    found = signed.drop("bands").join(moved, ["digest_a", "digest_b"], "left")
    # The join may have reached a row without an id, which belongs to no group.
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=4)
