"""Packing documents into training sequences, shortest pack first, over the histogram of lengths.

Only the histogram is planned over, and it has at most ``capacity`` lengths
however many documents there are.  Lengths are placed longest first, each time
into the emptiest packs; packs filled alike are handled as one pattern with a
count.  Pieces then find their place by their rank among pieces of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightdesk.llm.tokens import encoded_chunks, shared_definition
from freightdesk.session import reliable_checkpoint

CAPACITY = 4096


class Placement(NamedTuple):
    """Pieces of one length from ``rank`` on go, ``per_pack`` at a time, into packs from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    per_pack: int
    sequence: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Where the pieces of each length go, given how many there are of each."""
    placements: list[Placement] = []
    open_packs: list[tuple[int, int, int]] = []  # tokens held, first sequence, number of packs
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                held, first, packs = heapq.heappop(open_packs)
                used = min(packs, left)
                placements.append(Placement(length, rank, 1, first, held))
                if used < packs:
                    heapq.heappush(open_packs, (held, first + used, packs - used))
                heapq.heappush(open_packs, (held + length, first, used))
                rank, left = rank + used, left - used
                continue
            # No pack has room, so new ones fill up with this length before another is opened.
            per_pack = capacity // length
            for size, packs in ((per_pack, left // per_pack), (left % per_pack, 1)):
                if size and packs:
                    placements.append(Placement(length, rank, size, sequences, 0))
                    heapq.heappush(open_packs, (size * length, sequences, packs))
                    sequences += packs
                    rank += size * packs
            left = 0
    return placements


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False, literal_markers: bool = False
) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens: doc_id, start, length, ids_crc32, doc_tokens[, ids].

    A document is its ids and the end-of-document id; a null text has the
    latter alone.  ``ids`` holds little-endian unsigned 32-bit integers.  Rows that
    repeat a doc_id are documents of their own.
    """
    definition = shared_definition(docs.sparkSession, tokenizer, literal_markers)
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in encoded_chunks(batches, definition.value):
            sizes = np.diff(offsets)
            pieces = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            begin = offsets[owner] + start
            raw = [memoryview(ids[a : a + n]).cast("B") for a, n in zip(begin, length)]
            columns = [
                rows.column(rows.schema.get_field_index("doc_id")).take(pa.array(owner)),
                pa.array(start), pa.array(length), pa.array([zlib.crc32(r) for r in raw], pa.int64()), pa.array(sizes[owner]),
            ]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([bytes(r) for r in raw], pa.binary())] * keep_ids, names)

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; offsets in a sequence leave no gaps.

    ``pieces`` needs ``length`` (1 to ``capacity``) and must come from storage,
    as it is read several times; columns named like the new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "_share", "_rank", "_before")
    placements = shortest_pack_first({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    table = spark.sparkContext.broadcast(np.array(sorted(placements), np.int64).reshape(-1, 5))  # bounded by the histogram

    # Ranks within a length are counted per share, so that a very common length is not ranked in one task.
    keys = [F.col(f"`{c}`") for c in pieces.columns]
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "_share").count().select(
        "length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*keys)) - 1
    ranked = shared.withColumn("_rank", within).join(starts, ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    ranked = ranked.select(*pieces.columns, "_rank")

    columns = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, per_pack, sequence, offset = table.value.T
        key = (length << 44) + first_rank
        for rows in batches:
            own = rows.column(rows.schema.get_field_index("length")).to_numpy().astype(np.int64)
            rank = rows.column(rows.schema.get_field_index("_rank")).to_numpy()
            at = np.searchsorted(key, (own << 44) + rank, side="right") - 1
            nth = rank - first_rank[at]
            new = [pa.array(sequence[at] + nth // per_pack[at]), pa.array(offset[at] + nth % per_pack[at] * own)]
            yield pa.RecordBatch.from_arrays(rows.columns[:-1] + new, columns)

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType([*pieces.schema.fields, *added]))


def pack_documents(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json", keep_ids: bool = False, literal_markers: bool = False
) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in their sequences; with ``keep_ids``, with their token ids."""
    return pack_pieces(reliable_checkpoint(token_pieces(docs, tokenizer, keep_ids=keep_ids, literal_markers=literal_markers)))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
