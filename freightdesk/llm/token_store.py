"""A token store with directly addressable codes: any token can be read without decoding its neighbours.

Ids are split into chunks of eight bits.  Level 0 has the lowest chunk of every
id; an id with more chunks sets its continuation bit and goes on in the next
level, where it stands at the rank of that bit.  A directory of running counts
makes the rank a matter of one lookup and a few bytes.

A store is a Parquet folder.  Each row is one segment: the documents in it,
their lengths, and the codes of their ids as one binary value.  Rows of a part
(one task's share, in ascending order) follow each other by ``start``.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightdesk.llm.tokens import encoded_chunks, shared_definition
from freightdesk.session import scratch_folder

MAGIC = b"DAC1"
#: Continuation bits that each entry of a rank directory covers.
STRIDE = 512


class AddressableCodes:
    """Reads ids from the bytes that ``pack`` makes: MAGIC, levels, then per level count, chunks, bits and directory."""

    def __init__(self, data: bytes) -> None:
        magic, levels = struct.unpack_from("<4sI", data)
        if magic != MAGIC:
            raise ValueError("these bytes are no addressable codes")
        at = 8
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for _ in range(levels):
            (count,) = struct.unpack_from("<Q", data, at)
            at += 8
            chunks = np.frombuffer(data, np.uint8, count, at)
            bits = np.frombuffer(data, np.uint8, -(-count // 8), at + count)
            at += count + len(bits)
            ranks = np.frombuffer(data, "<u4", count // STRIDE + 1, at)
            at += ranks.nbytes
            self.levels.append((chunks, bits, ranks))

    @staticmethod
    def pack(ids: np.ndarray) -> bytes:
        rest, levels = ids.astype(np.uint64), []
        while not levels or len(rest):
            more = rest > 255
            running = np.concatenate([[0], np.cumsum(more)])
            levels += [
                struct.pack("<Q", len(rest)), (rest & np.uint64(255)).astype(np.uint8).tobytes(),
                np.packbits(more, bitorder="little").tobytes(), running[::STRIDE][: len(rest) // STRIDE + 1].astype("<u4").tobytes(),
            ]
            rest = rest[more] >> np.uint64(8)
        return b"".join([struct.pack("<4sI", MAGIC, len(levels) // 4), *levels])

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[at]) << (8 * level)
            if not bits[at >> 3] >> (at & 7) & 1:
                break
            at = self._rank(bits, ranks, at)
        return value

    @staticmethod
    def _rank(bits: np.ndarray, ranks: np.ndarray, at: int) -> int:
        """How many continuation bits are set before ``at``."""
        block = at // STRIDE
        near = int.from_bytes(bits[block * STRIDE // 8 : at // 8 + 1].tobytes(), "little")
        return int(ranks[block]) + (near & ((1 << (at % STRIDE)) - 1)).bit_count()

    def read(self, first: int, end: int) -> np.ndarray:
        """The ids from ``first`` up to ``end``."""
        values = np.zeros(max(end - first, 0), np.uint32)
        open_ids = np.arange(len(values))
        for level, (chunks, bits, ranks) in enumerate(self.levels):
            if not len(open_ids):
                break
            values[open_ids] |= chunks[first:end].astype(np.uint32) << np.uint32(8 * level)
            base = first // 8 * 8
            more = np.unpackbits(bits[first // 8 : -(-end // 8)], bitorder="little")[first - base : end - base].astype(bool)
            open_ids = open_ids[more]
            first = self._rank(bits, ranks, first)
            end = first + len(open_ids)
        return values


def write_token_store(docs: DataFrame, path: str, tokenizer: str, literal_markers: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into a new store at ``path``.

    A null text is empty, and a null doc_id comes first.  Rows that repeat a
    doc_id are all written, in the order of their texts' hashes.
    """
    definition = shared_definition(docs.sparkSession, tokenizer, literal_markers)
    names = ["part", "start", "n_tokens", "doc_ids", "lengths", "codes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for rows, ids, offsets in encoded_chunks(batches, definition.value):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int64()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([AddressableCodes.pack(ids)], pa.binary()),
                ],
                names,
            )
            start += len(ids)

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    segments = ordered.mapInArrow(run, "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary")
    segments.write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Every stored document: doc_id, start (ids in the store before it), n_tokens, ids_crc32[, ids]."""
    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(  # one row per part
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before")
    )
    names = ["part", "doc_id", "within", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in range(rows.num_rows):
                part, start, doc_ids, lengths, data = (c[row] for c in rows.columns)
                codes = AddressableCodes(data.as_py())
                sizes = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = codes.read(0, len(codes)).astype("<u4")
                own = [memoryview(ids[b - n : b]).cast("B") for b, n in zip(ends, sizes)]
                columns = [
                    pa.array(np.full(len(sizes), part.as_py())), doc_ids.values, pa.array(start.as_py() + ends - sizes),
                    pa.array(sizes), pa.array([zlib.crc32(r) for r in own], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns + [pa.array([bytes(r) for r in own], pa.binary())] * keep_ids, names)

    schema = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    read = store.select("part", "start", "doc_ids", "lengths", "codes").mapInArrow(run, schema)
    return read.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), *names[3:]
    )


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to a token store and read back from it."""
    path = os.path.join(scratch_folder(spark, "tokens"), "store")
    write_token_store(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, "byte_bpe_50k.json")
    return read_token_store(spark, path)
