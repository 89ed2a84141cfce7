"""Vectorised text features over Arrow buffers: words, hashes and byte n-grams without Python strings.

Texts reach Python workers as Arrow string columns, whose UTF-8 bytes lie in
one buffer.  The helpers here work on that buffer with numpy, a few megabytes
at a time, so memory stays bounded whatever the batch size, and a very long
text simply forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 2 << 20

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


#: Lower-cases A-Z and leaves every other byte alone.
LOWER = _lowered()

_BYTE_KEYS = mix64((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A 256-entry table that is False for the bytes in ``ranges`` (separators) and True for the rest."""
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = False
    return table


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in chunks of about ``limit`` text bytes: (rows, their UTF-8 bytes, n + 1 offsets). Null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield (
                batch.slice(start, end - start),
                data[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as maximal runs of ``word_bytes`` inside each text: starts, ends, and the first word of each text (n + 1)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1]] = False  # a word never continues from the text before
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; equal words have equal hashes in every chunk."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    position_keys = mix64((np.arange(int(lengths.max()), dtype=np.uint64) + np.uint64(1)) * _MIX_2) | np.uint64(1)
    terms = _BYTE_KEYS[data[within + np.repeat(starts, lengths)]] * position_keys[within]
    return mix64(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def gram_codes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A ``bits``-bit bucket for the ``size`` bytes that start at each position (shorter by size - 1)."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    key = np.zeros(n, dtype=np.uint32)
    for k in range(size):
        key = key * np.uint32(0x01000193) + data[k : k + n]
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def gram_sums(codes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the summed ``weights[bucket]`` of its n-grams (one column per classifier) and their number.

    N-grams that would reach into the next text do not count.
    """
    first = np.minimum(offsets[:-1], len(codes))
    last = np.minimum(np.maximum(offsets[1:] - size + 1, first), len(codes))
    sums = np.zeros((len(first), weights.shape[1]))
    total = np.zeros(len(codes) + 1)
    for k in range(weights.shape[1]):
        np.cumsum(np.ascontiguousarray(weights[:, k])[codes], out=total[1:], dtype=np.float64)
        sums[:, k] = total[last] - total[first]
    return sums, last - first


def with_text_columns(
    docs: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list[pa.Array]],
    keep_text: bool = True,
    text: str = "text",
) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from each chunk of texts, in one narrow pass.

    Columns of ``docs`` that have a new column's name are replaced.
    """
    names = {f.name for f in fields}
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in names])
    kept = [f for f in docs.schema.fields if keep_text or f.name != text]
    columns = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, text):
            arrays = [rows.column(rows.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays + compute(rows, data, offsets), columns + [f.name for f in fields])

    return docs.mapInArrow(run, StructType(kept + fields))
