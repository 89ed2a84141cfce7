"""Document quality by co-training a text classifier and a page-metadata classifier.

The two views judge a document from different evidence: the byte n-grams of
its text, and its page metadata (source, language, length and layout).  Both
start from the labelled rows.  In each round every view labels the unlabelled
rows it is most certain of, and these pseudo-labels join the training rows of
the *other* view.  At the end each view is calibrated on labelled rows that
neither has seen, and the calibrated views are combined into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StructField

from freightdesk.llm.linear import fit_logistic, sigmoid
from freightdesk.llm.textbytes import byte_class, gram_codes, gram_sums, with_text_columns, word_hashes, word_spans

GRAM = 3
BITS = 11
NAME_BUCKETS = 64
WORD_BYTES = byte_class([(9, 13), (32, 32)])
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LAYOUT = ("bytes", "line bytes", "word bytes", "share of letters", "share of capitals", "share of blanks", "stutter")


def stutter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of a text's words that repeat the word before."""
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    words = word_hashes(data, starts, ends)
    again = np.zeros(len(words) + 1)
    again[1:-1] = np.cumsum(words[1:] == words[:-1]) if len(words) else 0
    again[-1] = again[-2] if len(words) else 0
    inner = np.minimum(first[:-1] + 1, first[1:])  # the first word of a text has none before it
    at = np.maximum(np.stack([inner, first[1:]]) - 1, 0)
    return (again[at[1]] - again[at[0]]) / np.maximum(first[1:] - inner, 1)


def text_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The share of each n-gram bucket among a text's n-grams, then its stutter: for training samples only."""
    codes = gram_codes(data, GRAM, BITS)
    rows = [np.bincount(codes[a : max(b - GRAM + 1, a)], minlength=1 << BITS) for a, b in zip(offsets[:-1], offsets[1:])]
    shares = np.array([r / max(r.sum(), 1) for r in rows], np.float32)
    return np.concatenate([shares, stutter(data, offsets)[:, None].astype(np.float32)], axis=1)


def metadata_view(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashed source and language names, then the layout figures named in ``LAYOUT``."""

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[offsets[1:]] - total[offsets[:-1]]

    size = np.maximum(offsets[1:] - offsets[:-1], 1)
    letters, blanks = count(LETTERS[data]), count(data == 32)
    lines = count(data == 10) + 1
    layout = np.stack(
        [
            np.log(size), np.log(size / lines), size / (blanks + lines),
            letters / size, count((data >= 65) & (data <= 90)) / size, blanks / size,
            stutter(data, offsets),
        ],
        axis=1,
    )
    names = np.zeros((len(size), 2 * NAME_BUCKETS))
    for at, column in enumerate(("source", "lang")):
        if column in rows.schema.names:
            for k, value in enumerate(rows.column(rows.schema.get_field_index(column)).to_pylist()):
                if value is not None:
                    bucket = sum(str(value).encode()) * 31 + len(str(value))
                    names[k, at * NAME_BUCKETS + bucket % NAME_BUCKETS] = 1
    return np.concatenate([names, layout], axis=1).astype(np.float32)


def bounded(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds within 6 of even, so that one view's extremes cannot drown the other view."""
    return np.clip(log_odds, -6.0, 6.0)


@dataclass(frozen=True)
class QualityModel:
    """Each view's weights and intercept, then the weights and intercept that combine their log-odds."""

    text: tuple[np.ndarray, float]
    metadata: tuple[np.ndarray, float]
    combine: tuple[np.ndarray, float]

    def log_odds(self, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums, counts = gram_sums(gram_codes(data, GRAM, BITS), self.text[0][:-1, None], offsets, GRAM)
        metadata = metadata_view(rows, data, offsets)
        text = sums[:, 0] / np.maximum(counts, 1) + metadata[:, -1] * self.text[0][-1] + self.text[1]
        return bounded(text), bounded(metadata @ self.metadata[0] + self.metadata[1])


def co_train(
    views: list[np.ndarray], labels: np.ndarray, rounds: int = 3, share: float = 0.1, certain: float = 0.9
) -> list[tuple[np.ndarray, float]]:
    """Fit one classifier per view; ``labels`` holds 0, 1, or -1 for unlabelled rows.

    Each round, a view hands the other the ``share`` of unlabelled rows it is
    most certain of, in each class, if it gives them at least ``certain``.
    """
    known = [labels.copy(), labels.copy()]
    fitted: list[tuple[np.ndarray, float]] = []
    for turn in range(rounds + 1):
        fitted = [fit_logistic(x[y >= 0], y[y >= 0].astype(float)) for x, y in zip(views, known)]
        if turn == rounds:
            break
        for own, other in ((0, 1), (1, 0)):
            score = sigmoid(views[own] @ fitted[own][0] + fitted[own][1])
            for label, belief in ((1, score), (0, 1 - score)):
                open_rows = np.flatnonzero((known[other] < 0) & (belief >= certain))
                taken = open_rows[np.argsort(-belief[open_rows], kind="stable")][: int(share * len(labels)) + 1]
                known[other][taken] = label
    return fitted


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> QualityModel:
    """Learn from ``docs`` and ``labels`` (doc_id, quality 0 or 1; other values are no label).

    At most about ``sample_rows`` documents are used, drawn by a hash of the
    id: a third labelled for training, a third unlabelled, a third labelled for
    calibration.
    """
    marks = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id").agg(F.min("quality").alias("_quality"), F.max("quality").alias("_highest"))
        .where("_quality = _highest").select("doc_id", "_quality")
    )
    names = [c for c in ("doc_id", "text", "source", "lang") if c in docs.columns]
    counts = docs.select("doc_id").join(marks, "doc_id", "left").agg(F.count("_quality").alias("known"), F.count(F.lit(1)).alias("n")).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    unknown_share = min(1.0, sample_rows / 3 / max(counts["n"] - counts["known"], 1))
    known_share = min(1.0, sample_rows * 2 / 3 / max(counts["known"], 1))
    drawn = docs.select(*names).where(F.col("doc_id").isNotNull() & (draw < max(known_share, unknown_share)))
    sample = drawn.join(marks, "doc_id", "left").where(
        draw < F.when(F.col("_quality").isNull(), unknown_share).otherwise(known_share)
    )

    def views(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        both = text_view(data, offsets).astype(np.float16), metadata_view(rows, data, offsets)
        return [pa.array([x.tobytes() for x in view], pa.binary()) for view in both]

    fields = [StructField("_text_view", BinaryType()), StructField("_metadata_view", BinaryType())]
    found = with_text_columns(sample, fields, views, keep_text=False).select("doc_id", "_quality", "_text_view", "_metadata_view")
    rows = sorted(found.collect(), key=lambda r: (r["doc_id"], r["_text_view"]))  # a bounded sample
    text = np.array([np.frombuffer(r["_text_view"], np.float16) for r in rows], np.float32).reshape(len(rows), (1 << BITS) + 1)
    metadata = np.array([np.frombuffer(r["_metadata_view"], np.float32) for r in rows]).reshape(len(rows), 2 * NAME_BUCKETS + len(LAYOUT))
    label = np.array([-1 if r["_quality"] is None else r["_quality"] for r in rows], int)
    held = (label >= 0) & (np.cumsum(label >= 0) % 2 == 0)
    taught, tried = ([x[part] for x in (text, metadata)] for part in (~held, held))
    del rows, text, metadata  # the largest things on the driver
    text_fit, metadata_fit = co_train(taught, label[~held])
    scores = np.stack([bounded(x @ w + b) for x, (w, b) in zip(tried, (text_fit, metadata_fit))], axis=1)
    combined = fit_logistic(scores, label[held].astype(float), penalty=1e-2)
    return QualityModel(text_fit, metadata_fit, combined)


def score_quality(docs: DataFrame, model: QualityModel, keep_from: float = 0.5, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``text_score``, ``metadata_score``, ``quality_score`` (each 0 to 1) and ``keep``.

    A null, empty or blank text scores 0 and is not kept.  Columns of these
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        m = shared.value
        text, metadata = m.log_odds(rows, data, offsets)
        score = sigmoid(np.stack([text, metadata], axis=1) @ m.combine[0] + m.combine[1])
        filled = np.concatenate([[0], np.cumsum(data > 32)])
        score = np.where(filled[offsets[1:]] > filled[offsets[:-1]], score, 0.0)
        return [pa.array(sigmoid(text)), pa.array(sigmoid(metadata)), pa.array(score), pa.array((score >= keep_from) & (score > 0))]

    fields = [StructField(c, DoubleType()) for c in ("text_score", "metadata_score", "quality_score")]
    return with_text_columns(docs, [*fields, StructField("keep", BooleanType())], compute, keep_text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document and whether it is worth keeping."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model, keep_text=False).drop("source", "lang")
