"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read a clause word by word, and each remembers one thing for a
number of words: that somebody was addressed, that something was denied, or that
others are quoted.  When an insult or a threat comes, their states together give
it one of a few readings, and each reading has a weight.  So the same word counts
in full after "you are", but little after "not a" or "he said".

The insults are word stems learned from labelled texts.  So are the weights, which
start from what a reading usually means and follow the labels where these tell more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, StructField

from freightdesk.llm.linear import fit_logistic, sigmoid
from freightdesk.llm.near_duplicates import shingle_sets
from freightdesk.llm.textbytes import LOWER, byte_class, text_chunks, with_text_columns, word_hashes, word_spans
from freightdesk.session import reliable_checkpoint

#: Words that steer a reading, in the languages of the corpus.
THREATS = "kill hurt destroy beat burn shoot töten umbringen schlagen tuer frapper brûler matar golpear quemar"
TARGETS = "you your they them he she du dich euch ihr sie vous toi tu ils elles usted ustedes ellos ellas"
NEGATIONS = "not no never isn't nicht kein keine nie ne pas jamais nunca jamás"
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"

INSULT, THREAT, TARGET, NEGATION, REPORT = range(1, 6)
WORD_BYTES = byte_class([(0x00, 0x26), (0x28, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
CLAUSE_END = np.isin(np.arange(256), [ord(c) for c in ".!?;\n"])
#: Bytes of a word that a stem may cover; 0 is the whole word.
STEM_BYTES = (4, 5, 6, 0)


@dataclass(frozen=True)
class Transducer:
    """Its state is the number of words for which it still remembers having read ``symbol``."""

    symbol: int
    reach: int

    def step(self, state: int, words: int, symbol: int) -> int:
        """The state after ``words`` more words, the last of which is ``symbol``."""
        return self.reach if symbol == self.symbol else max(state - words, 0)


#: A denial must stand close before the insult; a quotation goes on to the end of the clause.
GRAMMAR = (Transducer(TARGET, 6), Transducer(NEGATION, 3), Transducer(REPORT, 1 << 30))
#: Each reading with what it usually weighs against a plain insult.
USUAL = {"plain insult": 1.0, "aimed insult": 1.1, "negated insult": 0.15, "reported insult": 0.25, "aimed threat": 1.0}
READINGS = tuple(USUAL)
#: Labelled texts that weigh as much as the usual value of a reading.
TRUST = 20


def reading(symbol: int, states: list[int]) -> int | None:
    """Which of ``READINGS`` an insult or threat has when ``GRAMMAR`` is in ``states`` before it."""
    aimed, negated, reported = states
    if symbol == THREAT:
        return None if negated or reported else 4
    return 3 if reported else 2 if negated else 1 if aimed else 0


def _hashed(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), WORD_BYTES)
    return word_hashes(data, starts, ends)


def _stem_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each of ``STEM_BYTES``, the hash of every word's stem; 0 where the word is no longer than the stem."""
    whole = word_hashes(data, starts, ends)
    stems = []
    for size in STEM_BYTES:
        if size:
            longer = ends - starts > size
            stem = np.zeros(len(starts), np.uint64)
            stem[longer] = word_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size)
            stems.append(stem)
        else:
            stems.append(whole)
    return stems


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted stem hashes with their strengths (0 to 1), and the weights of the readings."""

    stems: np.ndarray
    strengths: np.ndarray
    weights: np.ndarray
    bias: float

    def readings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, the summed strength of its clauses under each reading."""
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, WORD_BYTES)
        total = np.zeros((len(offsets) - 1, len(READINGS)))
        stems = _stem_hashes(data, starts, ends)
        symbols = np.zeros(len(starts), np.int8)
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            symbols[np.isin(stems[-1], _hashed(words))] = symbol
        strength = np.zeros(len(starts))
        if len(self.stems):
            for stem in stems:
                at = np.minimum(np.searchsorted(self.stems, stem), len(self.stems) - 1)
                strength = np.maximum(strength, np.where(self.stems[at] == stem, self.strengths[at], 0))
        strength[(symbols > 0) & (symbols != THREAT)] = 0  # words that steer a reading are no insults themselves
        symbols[strength > 0] = INSULT
        clause = np.concatenate([[0], np.cumsum(CLAUSE_END[data])])[starts]
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        # Only clauses with an insult or a threat can be matched.
        pair = owner * (int(clause[-1]) + 1 if len(clause) else 1) + clause
        told = np.flatnonzero((symbols > 0) & np.isin(pair, pair[(symbols == INSULT) | (symbols == THREAT)]))
        states, last, threat = [0] * len(GRAMMAR), -1, False
        for at in told.tolist():
            if last < 0 or pair[at] != pair[last]:
                states, last, threat = [0] * len(GRAMMAR), at, False
            symbol = int(symbols[at])
            states = [t.step(s, at - last, symbol) for t, s in zip(GRAMMAR, states)]
            last = at
            if symbol == INSULT:
                total[owner[at], reading(symbol, states)] += strength[at]
            elif symbol == THREAT:
                threat = reading(symbol, states) is not None
            elif symbol == TARGET and threat:  # whom a threat is aimed at comes after it
                total[owner[at], READINGS.index("aimed threat")] += 1
                threat = False
        return total

    def score(self, readings: np.ndarray) -> np.ndarray:
        return sigmoid(saturated(readings) @ self.weights + self.bias)


def saturated(readings: np.ndarray) -> np.ndarray:
    """One clear clause says nearly as much as many."""
    return np.tanh(2 * readings)


def _stem_counts(batches):
    """How many toxic and clean texts of the partition hold each stem."""
    found: list[np.ndarray] = []
    marks: list[np.ndarray] = []
    for rows, data, offsets in text_chunks(batches):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, WORD_BYTES)
        stems = np.stack(_stem_hashes(data, starts, ends))
        toxic = rows.column(rows.schema.get_field_index("toxic")).to_numpy()
        for k in range(rows.num_rows):
            own = np.unique(stems[:, first[k] : first[k + 1]])
            found.append(own[own > 0])
            marks.append(np.full(len(found[-1]), toxic[k], np.int8))
    if found:
        stems, place = np.unique(np.concatenate(found), return_inverse=True)
        toxic = np.bincount(place, np.concatenate(marks), len(stems)).astype(np.int64)
        clean = np.bincount(place, minlength=len(stems)) - toxic
        yield pa.RecordBatch.from_arrays([pa.array(stems.view(np.int64)), pa.array(toxic), pa.array(clean)], ["stem", "toxic", "clean"])


def train_toxicity(docs: DataFrame, labels: DataFrame, trainable: Column, rows_per_label: int = 6000, partitions: int = 6) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose doc_id has one ``toxic`` label (0 or 1) in ``labels``, where ``trainable`` holds.

    At most about ``rows_per_label`` texts of each label are used, drawn by a
    hash of the id, and one of those that share their lowest shingle.  Two thirds of them give the stems,
    the rest the weights.  A stem is an insult if it is forty times as common in
    toxic texts as in clean ones, at most one in fifty of its texts is clean, and
    chance would bring them together less than about once in a million times.
    """
    marks = (
        labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id")
        .agg(F.min("toxic").alias("_toxic"), F.max("toxic").alias("_highest")).where("_toxic = _highest")
    )
    sizes = {r["_toxic"]: r["count"] for r in marks.where(trainable).groupBy("_toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("_toxic") == 1, min(1.0, rows_per_label / sizes.get(1, 1))).otherwise(min(1.0, rows_per_label / sizes.get(0, 1)))
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(3))
    drawn = marks.where(trainable & (draw < share)).select("doc_id", "_toxic")  # bounded, so the texts need no shuffle
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    # Near copies would make every word of one toxic text look like an insult, so few of each group may stay.
    sketch = lambda rows, data, offsets: [pa.array([s[:1].tobytes() for s in shingle_sets(data, offsets, 4)], pa.binary())]
    sample = (
        with_text_columns(sample, [StructField("_sketch", BinaryType())], sketch)
        .groupBy("_sketch").agg(F.max(F.struct("text", F.col("_toxic").alias("toxic"))).alias("one")).select("one.*")
        .withColumn("fold", fold).repartition(partitions, "text")
    )
    sample = reliable_checkpoint(sample)
    taught = {r["toxic"]: r["count"] for r in sample.where("fold > 0").groupBy("toxic").count().collect()}
    rate = lambda column, label: (F.col(column) + 0.5) / float(taught.get(label, 0) + 1)
    expected = (taught.get(1, 0) + 0.5) / (sum(taught.values()) + 1)
    part = lambda column, share: F.when(F.col(column) > 0, F.col(column) * F.log(F.col(column) / (F.col("toxic") + F.col("clean")) / share)).otherwise(0.0)
    stems = (
        sample.where("fold > 0").mapInArrow(_stem_counts, "stem long, toxic long, clean long")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("ratio", rate("toxic", 1) / rate("clean", 0)).where("ratio >= 40 and clean <= toxic / 50")
        .where(part("toxic", expected) + part("clean", 1 - expected) >= 14)
        .select("stem", F.least(F.lit(1.0), F.log("ratio") / 6).alias("strength"))
    ).collect()  # bounded by the sample
    order = sorted((np.int64(r["stem"]).astype(np.uint64), r["strength"]) for r in stems)
    plain = ToxicityModel(np.array([s for s, _ in order], np.uint64), np.array([s for _, s in order]), np.zeros(len(READINGS)), 0.0)
    rows = with_text_columns(
        sample.where("fold = 0"), [StructField("readings", BinaryType())],
        lambda rows, data, offsets: [pa.array([r.tobytes() for r in plain.readings(data, offsets)], pa.binary())], keep_text=False,
    ).collect()
    x = saturated(np.array([np.frombuffer(r["readings"]) for r in rows]).reshape(len(rows), len(READINGS)))
    y = np.array([r["toxic"] for r in rows], float)
    usual = np.array(list(USUAL.values()))
    common, bias = fit_logistic((x * usual).max(axis=1, keepdims=True) if len(rows) else np.zeros((0, 1)), y, penalty=1e-3)
    weights = common[0] * usual
    for k in range(len(READINGS)):
        alone = (x[:, k] > 0) & (np.delete(x, k, axis=1).sum(axis=1) == 0)
        if alone.any():
            odds = (y[alone].sum() + 0.5) / ((1 - y[alone]).sum() + 0.5)
            shown = (np.log(odds) - bias) / max(x[alone, k].mean(), 0.1)
            weights[k] += (shown - weights[k]) * alone.sum() / (alone.sum() + TRUST)
    return ToxicityModel(plain.stems, plain.strengths, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, keep_text: bool = False) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from ``threshold``), from the whole text alone.

    A null or empty text has no clauses and gets the score of a text without
    matches.  Columns of these names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        score = shared.value.score(shared.value.readings(data, offsets))
        return [pa.array(score), pa.array((score >= threshold).astype(np.int32))]

    return with_text_columns(docs, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], compute, keep_text)


def held_out_fold() -> Column:
    """Documents kept from training: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), ~held_out_fold())
    return score_toxicity(docs, model).select("doc_id", held_out_fold().alias("held_out"), "score", "predicted")
