"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit, linear
in byte n-grams, predicts that bit for a text; the language whose codeword
costs the least over all bits wins.  A single wrong bit is outvoted by the
others, and a text whose two best codewords cost nearly the same is flagged as
ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField, StructType

from freightdesk.llm.linear import fit_logistic
from freightdesk.llm.textbytes import LOWER, gram_codes, gram_sums, text_chunks, with_text_columns

GRAM = 3
BITS = 16
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """languages[k] has codeword codes[k] (-1 or 1); column b of ``weights`` is the classifier of bit b."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray
    biases: np.ndarray
    trust: np.ndarray
    ambiguous_below: float = 0.6

    def margins(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One log-odds value per text and bit."""
        sums, counts = gram_sums(gram_codes(LOWER[data], GRAM, BITS), self.weights, offsets, GRAM)
        return evidence(sums, counts) * self.slopes + self.biases

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword's index, and its share of belief (0 to 1) among all codewords."""
        loss = np.stack([(np.logaddexp(0, -margins * code) * self.trust).sum(axis=1) for code in self.codes], axis=1)
        # Each language differs from another in about half of the bits, which all repeat the same evidence.
        belief = np.exp((loss.min(axis=1, keepdims=True) - loss) * 2 / max(self.codes.shape[1], 1))
        best = loss.argmin(axis=1)
        return best, belief[np.arange(len(best)), best] / belief.sum(axis=1)


def evidence(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log-odds of a text's n-grams, drawn towards zero while there are few of them."""
    return sums / (counts + 20.0)[:, None]


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """n codewords of -1 and 1: every split into two groups for up to 5 languages, else the best of random codes."""
    if n < 2:
        return np.ones((n, 0))
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(splits, dtype=float).T
    rng = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(n)))
    tried = (rng.choice((-1.0, 1.0), size=(n, width)) for _ in range(50))
    agreement = lambda code: (code @ code.T - width * np.eye(n)).max()
    return min(tried, key=agreement)


def _gram_counts(batches, most: int | None):
    """The n-gram counts of each language in one partition; a text weighs as much as ``most`` n-grams at the most."""
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in text_chunks(batches):
        codes = gram_codes(LOWER[data], GRAM, BITS)
        for k, language in enumerate(rows.column(rows.schema.get_field_index("lang")).to_pylist()):
            own = codes[offsets[k] : max(offsets[k + 1] - GRAM + 1, offsets[k])]
            if language not in counts:
                counts[language] = np.zeros(1 << BITS, np.float32)
            found, times = np.unique(own, return_counts=True)
            counts[language][found] += times * (min(1.0, most / max(len(own), 1)) if most else 1.0)
    if counts:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["lang", "counts"]
        )


def train_languages(
    docs: DataFrame, trainable: Column, rows_per_language: int = 4000, grams_per_text: int | None = 4000, partitions: int = 6
) -> LanguageModel:
    """Learn a model from ``text`` and non-null ``lang`` of the rows where ``trainable`` holds.

    At most about ``rows_per_language`` rows of each language are used, chosen
    by a hash of the row, so that the training cost does not grow with the
    corpus.  Three quarters of them give the n-gram weights, the rest calibrate
    each bit.  All n-grams of a text are counted, but together they weigh no more
    than ``grams_per_text``, lest one very long text stand for its language; None
    gives every n-gram the same weight.
    """
    labelled = docs.where(trainable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    codes = codewords(len(languages))
    if len(languages) < 2:
        nothing = np.zeros(0)
        return LanguageModel(languages, codes, np.zeros((1 << BITS, 0), np.float32), nothing, nothing, nothing)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(4))
    sample = labelled.where(draw < share).withColumn("fold", fold).repartition(partitions)
    counted = sample.where("fold > 0").mapInArrow(
        lambda batches: _gram_counts(batches, grams_per_text), StructType([StructField("lang", StringType()), StructField("counts", BinaryType())])
    )
    counts = {k: np.zeros(1 << BITS) for k in languages}
    for row in counted.collect():  # one histogram per language and partition
        counts[row["lang"]] += np.frombuffer(row["counts"], np.float32)
    shares = np.stack([(c + 0.5) / (c + 0.5).sum() for c in counts.values()])
    weights = np.stack(
        [np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0)) for code in codes.T], axis=1
    ).astype(np.float32)

    plain = LanguageModel(languages, codes, weights, np.ones(codes.shape[1]), np.zeros(codes.shape[1]), np.ones(codes.shape[1]))
    margins = with_text_columns(
        sample.where("fold = 0"),
        [StructField("margins", BinaryType())],
        lambda rows, data, offsets: [pa.array([m.tobytes() for m in plain.margins(data, offsets)], pa.binary())],
        keep_text=False,
    ).collect()
    truth = np.array([languages.index(r["lang"]) for r in margins], dtype=int)
    x = np.array([np.frombuffer(r["margins"]) for r in margins]).reshape(len(margins), codes.shape[1])
    slopes, biases, trust = np.ones(len(codes.T)), np.zeros(len(codes.T)), np.ones(len(codes.T))
    for b, code in enumerate(codes.T):
        y = (code[truth] > 0).astype(float)
        if len(y) and y.min() < y.max():
            w, biases[b] = fit_logistic(x[:, b : b + 1], y, penalty=1e-4)
            slopes[b] = max(w[0], 1e-3)
            trust[b] = max(1 - 2 * np.mean((x[:, b] * slopes[b] + biases[b] > 0) != y), 0.05)
    return LanguageModel(languages, codes, weights, slopes, biases, trust)


def identify_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0 and not
    ambiguous.  A text of fewer bytes than an n-gram is decided by the
    classifiers' biases.  A model trained on no rows answers ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        m = shared.value
        texts = rows.column(rows.schema.get_field_index("text"))
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not m.languages:
            known = np.zeros(len(known), bool)
            best, score = np.zeros(len(known), int), np.zeros(len(known))
        else:
            best, score = m.decode(m.margins(data, offsets))
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        return [
            pa.array(names[np.where(known, best, -1)], pa.string()),
            pa.array(np.where(known, score, 0.0)),
            pa.array(known & (score < m.ambiguous_below)),
        ]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return with_text_columns(docs, fields, compute, keep_text)


def held_out_fold() -> Column:
    """Documents kept from training: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_languages(docs, ~held_out_fold())
    found = identify_languages(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", held_out_fold().alias("held_out"), "lang_pred", "score", "ambiguous")
