"""From raw documents to packed training sequences, one operator after another.

``run`` writes the result of every stage as Parquet in the cluster's shared
folder and reads it again for the next, so a lost executor never repeats more
than the stage at hand.

Every stage but the last returns the columns of its documents (doc_id, text and any
others) unchanged, whatever their names; only decontamination shortens ``text``, and
``n_chars`` with it.  An empty table stays empty.  Rows that repeat a doc_id stay or
go together where the stage judges ids, else each for itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.llm.decontamination import find_contamination
from freightdesk.llm.language_id import UNDETERMINED, held_out_fold, identify_languages, train_languages
from freightdesk.llm.near_duplicates import near_duplicates
from freightdesk.llm.packing import pack_documents
from freightdesk.llm.quality import score_quality, train_quality
from freightdesk.session import scratch_folder

#: The columns that operators read.
READ = ("doc_id", "text", "lang", "source")
ROW = "_document"


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all but ``text`` as one struct, safe from columns that operators add."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(*[c for c in READ if c in docs.columns], rest.alias(ROW))


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``found`` with the columns of ``docs`` only, as they were set aside."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"{ROW}.`{c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the classifier knows; those without a letter or a text go."""
    found = identify_languages(set_aside(docs), train_languages(docs, ~held_out_fold()))
    return restored(found.where(F.col("lang_pred") != UNDETERMINED), docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the text and the metadata view together find worth keeping; blank texts go."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return restored(score_quality(set_aside(docs), model).where("keep"), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The lowest doc_id of every group of near duplicates; rows without an id or words are in no group and stay."""
    removed = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(removed.hint("shuffle_hash"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated, without the few benchmark passages that the others hold."""
    found = find_contamination(set_aside(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), clean=True).where(~F.col("contaminated"))
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_hit") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        found = found.withColumn(ROW, F.col(ROW).withField("n_chars", shorter.otherwise(F.col(f"{ROW}.n_chars"))))
    return restored(found, docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences; a null text is its end mark alone."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{place}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
