"""Every stage of the corpus pipeline keeps the user's columns, and meets nulls, repeats and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("score", "keep", "quality_score", "items", "_before", "lang_pred", "n_hit", "kept", "offset", "a.b", "_share")
WORDS = {"en": "the and that with from have this which their would".split(), "de": "der und nicht eine sich auch werden nach".split()}
PASSAGE = "one passage of the test that nobody should ever learn by heart from here"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=40)), lang, "s", 7) for i in range(300) for lang in [rng.choice(["en", "de"])]]
    long = " ".join(rng.choices(WORDS["en"], k=600))
    rows += [(400, None, None, None, None), (401, "", "en", "s", 0), (None, rows[0][1], "en", None, 1), (5, rows[5][1], "en", "s", 7),
             (402, rows[9][1], "en", "s", 7), (403, PASSAGE, "en", "s", 7), (404, f"{long} {PASSAGE} {long}", "en", "s", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0)).cast("string")))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    docs.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


# What each stage removes of the odd rows above; ids that repeat count once.
@pytest.mark.parametrize("stage,gone", [("language", {400, 401}), ("quality", {400, 401}), ("near duplicates", {402}), ("decontamination", {403})])
def test_a_stage_removes_rows_and_leaves_columns_alone(spark, folder, stage, gone):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.schema.names == docs.schema.names
    before, after = ({(r["doc_id"], r["text"]): r for r in d.collect()} for d in (docs, kept))
    assert {i for i, _ in before} - {i for i, _ in after} == gone
    for r in after.values():
        assert [r[c] for c in CLASHING] == [f"{c}{r['doc_id'] or 0}" for c in CLASHING]
        if stage == "decontamination" and r["doc_id"] == 404:
            assert PASSAGE not in r["text"] and r["n_chars"] == len(r["text"])
        else:
            assert r == before[r["doc_id"], r["text"]]
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.limit(0), folder).count() == 0


def test_packing_takes_every_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.packed(spark, docs, folder).where("start = 0").count() == docs.count()
    assert corpus_pipeline.packed(spark, docs.limit(0), folder).count() == 0
