"""Language, quality, toxicity, near duplicates and contamination on small built corpora with odd rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from freightdesk.llm import decontamination, graph, language_id, near_duplicates, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = {
    "en": "the and that with from have this which their would about there".split(),
    "de": "der und nicht eine sich auch werden nach über schon durch müssen".split(),
    "fr": "les des dans pour être avec plus cette mais où très déjà".split(),
}
ODD = [(9001, None, None, None), (9002, "", "en", "s"), (9003, "12 345 !", None, ""), (None, "the and that", "en", "s")]


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, sentences(rng, lang, rng.randint(8, 40)), lang, f"s{i % 3}") for i in range(600) for lang in [rng.choice(list(WORDS))]]
    return spark.createDataFrame(rows + ODD, SCHEMA).cache()


def test_languages_of_held_out_texts(spark, corpus):
    model = language_id.train_languages(corpus, ~language_id.held_out_fold())
    clashing = corpus.withColumn("score", F.lit("old"))
    found = language_id.identify_languages(clashing, model).withColumn("held_out", language_id.held_out_fold()).collect()
    assert len(found) == 604
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["lang_pred"] for i in (9001, 9002, 9003)] == ["und"] * 3
    held = [r["lang"] == r["lang_pred"] for r in found if r["held_out"] and (r["doc_id"] or 0) < 9000]
    assert sum(held) >= 0.95 * len(held) > 0


def test_no_training_rows_give_no_language(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_id.train_languages(empty, F.lit(True))
    assert language_id.identify_languages(empty, model).count() == 0
    some = spark.createDataFrame([(1, "the", None, None)], SCHEMA)
    assert language_id.identify_languages(some, model).first()["lang_pred"] == "und"


def test_codewords_of_many_languages_differ_in_many_bits():
    code = language_id.codewords(12)
    assert min((a != b).sum() for k, a in enumerate(code) for b in code[:k]) >= 8


def test_quality_separates_junk_from_prose(spark, corpus):
    junk = corpus.where("doc_id % 4 = 0 and doc_id < 9000").withColumn("text", F.regexp_replace("text", " ", " | ### "))
    docs = corpus.where("doc_id % 4 <> 0 or doc_id is null or doc_id > 9000").unionByName(junk)
    labels = docs.where("doc_id % 3 <> 1 and doc_id < 9000").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    found = {r["doc_id"]: r["keep"] for r in quality.score_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert not found[9001] and not found[9002]
    right = [found[i] == (i % 4 != 0) for i in range(600) if i % 3 == 1]
    assert sum(right) >= 0.95 * len(right)


def test_toxicity_learns_insults_not_copies(spark, corpus):
    # Made up for the test: "blork" stands for an insult.
    docs = corpus.withColumn("text", F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit(". you blork!"))).otherwise(F.col("text")))
    labels = docs.where("doc_id < 9000").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels, ~toxicity.held_out_fold())
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i]["predicted"] == (i % 5 == 0) for i in range(600))
    assert found[9001]["predicted"] == 0 and 0 <= found[9001]["score"] <= 1
    # Made up for the test as well: the same word said outright, denied, quoted, and denied of something else before.
    said = ["you are a blork.", "blork!", "you are not a blork.", "he said you are a blork.", "it is not far to go there you blork.", "a fine day."]
    scores = [r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(enumerate(said), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert min(scores[0], scores[1], scores[4]) >= 0.7 and max(scores[2], scores[3], scores[5]) < 0.3


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, 1))} if words else set()


def test_crowded_keys_get_their_lowest_value_too(spark):
    rows = spark.range(9000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 2000).alias("key"), (F.col("id") * 31 % 9001).alias("value"))
    lowest = {r["key"]: r["low"] for r in rows.groupBy("key").agg(F.min("value").alias("low")).collect()}
    found = graph.with_lowest(rows, "key", "value", "low").collect()
    assert len(found) == 9000 and all(r["low"] == lowest[r["key"]] for r in found)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 12)  # so that one family fills several blocks
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(60)]
    texts = [None, "", " \n", "One", "one", "a b", "A  B"]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts += [" ".join(copy)] * rng.randint(1, 2)
    texts += [" ".join(f"y{rng.randrange(10**6)}" for _ in range(30)) for _ in range(20)]
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # repeat until nothing moves
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


@pytest.mark.parametrize("limit", [500_000, 20])
def test_contamination_equals_a_window_search(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination.item_automata, "__defaults__", (decontamination.WINDOW, limit))
    rng = random.Random(7)
    draw = lambda n: [rng.choice("abcd") for _ in range(n)]
    items = [(k, " ".join(draw(n))) for k, n in enumerate([15, 20, 14, 9, 13, 0])] + [(None, "a b"), (7, None)]
    texts = [None, "", "!"]
    for _ in range(40):
        words = draw(rng.randint(0, 60))
        text = items[rng.randrange(5)][1].upper()
        texts.append(" ".join([*words, rng.choice(["", text, text[:26]]), *draw(5)]))
    windows = {}
    for item, text in items[:5]:
        words = text.split()
        for k in range(max(len(words) - 12, 1)):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, bench, clean=True).collect()}
    for k, text in enumerate(texts):
        words = re.findall("[a-z]+", (text or "").lower())
        hit, names = set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    names |= own
        row = found[k]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(names)), text
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert len(re.findall("[a-z]+", (row["text"] or "").lower())) == len(words) - len(hit)
