"""Mixing sources: targets against a step-by-step share-out, whole queues, even interleaving."""

import random
import re

import pytest

from freightdesk.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def shared_out(sizes, weights=(5, 2, 1), passes=3):
    """Targets found by sharing again and again what capped sources leave over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    open_sources, target, left = set(order), {}, sum(sizes.values())
    while True:
        level = left / (sum(weight[s] for s in open_sources) or 1)
        over = {s for s in open_sources if weight[s] * level > passes * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_sources}
        for s in over:
            target[s] = passes * sizes[s]
            left -= target[s]
        open_sources -= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = ["a", "b", "c", "é", "Z", "", None]
    rows = [(i, " ".join(["word"] * rng.randint(0, 60)), rng.choice(sources[:3] * 9 + sources)) for i in range(1500)]
    rows += [(7000, None, "a"), (7001, "  two\t words\n", "c"), (7002, "long " * 9000, "b"), (7003, "", "only empty"), (7, rows[7][1], rows[7][2])]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_targets_equal_repeated_sharing(spark, docs):
    sizes = {}
    for r in docs.collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    found = mixing.source_targets(docs.select("source", mixing.word_count().alias("size"))).collect()
    want = shared_out(sizes)
    assert {r["source"]: r["source_size"] for r in found} == sizes
    assert all(r["target"] == pytest.approx(want[r["source"]]) for r in found) and len(found) == len(want)


def test_the_mix_reaches_every_target_evenly(spark, docs):
    rows = mixing.mix_documents(docs.withColumn("target", docs["source"])).collect()
    assert len([r for r in rows if r["repeat"] == 0]) == docs.count()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["words"] for r in own) - own[0]["target"]) <= 1
        half = sum(r["words"] for r in own if r["finish"] <= 0.5)
        assert abs(half - own[0]["target"] / 2) <= max(r["size"] for r in own) + 1
    assert [r["finish"] for r in rows] == sorted(r["finish"] for r in rows)
    position = 0
    for r in rows:
        assert r["position"] == position
        position += r["words"]


def test_reruns_agree_and_texts_follow_the_mix(spark, docs):
    unique = docs.dropDuplicates(["doc_id"])
    first, again = (sorted(map(tuple, mixing.mix_documents(d).collect()), key=repr) for d in (unique, unique.repartition(3)))
    assert first == again
    mix = mixing.mix_documents(unique)
    texts = mixing.mixed_texts(unique, mix).collect()
    assert [r["position"] for r in texts] == sorted(r["position"] for r in texts)
    words = {r["position"]: r["words"] for r in mix.where("words > 0").collect()}
    assert {r["position"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) for r in texts} == words


def test_no_documents_and_no_words(spark):
    assert mixing.mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = mixing.mix_documents(spark.createDataFrame([(1, None, None), (None, "", "s")], SCHEMA)).collect()
    assert [(r["words"], r["target"]) for r in silent] == [(0, 0.0)] * 2
