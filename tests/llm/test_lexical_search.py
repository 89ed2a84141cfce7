"""Ranked search against scoring every document for every query in plain Python."""

import math
import random
import re

import numpy as np

from freightdesk.llm import lexical_search


def terms_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, most):
    held = [(i, terms_of(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    rows = []
    for key, text in set(queries):
        scores = {}
        for term in set(terms_of(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for _, t in held) + 1)))
            for k, (i, own) in enumerate(held):
                if tf := own.count(term):
                    scores[i, k] = scores.get((i, k), 0) + weight * (10**9 * tf // (1000 * tf + 20 * (50 + 50 * len(own) * n // total)))
        best = sorted((-s, i) for (i, _), s in scores.items() if s > 0 and i is not None)[:most]
        rows += [(key, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows)


def test_hits_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 30)
    rng = random.Random(2)
    words = [f"w{n}" for n in range(300)] + ["Über", "naïve", "X9", "漢字"]
    weight = [1 / (n + 1) for n in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weight, k=rng.randint(1, 60)))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, "?!"), (None, docs[5][1]), (7, docs[7][1])]
    docs.append((2003, "w1 " * 30_000))
    queries = [(f"q{k}", " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(25)]
    queries += [("copy", docs[3][1]), ("none", None), ("mark", "!"), ("unknown", "zzz"), queries[0], ("ÜBER", "über, X9")]
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame(queries, "item_id string, text string"), hits=20
    )
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 20)


def test_no_documents(spark):
    queries = spark.createDataFrame([("a", "word")], "item_id string, text string")
    assert lexical_search.search_documents(spark.createDataFrame([], "doc_id long, text string"), queries).count() == 0


def test_balls_far_from_the_query_are_never_opened():
    rng = np.random.default_rng(4)
    groups = rng.integers(0, 16, 4000)
    terms = (groups[:, None] * 8 + np.arange(8)).ravel()
    values = rng.integers(900, 1100, len(terms))
    tree = lexical_search.BallTree(np.arange(0, len(terms) + 1, 8), terms, values, 128)
    hits = []
    scored = tree.search(np.arange(24, 32), (1, -(1 << 63)), hits, np.arange(4000), 10)
    sums = values.reshape(-1, 8).sum(axis=1) * (groups == 3)
    assert sorted(hits, reverse=True) == sorted(((int(s), -k) for k, s in enumerate(sums)), reverse=True)[:10]
    assert scored < 1000
