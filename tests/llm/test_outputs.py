"""Packing, token store, archives, chat texts and neighbour search: exact round trips and brute force."""

import gzip
import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightdesk.llm import conversations, nearest, packing, token_store, tokens, warc

TEXTS = [None, "", "  two  spaces\n next", "don't stop. Straße, über", "<|endoftext|> x", "word " * 3000, "same", "same"]


def expected_ids(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [tokens.END_OF_DOCUMENT] for t in TEXTS]


def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("offset", F.lit("clash"))


def test_packed_pieces_restore_every_document(spark):
    rows = packing.pack_documents(documents(spark), keep_ids=True).collect()
    whole, used = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(whole.setdefault(r["doc_id"], []))
        whole[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert [whole[k] for k in range(len(TEXTS))] == expected_ids("word_bpe_49k.json")
    assert max(used.values()) <= packing.CAPACITY


def test_placements_hold_every_piece_once():
    rng = random.Random(1)
    histogram = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
    places = packing.shortest_pack_first(histogram, 100)
    used = {}
    for length, count in histogram.items():
        own = sorted(p for p in places if p.length == length)
        for rank in range(count):
            p = [p for p in own if p.rank <= rank][-1]
            used.setdefault(p.sequence + (rank - p.rank) // p.per_pack, []).append((p.offset + (rank - p.rank) % p.per_pack * length, length))
    for pieces in used.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 100


def test_token_store_round_trip(spark, tmp_path):
    token_store.write_token_store(documents(spark), str(tmp_path / "store"), "byte_bpe_50k.json")
    rows = sorted(token_store.read_token_store(spark, str(tmp_path / "store"), keep_ids=True).collect(), key=lambda r: r["doc_id"])
    want = expected_ids("byte_bpe_50k.json")
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == want
    assert [r["start"] for r in rows] == [0, *itertools.accumulate(map(len, want[:-1]))]


def test_a_store_of_many_parts_is_read_in_order(spark, tmp_path, request):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda: spark.conf.unset(coalesce))
    spark.conf.set(coalesce, False)
    docs = spark.range(3000).select((F.col("id") * 7 % 3001).alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9).cast("int")).alias("text"))
    token_store.write_token_store(docs, str(tmp_path / "store"), "byte_bpe_50k.json")
    assert spark.read.parquet(str(tmp_path / "store")).select("part").distinct().count() > 1
    rows = sorted(token_store.read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == 3000 and [r["start"] for r in rows] == [0, *itertools.accumulate(r["n_tokens"] for r in rows[:-1])]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("literal", [False, True])
def test_ids_equal_those_of_the_plain_call(name, literal):
    rng = random.Random(6)
    # Made up for the test: texts of characters and marks at which an encoder could go wrong.
    parts = [*"a .,\n\r\t1!éöİı漢", "Word", " \n", "  ", "<|endoftext|>", "'s", "\x1f", "\x85", "\u3000", "\u0301", "“", " the"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = literal
    want = [e.ids + [2] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    got = []
    for _, ids, offsets in tokens.encoded_chunks(iter([batch]), tokens.tokenizer_definition(name, literal_markers=literal), 9000):
        got += [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)]
    assert got == want


def test_any_code_is_read_alone():
    ids = np.random.default_rng(0).choice([0, 255, 256, 65535, 65536, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_store.AddressableCodes(token_store.AddressableCodes.pack(ids))
    assert [codes[k] for k in range(len(ids))] == ids.tolist()
    assert codes.read(511, 1700).tolist() == ids[511:1700].tolist()


def test_archives_hold_each_payload_once(spark, tmp_path):
    # Made up for the test: a page that contains what looks like a record of its own.
    long, tricky = "é" * 600, "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(1, "http://www.b.org/x", long), (2, "http://a.org/#top", long), (3, None, None), (4, "bad url\n", tricky), (5, "http://a.org/", "ab"), (6, "http://a.org/", "ab")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(table), str(tmp_path / "a"))
    rows = warc.capture_index(warc.read_runs(spark, str(tmp_path / "a"))).collect()
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows}
    raw = {i: (h or "").encode() for i, _, h in pages}
    assert found == {i: ("revisit" if i == 1 else "response", 2 if i == 1 else None, len(b), hashlib.sha1(b).hexdigest()) for i, b in raw.items()}
    assert [(r["url_key"], r["captured_at"]) for r in rows] == sorted((r["url_key"], r["captured_at"]) for r in rows)
    for r in rows:  # every record can be unzipped alone, and every archive as a whole
        with open(r["archive"].removeprefix("file:"), "rb") as file:
            content = file.read()
        headers, block = warc.parsed_record(gzip.decompress(content[r["offset"] : r["offset"] + r["length"]]))
        assert headers["WARC-Record-ID"] == f"<urn:page:{r['page_id']}>" and gzip.decompress(content).count(block) >= 1
        assert block.partition(b"\r\n\r\n")[2] == (b"" if r["record_type"] == "revisit" else raw[r["page_id"]])


def test_loser_tree_merges_like_a_sort():
    rng = random.Random(2)
    for k in range(9):
        runs = [sorted(rng.choices(range(30), k=rng.randint(0, 12))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_the_best_branch_of_a_reply_tree_is_formatted(spark):
    # Made up for the test: a discussion whose texts quote the control strings.
    rows = [
        ("t", 1, None, "user", "<|end|>\n q", 0.0), ("t", 2, 1, "assistant", r"weak <\|text|>", 0.1), ("t", 3, 1, "assistant", "a<|turn|>", 0.9),
        ("t", 4, 3, None, None, 0.5), ("u", 5, 99, "assistant", "orphan", None), ("v", 6, 7, "user", "circle", 1.0), ("v", 7, 6, "user", "circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    found = {r["tree_id"]: r for r in conversations.read_back(conversations.format_branches(messages)).collect()}
    assert [tuple(t) for t in found["t"]["turns"]] == [("user", "<|end|>\n q"), ("assistant", "a<|turn|>"), ("", "")]
    assert found["t"]["loss_text"] == "a<|turn|>" and found["u"]["loss_text"] == "orphan" and "v" not in found
    both = conversations.format_branches(messages, branches=2).where("tree_id = 't'")
    assert both.count() == 2


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((800, 16)) * rng.uniform(0.5, 2, (800, 1))
    points[5] = points[6]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [1.0, None]), (None, [1.0] * 16), (980, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 20 = 0")
    truth = {q: [k for _, k in sorted((-float((points[q] * p).sum()), k) for k, p in enumerate(points) if k != q)[:10]] for q in range(0, 800, 20)}
    for visited, least in ((1.0, 1.0), (nearest.VISITED, 0.9)):
        found = {}
        for r in nearest.nearest_neighbours(table, queries, 10, visited, shard_vectors=300, block_queries=15).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert found.keys() == truth.keys()
        assert np.mean([len(set(found[q]) & set(truth[q])) / 10 for q in truth]) >= least
    assert nearest.nearest_neighbours(table.limit(0), queries).count() == 0


def test_hash_tables_leave_out_vectors_and_hardly_any_neighbour():
    points = np.random.default_rng(8).standard_normal((4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    candidates = nearest.ShardIndex(points, 1.0).search(points[:200], nearest.VISITED)
    near = np.argsort(-(points[:200] @ points.T), axis=1)[:, 1:21]
    assert candidates.mean() < 0.7 and np.take_along_axis(candidates, near, 1).mean() >= 0.9
