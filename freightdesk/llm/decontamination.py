"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of every normalised item.  A document's
words stream through it; after each word its state tells the longest run that
ends there and also stands in an item.  Runs of at least ``window`` words (or a
whole shorter item) are hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField

from freightdesk.llm.textbytes import LOWER, byte_class, text_chunks, with_text_columns, word_hashes, word_spans
from freightdesk.session import reliable_checkpoint

WINDOW = 13
#: A document is contaminated when at least this share of its words is hit.
COVERAGE = 0.05
#: Words of test items that one automaton may hold; more items go into further automata and passes.
AUTOMATON_WORDS = 500_000
WORD_BYTES = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


class ItemAutomaton:
    """A generalised suffix automaton over word hashes, for items given as (id, words)."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items whose run of ``window`` words ends in a state, and short items (length, id) that end in one.
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, set[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for at, word in enumerate(words):
                state = self.next[state][word]
                if at + 1 >= window:
                    self.windows.setdefault(self.shortened(state), set()).add(item)
                    state = self.shortened(state)  # longer runs end in the same windows
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add((len(words), item))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if above := self.whole.get(self.link[state]):
                self.whole[state] = self.whole.get(state, set()) | above
        words = np.array(sorted({w for _, ws in items for w in ws}), np.uint64)
        self.vocabulary = words
        self.maybe = np.zeros(1 << 20, bool)  # most words are ruled out by their low bits alone
        self.maybe[(words & np.uint64(len(self.maybe) - 1)).astype(np.int64)] = True
        self.shortest = min((min(len(ws), window) for _, ws in items if ws), default=window)

    def _split(self, state: int, above: int, word: int) -> int:
        """A copy of ``state`` for the shorter runs that reach it from ``above``."""
        copy = len(self.next)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[above] + 1)
        self.link[state] = copy
        while above != -1 and self.next[above].get(word) == state:
            self.next[above][word] = copy
            above = self.link[above]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        state = len(self.next)
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._split(known, last, word)
        return state

    def shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def hits(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, items) of every hit, in order of their ends."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield at + 1 - length, at + 1, self.windows[self.shortened(state)]
            for size, item in self.whole.get(state, ()):
                if size <= length:
                    yield at + 1 - size, at + 1, {item}

    def search(self, words: np.ndarray, first: np.ndarray) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """By text: hit (first, end) words, counted in ``words``, and items. Only runs of known words are streamed."""
        known = self.maybe[(words & np.uint64(len(self.maybe) - 1)).astype(np.int64)]
        at = np.flatnonzero(known)
        place = np.minimum(np.searchsorted(self.vocabulary, words[at]), max(len(self.vocabulary) - 1, 0))
        known[at] = self.vocabulary[place] == words[at] if len(self.vocabulary) else False
        starts, ends, _ = word_spans(known.view(np.uint8), first, np.arange(256) > 0)
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        for k in np.flatnonzero(ends - starts >= self.shortest):
            start = int(starts[k])
            for a, b, items in self.hits(words[start : ends[k]].tolist()):
                spans, names = found.setdefault(int(np.searchsorted(first, start, side="right")) - 1, ([], set()))
                spans.append((start + a, start + b))
                names |= items
        return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def item_automata(benchmark: DataFrame, window: int = WINDOW, limit: int = AUTOMATON_WORDS) -> Iterator[ItemAutomaton]:
    """Automata of at most ``limit`` words (or one longer item) that together hold all items."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            data = LOWER[data]
            starts, ends, first = word_spans(data, offsets, WORD_BYTES)
            hashes = word_hashes(data, starts, ends)
            packed = pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), packed], ["item_id", "words"])

    named = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    block: list[tuple[str, list[int]]] = []
    held = 0
    for row in named.mapInArrow(words, "item_id string, words binary").toLocalIterator():
        item = np.frombuffer(row["words"], np.uint64).tolist()
        if block and held + len(item) > limit:
            yield ItemAutomaton(block, window)
            block, held = [], 0
        block.append((row["item_id"], item))
        held += len(item)
    yield ItemAutomaton(block, window)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: float = COVERAGE, clean: bool = False
) -> DataFrame:
    """``docs`` with n_words, n_hit, items (ids as sorted strings) and contaminated; columns of these names are replaced.

    A word is hit when it lies in a run of ``window`` words that also stands in
    an item, or in a whole shorter item.  With ``clean``, hit spans are cut from
    ``text``; else ``text`` is left out.  A null text has no words, and items
    without an id, text or words match nothing.
    """
    fields = [StructField("_spans", BinaryType()), StructField("items", ArrayType(StringType()))]
    automata = item_automata(benchmark, window)
    automaton, earlier = next(automata), False
    while automaton is not None:
        following = next(automata, None)
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, shared=shared, last=following is None, earlier=earlier):
            data = LOWER[data]
            starts, ends, first = word_spans(data, offsets, WORD_BYTES)
            found = shared.value.search(word_hashes(data, starts, ends), first)
            n = rows.num_rows
            before = rows.column(rows.schema.get_field_index("_earlier_spans")).to_pylist() if earlier else None
            names = rows.column(rows.schema.get_field_index("_earlier_items")).to_pylist() if before else None
            spans: list[list[tuple[int, int]]] = [[] for _ in range(n)]
            items: list[list[str]] = [[] for _ in range(n)]
            for k in range(n) if before else found:
                own, ids = found.get(k, ([], set()))
                earlier = np.frombuffer(before[k], np.int64).reshape(-1, 2) + first[k] if before else []
                spans[k] = _merged([*own, *map(tuple, earlier)])
                items[k] = sorted(ids.union(names[k] if names else ()))
            if not last:
                packed = [(np.array(s, np.int64).reshape(-1, 2) - first[k]).tobytes() for k, s in enumerate(spans)]
                return [pa.array(packed, pa.binary()), pa.array(items, pa.list_(pa.string()))]
            words = np.diff(first)
            hit = np.array([sum(b - a for a, b in s) for s in spans], np.int64)
            bad = (hit > 0) & (hit >= coverage * words)
            columns = [pa.array(words, pa.int64()), pa.array(hit), pa.array(items, pa.list_(pa.string())), pa.array(bad)]
            if clean:
                texts = rows.column(rows.schema.get_field_index("text")).to_pylist()
                for k, own in enumerate(spans):
                    if own:
                        text, at = texts[k].encode(), 0
                        kept = []
                        for a, b in own:
                            kept.append(text[at : starts[a] - offsets[k]])
                            at = ends[b - 1] - offsets[k]
                        texts[k] = b"".join([*kept, text[at:]]).decode()
                columns.append(pa.array(texts, pa.string()))
            return columns

        if following is None:
            fields = [
                StructField("n_words", LongType()), StructField("n_hit", LongType()),
                StructField("items", ArrayType(StringType())), StructField("contaminated", BooleanType()),
            ] + [StructField("_clean", StringType())] * clean
            found = with_text_columns(docs, fields, compute, keep_text=False)
            found = found.drop("_earlier_spans", "_earlier_items") if earlier else found
            return found.withColumnRenamed("_clean", "text")
        docs = reliable_checkpoint(with_text_columns(docs, fields, compute))
        docs = docs.drop("_earlier_spans", "_earlier_items") if earlier else docs
        docs = docs.withColumnsRenamed({"_spans": "_earlier_spans", "items": "_earlier_items"})
        automaton, earlier = following, True


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
