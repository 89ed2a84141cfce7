"""Token ids of whole texts, encoding each distinct stretch of text once.

Byte-pair encoding never merges across some boundaries, such as that before a
space that follows a non-space, so a text's ids are those of the stretches between
them in a row.  Encoding is by far the slowest step, and most stretches recur.
Known ones are looked up in bulk by a 64-bit hash of their bytes; only new ones
become Python strings.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from freightdesk.llm.textbytes import byte_class, text_chunks, word_hashes

END_OF_DOCUMENT = 2
#: Distinct stretches kept in a worker's memory; beyond it the memory starts afresh.
REMEMBERED = 3_000_000

#: A Latin word, perhaps after a space.
_PLAIN = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
#: False for the bytes of ASCII white space and separators.
_SOLID = byte_class([(9, 13), (28, 32)])
_LETTER = ~byte_class([(ord("A"), ord("Z")), (ord("a"), ord("z"))])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut the texts in ``data``: the start of every stretch, and the first stretch of each text (n + 1).

    Cuts lie before a space after a non-space, around a single line break, and
    before a full stop or comma that ends a word of ASCII letters.
    """
    solid = _SOLID[data]
    # Characters beyond ASCII that may be white space: U+0085, U+00A0, and those starting like U+1680, U+2000 and U+3000.
    for lead, seconds, size in ((0xC2, (0x85, 0xA0), 2), (0xE1, (0x9A,), 3), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(data[:-1] == lead)
        at = at[np.isin(data[at + 1], seconds)]
        for k in range(size):
            solid[at + k] = False
    filled = offsets[:-1][np.diff(offsets) > 0]
    before, after = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    before[1:], after[:-2] = solid, solid[1:]
    before[filled] = False
    after[filled - 1] = False
    cut = np.zeros(len(data) + 1, bool)
    cut[filled] = True
    cut[:-1] |= (data == ord(" ")) & before[:-1]
    breaks = np.flatnonzero((data == ord("\n")) & before[:-1] & after[:-1])
    cut[breaks] = cut[breaks + 1] = True
    marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    marks = marks[before[marks] & _LETTER[data[marks - 1]]]
    following = np.append(data, np.uint8(32))[marks + 1]
    cut[marks[(following == ord(" ")) | (following == ord("\n"))]] = True
    starts = np.flatnonzero(cut[:-1])
    return starts, np.searchsorted(starts, offsets)


def _visible_bytes() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(hidden)}


_VISIBLE = _visible_bytes()
_VISIBLE_SPACE = chr(_VISIBLE[ord(" ")])


def _visible(word: str) -> str:
    """``word``, perhaps after a space, as the vocabulary writes it."""
    if not word.isascii():
        return word.encode().decode("latin-1").translate(_VISIBLE)
    return _VISIBLE_SPACE + word[1:] if word[0] == " " else word


class TextEncoder:
    """Encodes batches of texts with a byte-level tokenizer given as its JSON text.

    A stretch that is one plain word goes straight to the merge table; any other
    takes the tokenizer's whole way.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        #: Some vocabularies hold lower-cased words without the space before them.
        self.bare_words = self._whole_way([" A"]) == self._whole_way(["a"])
        self._forget()

    def _forget(self) -> None:
        #: Sorted hashes of known stretches, the number of each, and the ids of each number between two ends.
        self.known, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _whole_way(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Add stretches seen for the first time, in ascending order of their ``hashes``."""
        tokenize = self.tokenizer.model.tokenize
        others = [k for k, text in enumerate(texts) if not _PLAIN.fullmatch(text)]
        found: dict[int, list[int]] = dict(zip(others, self._whole_way([texts[k] for k in others])))
        lists = [
            found[k] if k in found else [t.id for t in tokenize(_visible(text.lstrip(" ").lower() if self.bare_words else text))]
            for k, text in enumerate(texts)
        ]
        place = np.searchsorted(self.known, hashes)
        self.numbers = np.insert(self.numbers, place, np.arange(len(self.known), len(self.known) + len(texts), dtype=np.int32))
        self.known = np.insert(self.known, place, hashes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int = END_OF_DOCUMENT) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the UTF-8 texts in ``data`` in a row, each text closed by ``end``, and the n + 1 offsets of the texts."""
        if len(self.known) > REMEMBERED:
            self._forget()
        starts, first = stretches(data, offsets)
        stops = np.append(starts[1:], len(data))
        hashes, example, which = np.unique(word_hashes(data, starts, stops), return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            at = example[new]
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), stops[at].tolist())])
            place = np.searchsorted(self.known, hashes)
        used = self.numbers[place][which]
        begins = self.ends[used]
        before = np.concatenate([[0], np.cumsum(self.ends[used + 1] - begins)])
        source = np.arange(before[-1]) + np.repeat(begins - before[:-1], np.diff(before))
        rows = np.arange(len(first))
        offsets = before[first] + rows
        ids = np.full(offsets[-1], end, np.uint32)
        kept = np.ones(len(ids), bool)
        kept[offsets[1:] - 1] = False
        ids[kept] = self.ids[source]
        return ids, offsets


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return TextEncoder(definition)


def tokenizer_definition(name: str, folder: str | None = None, literal_markers: bool = False) -> str:
    """The JSON text of tokenizer ``name`` in ``folder``, by default the one that TOKENIZER_DIR names.

    A text that spells out a special token gets its id.  With ``literal_markers`` it
    is text like any other, so that documents cannot place control tokens.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    return json.dumps(json.loads(definition) | {"added_tokens": []}) if literal_markers else definition


def shared_definition(spark: SparkSession, name: str, literal_markers: bool = False):
    """The definition as a broadcast, so that only the driver needs the file."""
    return spark.sparkContext.broadcast(tokenizer_definition(name, literal_markers=literal_markers))


def encoded_chunks(
    batches: Iterator[pa.RecordBatch], definition: str, limit: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in chunks of about ``limit`` text bytes with their ids and offsets; a null text is empty."""
    for rows, data, offsets in text_chunks(batches, limit=limit):
        yield rows, *encoder(definition).encode(data, offsets)
