"""WARC archives of captured pages, and one index over them in the order of URL and time.

Archives are ordinary ``WARC/1.1`` files in gzip, one member per record, so that a
record can be read alone by its place in the index.  A payload that was captured
before in the same crawl is not stored again: its record is a *revisit* that
refers to the response with that payload.  Each archive gives a locally sorted
run of index entries; runs meet by key range and are merged with a loser tree.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightdesk.llm.graph import with_lowest
from freightdesk.session import reliable_checkpoint, scratch_folder

#: Payloads of fewer bytes are stored with every capture.
REVISIT_BYTES = 1000
#: Records in an archive, and bytes that it cannot exceed even if all hold the crawl's longest page.
ARCHIVE_RECORDS, ARCHIVE_BYTES = 1000, 1 << 30
CRLF = "\r\n"
#: A gzip member without content.  Spark writes it after every record in place of a line end.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
RUN_SCHEMA = (
    "url_key string, captured_at string, page_id long, url string, archive string, offset long, length long, "
    "record_type string, refers_to long, payload_bytes long, payload_digest string"
)
FIELDS = [part.split()[0] for part in RUN_SCHEMA.split(", ")]


def with_revisits(pages: DataFrame, smallest: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with payload, payload_bytes, payload_digest, refers_to (null for responses).

    Of captures with equal payloads, the one with the largest page_id is the
    response.  Null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    known = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("payload"),
        F.octet_length(html).cast("long").alias("payload_bytes"), F.sha1(html.cast("binary")).alias("payload_digest"),
    )
    # Only ids and digests of equal payloads meet; the largest id is the lowest of the negated ones.
    long = reliable_checkpoint(known.where(F.col("payload_bytes") >= smallest).select("payload_digest", "page_id", (-F.col("page_id")).alias("_negated")))
    revisits = with_lowest(long, "payload_digest", "_negated", "_response").where("_response < _negated").select(
        "page_id", "payload_digest", (-F.col("_response")).alias("refers_to")
    )
    return known.join(revisits.distinct(), ["page_id", "payload_digest"], "left")


def write_archives(captures: DataFrame, path: str) -> None:
    """Write a record per row of ``with_revisits`` as WARC files into the new folder ``path``.

    Pages carry no capture time; the page_id counts its seconds since 1970.
    """
    one_line = lambda c: F.regexp_replace(c, r"[\x00-\x20\x7f]", "%20")
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    date = F.date_format(F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(4_000_000_000))), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(http), F.when(revisit, "").otherwise(F.col("payload")))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("page_id"))),
        header("WARC-Date", date),
        header("WARC-Target-URI", one_line("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        header("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        header("WARC-Refers-To", urn(F.col("refers_to"))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block, F.lit(CRLF),
    )
    longest = captures.agg(F.coalesce(F.max("payload_bytes"), F.lit(0))).first()[0]

    def zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in range(0, rows.num_rows, 64):
                texts = rows.column(0).slice(part, 64)
                yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(t.as_py(), 6, mtime=0) for t in texts], pa.binary())], ["value"])

    members = captures.select(record.cast("binary").alias("value")).mapInArrow(zipped, "value binary")
    # As text in a one-byte encoding, the members reach the file byte for byte.
    lines = members.select(F.col("value").cast("string").alias("value")).write.option("encoding", "ISO-8859-1")
    records = min(max(ARCHIVE_BYTES // (longest + 4096), 1), ARCHIVE_RECORDS)
    lines.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("maxRecordsPerFile", records).text(path)


def url_key(url: str | None) -> str:
    """A URL's sort key: its host from the top domain down, then path and query; scheme, ``www.`` and fragment do not count."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/").lower() + (f"?{parts.query.lower()}" if parts.query else "")


def parsed_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the block of one unzipped record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split(CRLF)[1:])
    return headers, rest[: int(headers["Content-Length"])]


def archive_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers, block) of each record; offset and length are those of its gzip member in the archive."""
    offset, view = 0, memoryview(content)
    while offset < len(content):
        member = zlib.decompressobj(wbits=31)
        parts, at = [], offset
        while not member.eof:  # in steps, so that the rest of the archive is not copied for every record
            parts.append(member.decompress(view[at : at + 65_536]))
            at += 65_536
        length = min(at, len(content)) - offset - len(member.unused_data)
        if record := b"".join(parts):
            yield offset, length, *parsed_record(record)
        offset += length


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of all archives under ``path``; each archive's are sorted by URL key, time and page."""
    number = lambda urn: None if urn is None else int(urn.strip("<>").rpartition(":")[2])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                archive, entries = batch.column(0)[k].as_py(), []
                for offset, length, headers, block in archive_records(batch.column(1)[k].as_py()):
                    payload = block.partition(b"\r\n\r\n")[2]
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if headers["WARC-Type"] == "revisit":
                        size, digest = int(headers["WARC-Payload-Length"]), headers["WARC-Payload-Digest"].partition(":")[2]
                    url = headers.get("WARC-Target-URI")
                    entries.append((
                        url_key(url), headers["WARC-Date"], number(headers.get("WARC-Record-ID")), url, archive, offset, length,
                        headers["WARC-Type"], number(headers.get("WARC-Refers-To")), size, digest,
                    ))
                entries.sort(key=_order)
                if entries:
                    yield _entries_batch(entries)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return archives.select("path", "content").mapInArrow(run, RUN_SCHEMA)


def _order(entry: tuple) -> tuple:
    # Bytes compare like Spark compares strings.
    return entry[0].encode(), entry[1], -1 if entry[2] is None else entry[2]


def _entries_batch(entries: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64() if " long" in part else pa.string() for part in RUN_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*entries), types)], FIELDS)


def merge_runs(runs: Sequence[Iterable], key=lambda x: x) -> Iterator:
    """Merge sorted runs, each read item by item, with a loser tree: one comparison per level for each item given out.

    Leaves are the runs' next items; every inner node keeps the loser of its
    match, and the overall winner is given out.  Equal items keep the order of
    their runs.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [iter(run) for run in runs]
    ended = (True, None, size)

    def following(run: int) -> tuple:
        for item in heads[run] if run < len(heads) else ():
            return False, key(item), run, item
        return ended

    losers: list[tuple] = [ended] * size
    beats = lambda a, b: a[0] < b[0] or (a[0] == b[0] and not a[0] and a[1:3] < b[1:3])

    def play(node: int) -> tuple:
        if node >= size:
            return following(node - size)
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (right, left) if beats(right, left) else (left, right)
        return winner

    winner = play(1)
    while not winner[0]:
        yield winner[3]
        node = (winner[2] + size) // 2
        winner = following(winner[2])
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of ``batch``, a few at a time."""
    for start in range(0, batch.num_rows, 100):
        yield from zip(*(c.to_pylist() for c in batch.slice(start, 100).columns))


def capture_index(runs: DataFrame) -> DataFrame:
    """All entries of ``read_runs`` in one global order: URL key, capture time, page.

    Entries are split by key range, so a URL captured very often spreads over
    tasks by time.  Within a range they arrive as pieces of sorted runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: list[list[pa.RecordBatch]] = []  # as they came, in compact columns
        last = None
        for batch in batches:
            begin = 0
            for k, order in enumerate(map(_order, zip(*(c.to_pylist() for c in batch.columns[:3])))):
                if last is None or order < last:  # a new run starts where the order falls
                    if pieces:
                        pieces[-1].append(batch.slice(begin, k - begin))
                    pieces.append([])
                    begin = k
                last = order
            if pieces:
                pieces[-1].append(batch.slice(begin))
        pieces = [chain.from_iterable(map(_rows, piece)) for piece in pieces]
        merged: list[tuple] = []
        for entry in merge_runs(pieces, _order):
            merged.append(entry)
            if len(merged) == 10_000:
                yield _entries_batch(merged)
                merged = []
        if merged:
            yield _entries_batch(merged)

    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(run, RUN_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, read back and listed by URL and capture time."""
    path = os.path.join(scratch_folder(spark, "warc"), "archives")
    write_archives(with_revisits(spark.read.parquet(f"{tables_dir}/pages.parquet")), path)
    return capture_index(read_runs(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset", "length"
    )
