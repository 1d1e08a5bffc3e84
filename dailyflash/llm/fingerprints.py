"""Fingerprint documents by the digests of content-defined chunks.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an
insertion moves the cuts near it and leaves all others. Cutting is normalised:
before a chunk has its normal size a cut needs two more zero bits of the hash,
after it two fewer. The fingerprint lists the distinct chunks, each by 40 bits of
its digest and its length. Two fingerprints compare by the bytes they share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import mix

SMALLEST, NORMAL, LARGEST = 24, 64, 255
# Rows of a sorted part, as long as there are no more parts than the driver can list.
PART_ROWS, MOST_PARTS = 2000, 100_000
_GEAR = (mix(np.arange(256, dtype=np.uint64), 11) >> np.uint64(32)).astype(np.uint32)
_EARLY, _LATE = np.uint32(0xFF << 24), np.uint32(0xF << 24)
_POWERS = mix(np.arange(256, dtype=np.uint64), 12) | np.uint64(1)
_BYTES = mix(np.arange(256, dtype=np.uint64), 13)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where each chunk of a text's bytes ends."""
    gear = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        # Doubles the window: the hash of the bytes further back moves up by their distance.
        gear[shift:] = gear[shift:] + (gear[:-shift] << np.uint32(shift))
    late = np.flatnonzero((gear & _LATE) == 0) + 1
    early = late[(gear[late - 1] & _EARLY) == 0].tolist() + [len(data)]
    late = late.tolist() + [len(data)]
    ends, start, i, j = [], 0, 0, 0
    while start < len(data):
        while early[i] < start + SMALLEST and early[i] < len(data):
            i += 1
        end = early[i]
        if end > start + NORMAL:
            while late[j] <= start + NORMAL and late[j] < len(data):
                j += 1
            end = min(late[j], start + LARGEST)
        ends.append(end)
        start = end
    return np.array(ends, np.int64)


def fingerprint(text: bytes) -> str:
    """The distinct chunks of a text in digest order, eight characters each; empty for an empty text."""
    if not text:
        return ""
    data = np.frombuffer(text, np.uint8)
    ends = chunk_ends(data)
    starts = np.r_[0, ends[:-1]]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    digests = mix(np.add.reduceat(_BYTES[data] * _POWERS[place], starts))
    chunks = np.unique(digests & np.uint64(0xFFFFFFFFFF00) | (ends - starts).astype(np.uint64))
    return base64.b64encode(chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def containment(one: str, other: str) -> float:
    """Share of the bytes in the chunks of ``one`` that ``other`` has too; two empty fingerprints are alike."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, 6) for x in (one, other))
    keys = [np.pad(x, ((0, 0), (2, 0))).view(">u8").ravel() for x in (a, b)]
    shared = np.isin(keys[0], keys[1], assume_unique=True)
    return float(a[shared, 5].sum(dtype=np.int64) / a[:, 5].sum(dtype=np.int64))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) cut by id into sorted parts, each followed by a copy of the row that begins the next part.

    The last part is followed by the very first row. Columns: part, extra (true for
    such a copy), doc_id, text.
    """
    # A missing id counts as the smallest.
    at = F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long"))
    ids = docs.select(at.alias("at"))
    parts = min(MOST_PARTS, ids.count() // PART_ROWS + 1)
    # The cuts are ids that occur, so every part begins with its own cut.
    found = ids.agg(F.min("at"), F.percentile_approx("at", [k / parts for k in range(parts)], 10 * parts)).first()
    cuts = np.array(sorted({found[0], *found[1]}) if found[1] else [0], np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            part = np.searchsorted(cuts, ids, "right") - 1
            first = cuts[part] == ids
            for rows, number, extra in ((batch, part, False), (batch.filter(pa.array(first)), (part[first] - 1) % len(cuts), True)):
                yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array([extra] * len(number), pa.bool_()), *rows.columns], ["part", "extra", "at", "doc_id", "text"])

    dealt = docs.select(at.alias("at"), "doc_id", "text").mapInArrow(deal, "part int, extra boolean, at long, doc_id long, text string")
    return dealt.repartition("part").sortWithinPartitions("part", "extra", "at", "text").drop("at")


def fingerprint_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of its edited text, and how far they hold against the edit and the next document.

    The edited text has its last quarter of code points replaced by the first as
    many of the next document by ``doc_id`` (after the last: of the first). Takes
    columns ``doc_id`` and ``text``; others are ignored. A null text is empty.
    Rows that repeat an id follow each other by text; rows without an id come
    first. Without rows the result is empty.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for part, extra, doc_id, text in zip(*(batch.column(k) for k in range(4))):
                text = text.as_py() or ""
                own = (part.as_py(), extra.as_py(), doc_id.as_py(), text, fingerprint(text.encode()))
                if before and before[0] == own[0] and not before[1]:
                    _, _, last_id, last, mark = before
                    size = len(last) // 4
                    edited = (last[:len(last) - size] + text[:size]).encode()
                    edited_mark = fingerprint(edited)
                    rows.append((last_id, len(last), hashlib.sha256(edited).hexdigest(), mark, edited_mark, containment(mark, edited_mark), containment(mark, own[4])))
                before = own
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return with_next(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))).mapInArrow(compare, schema)


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_pairs(spark.read.parquet(f"{source_dir}/documents.parquet"))
