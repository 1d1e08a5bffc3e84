"""Words of whole Arrow text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than white space (0x09-0x0D and 0x20), with A-Z
lower-cased. All texts of a batch are handled at once: a polynomial hash modulo
2**64 of every word follows from prefix sums over the bytes of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyflash.operators.sizing import stored

__all__ = ["broadcast_if_few", "first_bits", "has_first_bits", "in_fold", "mix", "segment_sums", "shingle_sets", "slices", "stored", "text_bytes", "word_hashes"]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Texts are hashed in slices of about this many bytes, so that memory stays bounded.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16

# Sets of ids up to this many rows are sent to all executors, so that the texts they belong to stay where they are.
FEW_ROWS = 1_000_000

_LOW_48 = np.uint64((1 << 48) - 1)

_BREAK = np.zeros(256, bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer); different seeds give independent hashes."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random 64-bit value for each byte; upper-case letters share that of their lower case.
_BYTE = mix(np.arange(256, dtype=np.uint64), 7)
_BYTE[65:91] = _BYTE[97:123]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends (n + 1 offsets); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes of text; a longer text is a range of its own."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, first + SLICE_ROWS, len(texts))
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the n + 1 offsets of each text's words among them."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BREAK[data]
    changes = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = changes[::2], changes[1::2]
    # A word also ends where its text ends: cut the runs that go on into the next text.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
    size = 1 << max(16, int(len(data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted 48-bit hashes, and the n + 1 offsets of each text's set.

    Takes the rows of one of :func:`slices`.
    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    owner = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(width):
        # The k-th word after each word; beyond the text's end nothing is added.
        there = np.arange(len(words)) + k < at[owner + 1]
        shifted = np.zeros(len(words), np.uint64)
        shifted[:len(words) - k] = words[k:] if k else words
        rolled = np.where(there, mix(rolled ^ shifted, k), rolled)
    place = np.arange(len(words)) - at[owner]
    keep = (place <= counts[owner] - width) | (place == 0)
    rolled, owner = rolled[keep], owner[keep]
    # The text's number goes in front of its hashes, so that one plain sort keeps texts apart.
    both = np.sort(owner.astype(np.uint64) << np.uint64(48) | rolled >> np.uint64(16))
    fresh = np.ones(len(both), bool)
    fresh[1:] = both[1:] != both[:-1]
    both = both[fresh]
    return both & _LOW_48, np.r_[0, np.cumsum(np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(counts)))]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for empty ranges."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def first_bits(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A filter of ``2 ** bits`` bits, set where one of the hashes in ``column`` begins with the bit's number."""
    top = F.shiftrightunsigned(column, 64 - bits)
    bit = F.expr(f"shiftleft(1, cast(shiftrightunsigned({column}, {64 - bits}) & 7 as int))")
    filled = hashes.groupBy(F.shiftright(top, 3).alias("byte")).agg(F.bit_or(bit).cast("int").alias("bits")).toArrow()
    known = np.zeros(1 << bits - 3, np.uint8)
    known[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    return known


def has_first_bits(hashes: np.ndarray, known: np.ndarray, bits: int) -> np.ndarray:
    """Which hashes may be among those the filter ``known`` was made from; none that is among them is missed."""
    bit = hashes >> np.uint64(64 - bits)
    return (known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """``rows``, a stored set of ids, marked for a broadcast join unless it is large."""
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def in_fold(key: str, folds: int, fold: int) -> F.Column:
    """Whether a row falls in one of ``folds`` parts by the CRC-32 of its key written as text; null keys are in part 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0)) == fold
