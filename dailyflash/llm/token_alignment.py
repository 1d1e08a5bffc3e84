"""Align the tokens that two tokenizers make of the same text, and count which tokens go together.

Both tokenizations cover the same bytes. Where a token of each ends at the same byte,
the text can be cut. An interval of tokens is cut at the shared end nearest its middle,
which is found by bisecting the ends of either side in turn, and both halves are cut
further. An interval without a shared end inside is a group. All intervals of a batch
of texts are cut at the same time. Within a group, tokens whose bytes overlap are linked.

How many documents hold a pair of linked tokens is counted over the whole corpus. Pairs
that many documents hold are looked up in a table of bounded size, which serves nearly
all links; the others are joined with their counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packing import _encoding
from .words import slices, stored

PIECES = "piece_bpe_32k.model"
# Token ids have at most this many bits.
ID_BITS = 20
# Most pairs of the table that is sent to every task (16 bytes each).
TABLE_PAIRS = 500_000
STEP_BYTES = 1 << 18
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


class Tokenizers:
    """Token ids and lengths in bytes of both tokenizers, for texts that both give back byte by byte."""

    def __init__(self, folder: str):
        import sentencepiece

        self.bytes_bpe = _encoding(folder)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.bytes_a = [self.bytes_bpe.decode_single_token_bytes(i) for i in range(self.bytes_bpe.n_vocab)]
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in own]) for own in (self.bytes_a, self.bytes_b))
        # Ids as text after each of the three separators.
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([f"{mark}{i}" for mark in ",;|" for i in range(most)], dtype=object).reshape(3, most)

    def _piece_bytes(self, piece: int) -> bytes:
        name = self.pieces.id_to_piece(piece)
        return bytes([int(name[3:5], 16)]) if self.pieces.is_byte(piece) else name.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a white space before it; none if the text is empty or a tokenizer changes it."""
        a, b = [], []
        for text, pieces in zip(texts, self.pieces.encode(texts, num_threads=1)):
            spaced = f" {text}"
            same = text and b"".join(map(self.bytes_b.__getitem__, pieces)) == spaced.encode()
            a.append(self.bytes_bpe.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64) if same else np.zeros(0, np.int64))
            b.append(np.array(pieces if same else [], np.int64))
        return a, b


@lru_cache(maxsize=1)
def _tokenizers(folder: str | None) -> Tokenizers:
    return Tokenizers(folder or os.environ["TOKENIZER_DIR"])


def shared_ends(a: np.ndarray, b: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the rising ends ``a`` and ``b`` of all ends that both have, given the positions ``whole`` in ``a`` of some.

    The last position of ``a`` has to be among those given. The intervals between the given ends are cut in halves.
    """
    cuts = [whole]
    first, last = np.r_[0, whole[:-1] + 1], whole
    while len(first):
        # Ends inside an interval are those before its last token's.
        open_ = last > first
        first, last = first[open_], last[open_]
        middle = (first + last) // 2
        found = np.full(len(first), -1)
        for step in (1, -1):
            side, left = ("left", 0) if step == 1 else ("right", 1)
            at = middle - left
            seek = np.flatnonzero((found < 0) & (at >= first) & (at < last))
            at = at[seek]
            while len(seek):
                # The next end of b in this direction, and then the next of a from there.
                there = np.searchsorted(b, a[at], side) - left
                same = b[there] == a[at]
                found[seek[same]] = at[same]
                seek, there = seek[~same], there[~same]
                at = np.searchsorted(a, b[there], side) - left
                inside = (at >= first[seek]) & (at < last[seek]) & (there >= 0)
                seek, at = seek[inside], at[inside]
        cut = found >= 0
        first, last, middle, found = first[cut], last[cut], middle[cut], found[cut]
        cuts.append(found)
        # Between the middle and the cut nothing is shared, so the half that holds the middle ends there.
        before, after = found >= middle, found < middle
        first, last = np.r_[first, np.where(after, last, found + 1)], np.r_[np.where(before, np.minimum(middle, found), found), last]
    shared = np.sort(np.concatenate(cuts))
    return shared, np.searchsorted(b, a[shared])


def aligned(a: list[np.ndarray], b: list[np.ndarray], tokenizers: Tokenizers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Groups and links of each text, all links as (text, pair of ids), and the groups written out and hashed."""
    texts, many_a, many_b = len(a), np.array([len(own) for own in a]), np.array([len(own) for own in b])
    a, b = np.concatenate(a), np.concatenate(b)
    if not len(a):
        return np.zeros(texts, int), np.zeros(texts, int), np.zeros(0, int), np.zeros(0, int), [""] * texts
    ends_a, ends_b = np.cumsum(tokenizers.lengths_a[a]), np.cumsum(tokenizers.lengths_b[b])
    bounds = np.cumsum(many_a)
    cuts_a, cuts_b = shared_ends(ends_a, ends_b, np.unique(bounds[many_a > 0] - 1))
    from_a, from_b = np.r_[0, cuts_a[:-1] + 1], np.r_[0, cuts_b[:-1] + 1]
    size_a, size_b = cuts_a - from_a + 1, cuts_b - from_b + 1
    group_a, group_b = np.repeat(np.arange(len(cuts_a)), size_a), np.repeat(np.arange(len(cuts_a)), size_b)

    # A token alone on its side of a group overlaps all tokens of the other side.
    low, high = from_b[group_a], cuts_b[group_a]
    mixed = np.flatnonzero((size_a > 1)[group_a] & (size_b > 1)[group_a])
    low[mixed] = np.searchsorted(ends_b, ends_a[mixed] - tokenizers.lengths_a[a[mixed]], "right")
    high[mixed] = np.searchsorted(ends_b, ends_a[mixed])
    links = high - low + 1
    one = np.repeat(np.arange(len(a)), links)
    other = np.arange(len(one)) - np.repeat(np.cumsum(links) - links - low, links)
    owner = np.repeat(np.arange(texts), many_a)

    marks = np.empty(len(a) + len(b), object)
    text_starts = np.r_[0, np.cumsum(many_a + many_b)]
    marks[np.arange(len(a)) + from_b[group_a]] = tokenizers.written[np.where(np.arange(len(a)) == from_a[group_a], 1, 0), a]
    marks[np.arange(len(b)) + cuts_a[group_b] + 1] = tokenizers.written[np.where(np.arange(len(b)) == from_b[group_b], 2, 0), b]
    marks = marks.tolist()
    digests = [hashlib.sha256("".join(marks[i:j])[1:].encode()).hexdigest() if j > i else "" for i, j in zip(text_starts, text_starts[1:])]
    return np.bincount(owner[cuts_a], minlength=texts), np.bincount(owner, links, texts).astype(int), owner[one], a[one] << ID_BITS | b[other], digests


def aligned_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of every document, with its distinct ``pairs`` of linked ids and how often each occurs in it.

    ``row`` numbers the documents; a pair is the first tokenizer's id times 2 ** ``ID_BITS`` plus the second one's.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, row = _tokenizers(tokenizer_dir), TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, last in slices(batch.column(1), STEP_BYTES):
                rows = batch.slice(first, last - first)
                a, b = tokenizers.encode([text or "" for text in rows.column(1).to_pylist()])
                groups, links, owner, pairs, digests = aligned(a, b, tokenizers)
                keys, times = np.unique(owner << 2 * ID_BITS | pairs, return_counts=True)
                at = pa.array(np.searchsorted(keys >> 2 * ID_BITS, np.arange(len(rows) + 1)).astype(np.int32))
                columns = [
                    pa.array(np.arange(row, row + len(rows))), rows.column(0), pa.array([len(own) for own in a], pa.int64()), pa.array([len(own) for own in b], pa.int64()),
                    pa.array(groups), pa.array(links), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(at, pa.array(keys & (1 << 2 * ID_BITS) - 1)), pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32))),
                ]
                row += len(rows)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, schema)


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How two tokenizers' tokens of every row of ``docs`` correspond, and how usual that is in the corpus.

    ``n_a`` and ``n_b`` are the tokens of the byte-level and of the piece tokenizer,
    ``n_groups`` the stretches between shared ends and ``n_links`` the pairs of tokens
    that overlap. A pair's count is the number of rows that hold it. ``count_sum`` adds
    up the counts of all links, and ``n_best`` is how many links have the highest count
    of their first token. ``groups_sha256`` is a digest of the groups' ids.

    Takes columns ``doc_id`` and ``text``; others are ignored. A null or empty text, or
    one that a tokenizer changes, has no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own. Without rows the result is empty.
    """
    rows = stored(aligned_documents(docs, tokenizer_dir), "aligned-documents")
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("many")), "linked-pairs")
    # One row for each token of a vocabulary.
    best = counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("many").alias("many")).toArrow()
    highest = np.zeros(int(best["a"].to_numpy().max(initial=0)) + 1, np.int64)
    highest[best["a"].to_numpy()] = best["many"].to_numpy()
    # The lowest count from which on all pairs fit in the table.
    least, held = None, 0
    for level in counts.groupBy("many").agg(F.count("*").alias("pairs")).orderBy(F.desc("many")).toLocalIterator():
        held += level.pairs
        if held > table_pairs:
            break
        least = level.many
    table = counts.where(F.col("many") >= least if least else F.lit(False)).orderBy("pair").toArrow()
    known, known_many = np.r_[table["pair"].to_numpy(), np.int64(2**62)], np.r_[table["many"].to_numpy(), np.int64(0)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, lists = batch.column(0).to_numpy(), batch.column(1)
            pairs, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(row)), lists.value_lengths().to_numpy())
            place = np.searchsorted(known, pairs)
            many = np.where(known[place] == pairs, known_many[place], 0)
            # Whole numbers below 2**53 stay exact in these sums.
            total = np.bincount(owner, times * many, len(row)).astype(np.int64)
            usual = np.bincount(owner, times * (many == highest[pairs >> ID_BITS]), len(row)).astype(np.int64)
            rest = np.flatnonzero(many == 0)
            nothing = np.zeros(len(rest), np.int64)
            # A document's own row has a key that no pair has, so that these rows spread over the join's tasks.
            columns = [np.r_[row, row[owner[rest]]], np.r_[-1 - row, pairs[rest]], np.r_[np.zeros(len(row), np.int64), times[rest]],
                       np.r_[np.zeros(len(row), np.int64), highest[pairs[rest] >> ID_BITS]], np.r_[usual, nothing], np.r_[total, nothing]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["row", "pair", "times", "highest", "n_best", "count_sum"])

    looked = rows.select("row", "pairs", "times").mapInArrow(look_up, "row long, pair long, times long, highest long, n_best long, count_sum long")
    joined = looked.join(counts.where(F.col("many") < least if least else F.lit(True)), "pair", "left")
    sums = joined.groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("many") == F.col("highest"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce("many", F.lit(0)) * F.col("times")).alias("count_sum"))
    return rows.drop("pairs", "times").join(sums, "row").select(COLUMNS)


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token alignment of the whole ``documents`` table, with tokenizers from the folder that TOKENIZER_DIR names."""
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
