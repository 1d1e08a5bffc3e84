"""Pack documents into training sequences of a fixed number of tokens by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the
sum of squared piece lengths). A piece is a vector of what it needs of each.
Longest pieces go first; each goes to the sequence that has room in every
capacity and is left with the smallest weighted residual norm (or has the largest
weighted dot product with the piece).

What a piece needs follows from its length alone, so the packing is worked out on
the number of pieces of each length: a table of at most ``tokens`` rows, whatever
the size of the corpus. The pieces then find their place by their rank among the
pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import stored

TOKENIZER = "byte_bpe_50k"
# How the tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SEPARATOR = 0
# Texts whose pieces are held in memory at once.
BATCH = 500


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds, and how much each capacity counts when sequences are compared.

    The defaults for documents and attention cost never bind: they bound what
    ``tokens`` already allows.
    """

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 ** 2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


@lru_cache(maxsize=1)
def _encoding(folder: str | None):
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(TOKENIZER, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenized_pieces(docs: DataFrame, size: int, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and the separator, cut into pieces of ``size`` if longer.

    All pieces but the first are full. ``block`` and ``nth`` number the pieces of
    one length within the task that made them.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, nth long" + ", ids array<int>" * keep_ids
    names = [part.split()[0] for part in schema.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen = _encoding(tokenizer_dir), Counter()
        block = TaskContext.get().partitionId()
        for batch in (part.slice(first, BATCH) for part in batches for first in range(0, len(part), BATCH)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), SEPARATOR).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[start:end]
                    row = (doc_id, piece, start, end - start, zlib.crc32(own), block, seen[end - start])
                    rows.append(row + (own.astype(np.int32),) * keep_ids)
                    seen[end - start] += 1
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, schema)


def best_fit(counts: dict[int, int], capacities: Capacities = Capacities()) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as runs of pieces that lie alike.

    A run is (length, first rank, first sequence, offset): the pieces of that length
    from that rank on lie at that offset in consecutive sequences, up to the next run.
    """
    whole = np.array([capacities.tokens, capacities.documents, capacities.attention], np.int64)
    weights = np.array(capacities.weights)
    left, first, many = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, todo, rank = np.array([length, 1, length * length]), counts[length], 0
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
        while todo:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if len(fits):
                if capacities.rule == "dot":
                    best = fits[np.argmax((left[fits] / whole * (need / whole)) @ weights)]
                else:
                    best = fits[np.argmin((((left[fits] - need) / whole) ** 2) @ weights)]
                room, at, bins = left[best], first[best], many[best]
                keep = np.arange(len(left)) != best
                left, first, many = left[keep], first[keep], many[keep]
            else:
                room, at, bins = whole, sequences, todo
            # Alike pieces fill a sequence before the next of the same state is taken.
            each = int((room // need).min())
            full = min(int(bins), todo // each)
            rest = todo - full * each if full < bins else 0
            if not len(fits):
                sequences += full + (rest > 0)
                bins = full + (rest > 0)
            offset = capacities.tokens - room[0]
            states = []
            for start, n, filled in ((at, full, each), (at + full, int(rest > 0), min(rest, each)), (at + full + (rest > 0), bins - full - (rest > 0), 0)):
                if n:
                    for slot in range(filled):
                        runs.append((length, rank, start, offset + slot * length))
                        rank += n
                    todo -= n * filled
                    states.append((room - filled * need, start, n))
            left = np.concatenate([left, [s[0] for s in states]])
            first, many = np.append(first, [s[1] for s in states]), np.append(many, [s[2] for s in states])
        useful = (left > 0).all(axis=1)
        left, first, many = left[useful], first[useful], many[useful]
    return np.array(runs, np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, capacities: Capacities = Capacities(), tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Every token piece of ``docs`` with the sequence and offset it is packed at.

    Takes columns ``doc_id`` and ``text``; others are ignored. A null or empty text
    is one piece that holds the separator only. Repeated rows and null ids are
    packed as they come. Without rows the result is empty. ``keep_ids`` adds the
    token ids of each piece.
    """
    pieces = stored(tokenized_pieces(docs, capacities.tokens, tokenizer_dir, keep_ids), "token-pieces")
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("many"))
    counts = {row.length: row.many for row in per_block.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    runs = best_fit(counts, capacities)
    keys = runs[:, 0] << 44 | runs[:, 1]
    order = np.argsort(keys)
    keys, runs = keys[order], runs[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() << 44 | rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1], "offset": run[:, 3]})

    kept = [c for c in pieces.columns if c not in ("block", "nth")]
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Once written, its size is known, and the pieces need not be shuffled to meet a small table.
    starts = stored(per_block.select("length", "block", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before")), "block-starts")
    ranked = pieces.join(starts, ["length", "block"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return ranked.select(*kept, "place.*")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
