"""Find benchmark items in documents by greedy string tiling, also where passages were reordered.

Both sides are cut into runs of a few words, each with a Karp-Rabin hash. Documents
keep only runs that a filter over the benchmark's hashes lets through, and meet the
items in a join on the hash. For each document and item, the runs that lie alike
form maximal matches. The longest match is marked first, then the longest that is
left in unmarked words, and so on. The share of the item's words that is marked in
the end does not depend on the order in which its passages occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import first_bits, has_first_bits, mix, slices, stored, word_hashes

# Bits of the filter that documents are sifted with: 2 MB, whatever the size of the benchmark.
FILTER_BITS = 24


@dataclass(frozen=True)
class Tiling:
    """Shortest match in words, and the share of an item's words that makes a document contaminated."""

    words: int = 5
    coverage: float = 0.5


def seeds(table: DataFrame, key: str, words: int, known: np.ndarray | None = None, shorter: tuple[int, ...] = ()) -> DataFrame:
    """Hash and place of every run of ``words`` words, as (key, at, seed, n_words).

    A text with fewer words is one run. Runs of the ``shorter`` lengths are given too.
    Runs that the filter ``known`` rules out are left out.
    """
    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                hashes, at = word_hashes(batch.column(1).slice(first, last - first))
                counts = np.diff(at)
                owner = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(hashes)) - at[owner]
                for size in (words, *shorter):
                    # The rolling hash weighs each word by its place in the run.
                    rolled = np.zeros(len(hashes), np.uint64)
                    for k in range(size):
                        there = np.flatnonzero(place < counts[owner] - k)
                        rolled[there] += hashes[there + k] * np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64))
                    rolled = mix(rolled)
                    keep = place <= counts[owner] - size
                    if size == words:
                        # A short text is given once, here or as a run of its own length.
                        keep |= (place == 0) & ~np.isin(counts[owner], shorter)
                    if known is not None:
                        keep &= has_first_bits(rolled, known, FILTER_BITS)
                    keep = np.flatnonzero(keep)
                    columns = [batch.column(0).slice(first, last - first).take(pa.array(owner[keep])), place[keep], rolled[keep].view(np.int64), counts[owner[keep]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [key, "at", "seed", "n_words"])

    return table.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(roll, f"{key} long, at long, seed long, n_words long")


def tile(text_at: np.ndarray, item_at: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """Tiles (place in text, place in item, length) from the places of equal runs of ``words`` words, longest first."""
    order = np.lexsort((item_at, item_at - text_at))
    text_at, item_at = text_at[order], item_at[order]
    breaks = np.flatnonzero((np.diff(item_at - text_at) != 0) | (np.diff(item_at) != 1)) + 1
    starts, ends = np.r_[0, breaks], np.r_[breaks, len(order)]
    # Matches that may still be whole, by length; a match that lost words comes back with what is left of it.
    by_length: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(starts, ends):
        by_length.setdefault(int(b - a) + words - 1, []).append((int(text_at[a]), int(item_at[a])))
    in_text, in_item, tiles = set(), set(), []
    while by_length:
        length = max(by_length)
        for i, j in sorted(by_length.pop(length)):
            free = [i + k not in in_text and j + k not in in_item for k in range(length)]
            if all(free):
                tiles.append((i, j, length))
                in_text.update(range(i, i + length))
                in_item.update(range(j, j + length))
                continue
            k = 0
            while k < length:
                end = k
                while end < length and free[end]:
                    end += 1
                if end - k >= words:
                    by_length.setdefault(end - k, []).append((i + k, j + k))
                k = end + 1
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, tiling: Tiling = Tiling()) -> DataFrame:
    """Documents and the benchmark items they contain.

    Columns: ``doc_id``, ``item_id``, ``coverage`` (share of the item's words found),
    ``tiles`` (first word in the document, first word in the item, length). Takes
    ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns are ignored.
    An item of fewer words than the shortest match has to occur whole. Texts that are null or have no words, and rows without an id, match
    nothing. Repeated rows give one row. Without rows the result is empty.
    """
    items = stored(seeds(benchmark.where("item_id is not null"), "item_id", tiling.words).distinct(), "benchmark-seeds")
    known = first_bits(items, "seed", FILTER_BITS)
    # At most one row for each length below the shortest match.
    shorter = tuple(row.n_words for row in items.where(F.col("n_words") < tiling.words).select("n_words").distinct().collect())
    found = seeds(docs.where("doc_id is not null"), "doc_id", tiling.words, known, shorter)
    pairs = (
        found.join(items.withColumnsRenamed({"at": "item_at", "n_words": "item_words"}), "seed")
        .groupBy("doc_id", "item_id")
        .agg(F.first("item_words").alias("item_words"), F.collect_set(F.struct("at", "item_at")).alias("places"))
        # Too few distinct words of the item to reach the coverage.
        .where(F.size(F.array_distinct("places.item_at")) * tiling.words >= tiling.coverage * F.col("item_words"))
    )

    @F.pandas_udf("array<struct<doc_word:long,item_word:long,length:long>>")
    def tiles(places: pd.Series, item_words: pd.Series) -> pd.Series:
        def one(own, many):
            at = np.array([(p["at"], p["item_at"]) for p in own], np.int64)
            return [dict(zip(("doc_word", "item_word", "length"), t)) for t in tile(at[:, 0], at[:, 1], min(tiling.words, many))]

        return pd.Series([one(own, many) for own, many in zip(places, item_words)])

    tiled = pairs.select("doc_id", "item_id", "item_words", tiles("places", "item_words").alias("tiles"))
    marked = F.aggregate("tiles", F.lit(0).cast("long"), lambda total, t: total + t["length"])
    return tiled.select("doc_id", "item_id", (marked / F.col("item_words")).alias("coverage"), "tiles").where(F.col("coverage") >= tiling.coverage)


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
