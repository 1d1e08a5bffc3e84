"""Grade texts with an ordinal cumulative-link model trained on graded ratings.

One set of weights over hashed text features gives every text a position on a
line. Ordered thresholds cut the line into grades: the chance of a grade above k is
the logistic function of the position less threshold k. From these chances follow
the expected grade and the chance of reaching a grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import in_fold, segment_sums, slices, text_bytes, word_hashes

WORD_BITS = 16
# Shares of a text that are cut into steps of their own: capitals, digits, marks, white space, repeated words, word length.
SHAPES, STEPS = 6, 12
FEATURES = (1 << WORD_BITS) + SHAPES * STEPS


@dataclass(frozen=True)
class Training:
    """Bound on the labelled texts of one grade that are learned from, and the steps of the fit."""

    texts_per_grade: int = 4000
    rounds: int = 150
    ridge: float = 1e-5


@dataclass(frozen=True)
class GradeModel:
    """Feature weights, the grades in order, and the thresholds between them."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: np.ndarray


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and where each text's features begin."""
    words, at = word_hashes(texts)
    data, offsets = text_bytes(texts)
    counts, size = np.diff(at), np.maximum(np.diff(offsets), 1)
    n = np.maximum(counts, 1)
    of = lambda low, high: segment_sums(((data >= low) & (data <= high)).astype(np.int64), offsets)
    letters_and_more = of(48, 57) + of(65, 90) + of(97, 122) + of(128, 255)
    white = of(9, 13) + of(32, 32)
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    shares = [of(65, 90) / size, of(48, 57) / size, (size - letters_and_more - white) / size, white / size, segment_sums(again, at) / n, np.minimum(size / n, 30) / 30]
    # Square roots tell small shares apart.
    steps = np.minimum((np.sqrt(np.clip(shares, 0, 1)) * STEPS).astype(np.int64), STEPS - 1)
    shapes = ((1 << WORD_BITS) + np.arange(SHAPES)[:, None] * STEPS + steps).T
    features = np.empty(len(words) + SHAPES * len(counts), np.int64)
    values = np.empty(len(features), np.float32)
    begins = at + SHAPES * np.arange(len(at))
    shape_places = begins[:-1, None] + np.arange(SHAPES)
    word_places = np.ones(len(features), bool)
    word_places[shape_places] = False
    features[shape_places], values[shape_places] = shapes, 1
    features[word_places] = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    values[word_places] = np.repeat(10 / n, counts)
    return features, values, begins


def fit_grades(features: np.ndarray, values: np.ndarray, begins: np.ndarray, ranks: np.ndarray, levels: int, training: Training) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the given ranks (0 to levels - 1) likeliest, all ranks counting alike."""
    owner = np.repeat(np.arange(len(ranks)), np.diff(begins))
    share = 1 / np.bincount(ranks, minlength=levels)[ranks] / levels
    shares = np.array([share[ranks > k].sum() for k in range(levels - 1)])
    # The first threshold, then the logarithms of the distances between them.
    middle = -np.log(shares / (1 - shares))
    free = np.r_[np.zeros(FEATURES), middle[:1], np.log(np.maximum(np.diff(middle), 1e-3))]
    mean, spread = np.zeros_like(free), np.zeros_like(free)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
    for step in range(1, training.rounds + 1):
        gaps = np.exp(free[FEATURES + 1:])
        cuts = np.r_[-np.inf, free[FEATURES] + np.r_[0, np.cumsum(gaps)], np.inf]
        place = np.bincount(owner, free[features] * values, minlength=len(ranks))
        above, below = logistic(cuts[ranks + 1] - place), logistic(cuts[ranks] - place)
        above[ranks == levels - 1], below[ranks == 0] = 1, 0
        inside = np.maximum(above - below, 1e-9)
        pull = share * (above + below - 1)
        at_cut = np.bincount(ranks, share * above * (1 - above) / inside, minlength=levels)[:-1]
        at_cut -= np.bincount(ranks, share * below * (1 - below) / inside, minlength=levels)[1:]
        later = np.cumsum(at_cut[::-1])[::-1]
        slope = np.r_[np.bincount(features, pull[owner] * values, minlength=FEATURES) - training.ridge * free[:FEATURES], later[0], later[1:] * gaps]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        free = free + 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return free[:FEATURES].astype(np.float32), free[FEATURES] + np.r_[0, np.cumsum(np.exp(free[FEATURES + 1:]))]


def train(docs: DataFrame, ratings: DataFrame, training: Training = Training()) -> GradeModel:
    """A model from the texts of ``docs`` that ``ratings`` (doc_id, grade) grades; rows without a grade are left out."""
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    grades = sorted(row.grade for row in rated.select("grade").distinct().collect())
    if len(grades) < 2:
        return GradeModel(np.zeros(FEATURES, np.float32), tuple(grades or [0]), np.zeros(0))
    chosen = None
    for grade in grades:
        some = rated.where(F.col("grade") == grade).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.texts_per_grade)
        chosen = some if chosen is None else chosen.union(some)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                features, values, begins = text_features(batch.column(1).slice(first, last - first))
                for k, grade in enumerate(batch.column(0).slice(first, last - first).to_pylist()):
                    own, place = np.unique(features[begins[k]:begins[k + 1]], return_inverse=True)
                    sums = np.bincount(place, values[begins[k]:begins[k + 1]]).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([pa.array([grade], pa.int32()), pa.array([own.astype(np.int32).tobytes()]), pa.array([sums.tobytes()])], ["grade", "features", "values"])

    # The chosen ids are bounded by the training's limit, so they fit a broadcast.
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("grade", "text")
    rows = sample.mapInArrow(featured, "grade int, features binary, values binary").toPandas()
    # Grades whose texts are all gone cannot be learned; the others still can.
    grades = sorted(int(grade) for grade in rows["grade"].unique())
    if len(grades) < 2:
        return GradeModel(np.zeros(FEATURES, np.float32), tuple(grades or [0]), np.zeros(0))
    features = np.frombuffer(b"".join(rows["features"]), np.int32)
    values = np.frombuffer(b"".join(rows["values"]), np.float32)
    begins = np.r_[0, np.cumsum(rows["features"].map(len))] // 4
    weights, thresholds = fit_grades(features, values, begins, np.searchsorted(grades, rows["grade"]), len(grades), training)
    return GradeModel(weights, tuple(grades), thresholds)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``top_chance`` (of the highest grade) of every row of ``docs``.

    Takes columns ``doc_id`` and ``text``; others are ignored. A null text is
    graded as an empty one. Repeated rows are graded alike; without rows the result
    is empty.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                features, values, begins = text_features(batch.column(1).slice(first, last - first))
                place = segment_sums((model.weights[features] * values).astype(np.float64), begins)
                above = 1 / (1 + np.exp(np.clip(model.thresholds - place[:, None], -30, 30)))
                expected = model.grades[0] + above @ np.diff(model.grades)
                top = above[:, -1] if above.shape[1] else np.ones(len(place))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(expected, pa.float64()), pa.array(top)], ["doc_id", "expected_grade", "top_chance"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(grade, "doc_id long, expected_grade double, top_chance double")


def judge_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Grades of every row of ``docs``, learned from three quarters of ``labels`` (doc_id, quality).

    ``held_out`` marks the documents whose ratings were not learned from. ``keep`` is
    1 where the chance of the highest grade is at least ``least``.
    """
    model = train(docs, labels.where(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("grade")))
    return grade_texts(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "expected_grade", "top_chance", (F.col("top_chance") >= least).cast("int").alias("keep"))


def graded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected grade of every text of the ``documents`` table."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
