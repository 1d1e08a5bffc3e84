"""Tell the language of texts with character models smoothed by Kneser and Ney's method.

Each language has a model of the next character after the three before it. Letters
are lower-cased, and everything between them counts as one white space. The chances
of all four-character sequences, interpolated with those of shorter ones, are kept in
sorted arrays of their hashes, so that nearly every character costs one look-up. The
language under which a text has the lowest cross-entropy per character is chosen. How
sure that choice is, and from which cross-entropy on a text is taken for none of the
languages, is calibrated on labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import in_fold, mix, slices

# Longest sequence of characters; four of 16 bits fill a 64-bit key.
ORDER = 4
UNKNOWN = "und"
# Stands between texts. Texts cannot hold it, since it is no character of its own.
_BETWEEN = "\ud800"
STEP_BYTES = 1 << 18


@dataclass(frozen=True)
class Sample:
    """Labelled texts of each language to learn from and to calibrate on, and the share of the latter to be accepted."""

    learned: int = 1000
    calibrated: int = 200
    accepted: float = 0.995


@dataclass(frozen=True)
class Table:
    """Sorted hashes with a row of values for each, and where the hashes with each beginning start."""

    hashes: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    longest: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        hashes = mix(keys)
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(1, len(keys).bit_length())
        starts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)
        longest = int(np.diff(np.r_[starts, len(keys)]).max(initial=0))
        # A last hash that exceeds all others ends every search.
        return cls(np.r_[hashes, np.uint64(2**64 - 1)], np.r_[values[order], np.zeros((1, values.shape[1]))].astype(np.float32), starts, longest)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and whether the table holds it."""
        wanted = mix(keys)
        place = self.starts[wanted >> np.uint64(64 - len(self.starts).bit_length() + 1)]
        for _ in range(self.longest):
            place = place + (self.hashes[place] < wanted)
        return place, (self.hashes[place] == wanted) & (place < len(self.hashes) - 1)


@dataclass(frozen=True)
class LanguageModels:
    """Natural logarithms of chances and of what contexts leave to shorter ones, for 1 to ``ORDER`` characters.

    ``usual`` and ``spread`` are each language's cross-entropy on its own texts and its deviation
    for a text of one character; ``scale`` and ``limit`` turn cross-entropies into a score and a rejection.
    """

    languages: list[str]
    chances: list[Table] = field(default_factory=list)
    shares: list[Table] = field(default_factory=list)
    unseen: float = 0.0
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None
    scale: float = 1.0
    limit: float = np.inf


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """16-bit code of every character: letters keep theirs (the rare ones beyond share them), others are white space, 0."""
    codes = np.fromiter((code & 0xFFFF if chr(code).isalpha() else 0 for code in range(0x110000)), np.uint16, 0x110000)
    codes[ord(_BETWEEN)] = 0
    return codes


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The four characters up to each one of all texts as 64-bit keys, and where each text's keys begin.

    Texts begin after white space, of which a run counts as one character.
    """
    lower = [text.lower() for text in texts]
    points = np.frombuffer((_BETWEEN * 3 + (_BETWEEN * 3).join(lower) + _BETWEEN).encode("utf-32-le", "surrogatepass"), np.uint32)
    code = _letters()[points]
    between = points == ord(_BETWEEN)
    kept = between | (code != 0)
    kept[1:] |= code[:-1] != 0
    code, own = code[kept].astype(np.uint64), ~between[kept]
    keys = code.copy()
    for back in (1, 2, 3):
        keys[back:] |= code[:-back] << np.uint64(16 * back)
    ends = np.cumsum([len(text) + 3 for text in lower], dtype=np.int64)
    count = np.r_[0, np.cumsum(kept & ~between)]
    return keys[own], np.r_[0, count[ends]]


def sequence_counts(texts: DataFrame) -> DataFrame:
    """How often each language of ``texts`` (lang, text) has each four-character sequence."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            for lang in np.unique(langs):
                own = batch.filter(pa.array(langs == lang)).column(1)
                for first, last in slices(own):
                    keys, many = np.unique(sequences(own.slice(first, last - first).to_pylist())[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(many)], ["lang", "key", "many"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, key long, many long").groupBy("lang", "key").agg(F.sum("many").alias("many"))


def smoothed(languages: list[str], lang: np.ndarray, keys: np.ndarray, many: np.ndarray) -> LanguageModels:
    """Interpolated models from the counts ``many`` of the four-character ``keys`` in each language (by number)."""
    known, row = np.unique(keys, return_inverse=True)
    counts = np.zeros((len(known), len(languages)))
    np.add.at(counts, (row, lang), many)
    levels = [(known, counts)]
    for length in range(ORDER - 1, 0, -1):
        # Shorter sequences count once for each character that precedes them.
        keys, counts = levels[-1]
        known, row = np.unique(keys & np.uint64((1 << 16 * length) - 1), return_inverse=True)
        before = np.zeros((len(known), len(languages)))
        np.add.at(before, row, counts > 0)
        levels.append((known, before))
    unseen = 1 / (len(levels[-1][0]) + 1)
    chances, shares, lower = [], [], None
    for length, (keys, counts) in zip(range(1, ORDER + 1), levels[::-1]):
        one, two = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
        less = np.minimum(counts, np.clip(one / np.maximum(one + 2 * two, 1), 0.1, 0.9))
        contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
        total, taken = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, row, counts)
        np.add.at(taken, row, less)
        # A context that a language lacks leaves everything to the shorter one.
        left = np.where(total > 0, taken / np.maximum(total, 1), 1)
        shorter = unseen if lower is None else lower[1][np.searchsorted(lower[0], keys & np.uint64((1 << 16 * (length - 1)) - 1))]
        chance = (counts - less) / np.maximum(total, 1)[row] + left[row] * shorter
        lower = keys, chance
        chances.append(Table.of(keys, np.log(chance)))
        shares.append(Table.of(contexts, np.log(left)))
    return LanguageModels(languages, chances, shares, float(np.log(unseen)))


def log_chances(keys: np.ndarray, models: LanguageModels, length: int = ORDER) -> np.ndarray:
    """Logarithm of each sequence's last character's chance after the others, for each language."""
    if not length:
        return np.full((len(keys), len(models.languages)), models.unseen, np.float32)
    row, found = models.chances[length - 1].find(keys)
    values = models.chances[length - 1].values[row]
    rest = np.flatnonzero(~found)
    if len(rest):
        keys = keys[rest]
        row, found = models.shares[length - 1].find(keys >> np.uint64(16))
        left = np.where(found[:, None], models.shares[length - 1].values[row], 0)
        values[rest] = left + log_chances(keys & np.uint64((1 << 16 * (length - 1)) - 1), models, length - 1)
    return values


def cross_entropies(texts: list[str], models: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text under each language, and the texts' characters."""
    keys, at = sequences(texts)
    sums, many = np.zeros((len(texts), len(models.languages))), np.diff(at)
    full = np.flatnonzero(many)
    if len(full):
        sums[full] = np.add.reduceat(log_chances(keys, models).astype(np.float64), at[full])
    return -sums / np.maximum(many, 1)[:, None], many


def calibrated(models: LanguageModels, values: np.ndarray, many: np.ndarray, lang: np.ndarray, accepted: float) -> LanguageModels:
    """``models`` with the score's scale and the limit for rejection that suit labelled texts.

    Takes their cross-entropies, their characters and the number of their language.
    """
    none = np.zeros(len(models.languages))
    if not len(lang):
        return replace(models, usual=none, spread=none + 1)
    own = values[np.arange(len(lang)), lang]
    usual = np.bincount(lang, own * many, len(none)) / np.maximum(np.bincount(lang, many, len(none)), 1)
    apart = (own - usual[lang]) * np.sqrt(many)
    spread = np.sqrt(np.bincount(lang, apart ** 2, len(none)) / np.maximum(np.bincount(lang, minlength=len(none)), 1)) + 1e-3
    scales = 2.0 ** np.arange(-2, 8)
    fit = [np.mean(np.log(np.exp(-scale * (values - own[:, None])).sum(axis=1))) for scale in scales]
    return replace(models, usual=usual, spread=spread, scale=float(scales[np.argmin(fit)]), limit=float(np.quantile(apart / spread[lang], accepted)))


def measured(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Cross-entropies and characters of every one of ``texts`` (lang, text) that has any."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1), STEP_BYTES):
                rows = batch.slice(first, last - first)
                values, many = cross_entropies(rows.column(1).to_pylist(), models)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(list(values), pa.list_(pa.float64())), pa.array(many)], ["lang", "entropies", "many"])

    return texts.select("lang", "text").mapInArrow(measure, "lang string, entropies array<double>, many long").where("many > 0")


def learn_languages(docs: DataFrame, sample: Sample = Sample()) -> LanguageModels:
    """Models of all languages that ``docs`` (doc_id, lang, text) names, from a bounded sample of whole texts of each.

    Rows without language or text are left out. The sample is drawn by a hash of the text, so copies are drawn together and count once.
    """
    marked = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    totals = marked.groupBy("lang").count()
    wanted = sample.learned + sample.calibrated
    # One row for each language, which is far below any limit for a broadcast.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) * F.col("count")
    chosen = marked.join(F.broadcast(totals), "lang").withColumn("place", place).where(F.col("place") < wanted).dropDuplicates(["lang", "text"])
    # Where all texts of a language are fewer than wanted, the same share of them is kept for calibration.
    aside = F.col("place") >= F.least(F.col("count"), F.lit(wanted)) * (sample.learned / wanted)
    counts = sequence_counts(chosen.where(~aside)).toArrow()
    lang = np.array(counts["lang"].to_pylist(), dtype=object)
    if not len(lang):
        return LanguageModels([])
    languages, number = np.unique(lang.astype(str), return_inverse=True)
    models = smoothed(languages.tolist(), number, counts["key"].to_numpy().view(np.uint64), counts["many"].to_numpy())
    tests = [row for row in measured(chosen.where(aside), models).collect() if row.lang in models.languages]
    values, many = np.array([row.entropies for row in tests]), np.array([row.many for row in tests])
    return calibrated(models, values, many, np.array([models.languages.index(row.lang) for row in tests], int), sample.accepted)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` of every row of ``docs``.

    Takes columns ``doc_id`` and ``text``; others are ignored. ``lang_pred`` is ``und``,
    with score 0, if the text is null or has no letter, or no language was learned.
    ``accepted`` is false there, and where the text fits none of the languages. Ties go
    to the language that comes first in the alphabet.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for first, last in slices(batch.column(1), STEP_BYTES):
                rows = batch.slice(first, last - first)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                best, score, accepted = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), bool)
                lettered = np.flatnonzero([any(map(str.isalpha, text)) for text in texts]) if models.languages else []
                if len(lettered):
                    values, many = cross_entropies([texts[k] for k in lettered], models)
                    own = values.argmin(axis=1)
                    least = values.min(axis=1)
                    best[lettered], score[lettered] = own, 1 / np.exp(-models.scale * (values - least[:, None])).sum(axis=1)
                    accepted[lettered] = (least - models.usual[own]) * np.sqrt(many) <= models.limit * models.spread[own]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def documents_by_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table, learned from three quarters of it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    models = learn_languages(docs.where(~in_fold("doc_id", 4, 2)))
    return identify_languages(docs, models).withColumn("held_out", in_fold("doc_id", 4, 2))
