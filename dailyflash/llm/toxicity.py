"""Score texts for toxicity with a subsequence string kernel.

Two phrases are alike in this kernel when they share four characters in order, also
with a gap of up to two others or with one between each; every gap lowers the share. Inserted
characters and unseen endings of an insult therefore cost little. Letters that stand
alone in a row ("i d i o t") are read as one word, and subsequences reach over the
white space within phrases of up to three words. A support vector machine over the
kernel is trained on words of labelled texts, and on phrases of those toxic texts that
no single word gives away, in the space that a set of landmarks spans (the Nyström
method). Its decision is a weighted sum of kernel values with the landmarks, which
folds into one weight for each subsequence, so that whole texts are scored with table
look-ups. The most toxic word or phrase decides on a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import in_fold, shingle_sets, slices, stored

# Distances between the four characters, and what each character passed over leaves of a share.
STEPS = ((1, 1, 1), (2, 1, 1), (1, 2, 1), (1, 1, 2), (2, 2, 2), (3, 1, 1), (1, 3, 1), (1, 1, 3))
GAP = 0.7
# Most words of a phrase.
PHRASE = 3
# Texts are scored in steps of about this many bytes, which stay in a processor's cache.
STEP_BYTES = 1 << 17
# Subsequences are told apart by a hash of this many bits.
TABLE_BITS = 20
# Characters as 6-bit codes: 0 white space, 1-26 letters, 27 digits, 28 and above the bytes of other letters.
# Other ASCII characters are skipped, so that marks within or after a word change nothing.
_SKIPPED = 255
_CODE = np.full(256, _SKIPPED, np.int32)
_CODE[48:58] = 27
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
_CODE[[9, 10, 11, 12, 13, 32]] = 0
_CODE[128:192] = 29 + np.arange(64) % 32
_CODE[192:] = 61 + np.arange(64) % 3

_SPACES = str.maketrans("\t\n\v\f\r", "     ")
_MARKS = r"[\x00-\x08\x0E-\x1F\x21-\x2F\x3A-\x60\x7B-\x7F]+"
# The white space between two letters that stand alone.
_BETWEEN_LETTERS = r"(?<![^ ][^ ])(?<=[^ ]) (?=[^ ](?: |$))"


@dataclass(frozen=True)
class Training:
    """Bounds of what is learned from: labelled texts of each class, words, landmarks among them, and rounds of mistakes."""

    toxic_texts: int = 5000
    clean_texts: int = 10_000
    words: int = 20_000
    landmarks: int = 600
    rounds: int = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subsequence, the machine's offset, and the curve from decision to probability.

    Phrases of several words have a machine of their own, if any are known to insult.
    """

    weights: np.ndarray
    offset: float = 0.0
    phrases: ToxicityModel | None = None
    slope: float = 1.0
    base: float = -3.0


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, with one white space before each word and one at the end, and where each text's words begin.

    Letters that stand alone in a row make one word.
    """
    joined = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode(), np.uint8)
    code = _CODE[joined]
    kept = code != _SKIPPED
    begins = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum([len(t.encode()) + 1 for t in texts], dtype=np.int64)]]
    code, letters = code[kept], np.r_[0, np.cumsum((joined[kept] & 0xC0) != 0x80)]
    space = code == 0
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text, alone = np.searchsorted(begins, starts), letters[ends] - letters[starts] == 1
    fresh = np.ones(len(starts), bool)
    fresh[1:] = ~(alone[1:] & alone[:-1] & (text[1:] == text[:-1]))
    wanted = ~space
    wanted[starts[fresh] - 1] = wanted[-1] = True
    return code[wanted], np.searchsorted(text[fresh], np.arange(1, len(texts) + 2))


def subsequences(code: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """Of each step pattern its length, its share, and the hash of the subsequence that begins at each place."""
    # The hash of four codes is the sum of one part for each of them.
    one, two, three, four = (code.astype(np.uint32) * np.uint32((0x9E3779B1 << shift) & 0xFFFFFFFF) for shift in (18, 12, 6, 0))
    for a, b, c in STEPS:
        most = len(code) - a - b - c
        if most > 0:
            whole = one[:most] + two[a:a + most]
            whole += three[a + b:a + b + most]
            whole += four[a + b + c:]
            whole >>= np.uint32(32 - TABLE_BITS)
            yield a + b + c, GAP ** (a + b + c - 3), whole


# Squared length of the feature vector of so many bytes, as if no subsequence occurred twice; from 7 on it grows evenly.
_SIZES = np.array([sum(GAP ** (2 * sum(steps) - 6) * max(letters + 2 - sum(steps), 0) for steps in STEPS) for letters in range(9)])


def _scale(letters: np.ndarray) -> np.ndarray:
    """Length of the feature vector of a word or phrase of so many bytes."""
    return np.sqrt(np.maximum(_SIZES[np.minimum(letters, 8)] + (_SIZES[8] - _SIZES[7]) * np.maximum(letters - 8, 0), 1))


def phrase_decisions(texts: list[str], weights: np.ndarray, most_words: int = PHRASE) -> tuple[np.ndarray, np.ndarray]:
    """Weighted kernel sums of the phrases of one to ``most_words`` words from every word on, and where each text's words begin.

    A phrase that would reach beyond its text has minus infinity.
    """
    code, at = characters(texts)
    spaces = np.flatnonzero(code == 0)
    count, passed = len(spaces) - 1, np.cumsum(code == 0, dtype=np.int32)
    decisions = np.full((most_words, count), -np.inf)
    if not count:
        return decisions, at
    by_length: dict[int, np.ndarray] = {}
    for length, share, own in subsequences(code):
        values = weights.take(own.view(np.int32), mode="clip")
        values *= np.float32(share)
        by_length[length] = by_length[length] + values if length in by_length else values
    # Sums by the number of white spaces between first and last character; either of these may be one itself.
    sums = np.zeros((most_words, len(code)))
    for length, values in by_length.items():
        inner = passed[length - 1:-1] - passed[:-length]
        for over in range(most_words):
            sums[over, :len(values)] += values * (inner == over)
    sums = np.add.reduceat(sums, spaces[:-1], axis=1)
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    for more in range(min(most_words, count)):
        most = count - more
        total = sum(sums[over, k:k + most] for over in range(more + 1) for k in range(more - over + 1))
        total = total / _scale(spaces[more + 1:] - spaces[:most] - 1)
        decisions[more, :most] = np.where(text[more:] == text[:most], total, -np.inf)
    return decisions, at


def word_decisions(texts: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted kernel sum of every word, and where each text's words begin."""
    decisions, at = phrase_decisions(texts, weights, 1)
    return decisions[0], at


def _features(phrases: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, hash and share of every subsequence, phrase by phrase, and the scale of each phrase."""
    code, at = characters(phrases)
    spaces = np.flatnonzero(code == 0)
    owner = np.r_[np.repeat(np.arange(len(phrases)), np.diff(at)), len(phrases)][np.cumsum(code == 0) - 1]
    found = []
    for length, share, own in subsequences(code):
        inside = np.flatnonzero(owner[:-length] == owner[length - 1:-1])
        found.append((owner[inside], own[inside], np.full(len(inside), share, np.float32)))
    phrase, own, share = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.argsort(phrase, kind="stable")
    return phrase[order], own[order], share[order], _scale(np.maximum(spaces[at[1:]] - spaces[at[:-1]] - 1, 0))


def folded(landmarks: list[str], shares: np.ndarray) -> np.ndarray:
    """Weight of each subsequence in the weighted sum of kernels with the landmarks."""
    phrase, own, share, scale = _features(landmarks)
    return np.bincount(own, share * (shares / scale)[phrase], 1 << TABLE_BITS).astype(np.float32)


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of words or phrases with landmarks."""
    values = np.zeros((len(words), len(landmarks)), np.float32)
    parts = [(first, _features(words[first:first + 2000])) for first in range(0, len(words), 2000)]
    # A few landmarks at a time, so that the table of their subsequences stays small.
    for left in range(0, len(landmarks), 100):
        phrase, own, share, scale = _features(landmarks[left:left + 100])
        used, row = np.unique(own, return_inverse=True)
        table = np.bincount(row * len(scale) + phrase, share / scale[phrase], len(used) * len(scale)).reshape(len(used), len(scale)).astype(np.float32)
        known = np.full(1 << TABLE_BITS, -1, np.int32)
        known[used] = np.arange(len(used))
        for first, (phrase, own, share, scale) in parts:
            rows = known[own]
            hit = np.flatnonzero(rows >= 0)
            if len(hit):
                word, begins = np.unique(phrase[hit], return_index=True)
                values[first + word, left:left + 100] = np.add.reduceat(table[rows[hit]] * share[hit, None], begins) / scale[word, None]
    return values


def fit_machine(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, ridge: float = 0.2) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last value is the offset.

    Each row counts with one weight as toxic and with another as clean.
    """
    x = np.c_[features, np.ones(len(features), np.float32)]
    w, damp = np.zeros(x.shape[1]), ridge * np.r_[np.ones(x.shape[1] - 1), 1e-3]
    for _ in range(20):
        decision = x @ w.astype(np.float32)
        up, down = toxic * (decision < 1), clean * (decision > -1)
        curve = (x * (up + down)[:, None].astype(np.float32)).T @ x
        target = np.linalg.solve(curve + np.diag(damp), x.T @ (up - down))
        if np.abs(target - w).max() < 1e-3:
            break
        w = w + 0.7 * (target - w)
    return w


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks; rows without label are left out."""
    marked = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in ((1, training.toxic_texts), (0, training.clean_texts))
    ]
    shares = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    if len(shares) < 2:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), base=6.0 if 1 in shares else -6.0)
    # The chosen rows are bounded by the training's limits, so they fit a broadcast.
    sample = stored(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "toxicity-sample")
    taken = [min(shares[1], training.toxic_texts), min(shares[0], training.clean_texts)]
    usual = taken[0] / sum(taken)
    counts = _phrase_counts(sample, 1, usual)
    half = training.words // 2
    top = counts.orderBy(F.desc("excess"), "word").limit(half).toPandas()
    rest = counts.where("clean > 0").orderBy(F.xxhash64("word"), "word").limit(half).toPandas()
    words = np.r_[top["word"], rest["word"]].tolist()
    if not words:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32))
    toxic, clean = (np.r_[top[name], rest[name]].astype(float) for name in ("toxic", "clean"))

    weight = np.log1p(toxic + clean)
    share = toxic * 0.1 / usual / (toxic * 0.1 / usual + clean * 0.9 / (1 - usual))
    up, down = weight * share, weight * (1 - share)
    some = training.landmarks // 3
    landmarks = list(dict.fromkeys([*top["word"][:some], *rest["word"][:some]]))
    # Clear insults are also learned with characters put in between.
    clear = [k for k in np.flatnonzero(share > 0.9)[:some] if toxic[k] >= 5 and len(words[k]) >= 5]
    disguised = [form for w in (words[k] for k in clear) for form in (w[:2] + "00" + w[2:], w[:len(w) // 2] + "00" + w[len(w) // 2:], w[:2] + "0" + w[2:-1] + "0" + w[-1:])]
    words, up, down = [*words, *disguised], np.r_[up, np.repeat(up[clear], 3)], np.r_[down, np.zeros(len(disguised))]
    model = _fitted(words, up, down, landmarks)
    seen = _decided(sample, model)
    # Harmless words that a machine takes for insults are learned in further rounds.
    for _ in range(training.rounds):
        wrong = seen[(seen["toxic"] == 0) & (seen["decision"] > -0.5)].groupby("word")["decision"].agg(["max", "size"]).sort_values("max", ascending=False)
        if not len(wrong):
            break
        hard = wrong.index.tolist()
        landmarks = list(dict.fromkeys([*landmarks, *hard[:some]]))
        words, up, down = [*words, *hard], np.r_[up, np.zeros(len(hard))], np.r_[down, 1 + np.log1p(wrong["size"])]
        model = _fitted(words, up, down, landmarks)
        seen = _decided(sample, model)
    # Toxic texts in which no word stands out are told by phrases that they have in common.
    missed = seen[(seen["toxic"] == 1) & (seen["decision"] < -0.5)]["doc_id"].tolist()
    if missed:
        missed = F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in missed], "doc_id long"))
        missed = sample.where("toxic = 1").join(missed, "doc_id", "left_semi").select(sample.columns)
        common = stored(_phrase_counts(missed, PHRASE, usual).where("word like '% %' and toxic >= 3").orderBy(F.desc("toxic"), "word").limit(training.words), "toxic-phrases")
        found = _phrase_counts(missed.union(sample.where("toxic = 0")), PHRASE, usual, common.select("word")).toPandas() if not common.isEmpty() else common.toPandas()
        found = found.sort_values(["excess", "word"], ascending=[False, True])
        telling = found[found["toxic"] > 9 * found["clean"]][:some]
        if len(telling):
            usual_ones = found[found["toxic"] <= found["clean"]]["word"][:half].tolist()
            # The words of a telling phrase are harmless by themselves, and so are they beside other words.
            parts = sorted({word for phrase in telling["word"] for word in phrase.split(" ")})
            others = [f"{a} {b}" for a, b in zip(parts * 2, [*rest["word"][:len(parts)], *parts[::-1]]) if f"{a} {b}" not in set(telling["word"])]
            harmless = [*usual_ones, *parts, *others, *(" ".join(pair) for pair in zip(rest["word"][::2], rest["word"][1::2]))]
            own = [*telling["word"], *harmless]
            told = np.r_[np.log1p(telling["toxic"]), np.zeros(len(harmless))]
            phrases = _fitted(own, told, np.r_[np.zeros(len(telling)), np.ones(len(harmless))], list(dict.fromkeys([*telling["word"], *harmless[:some]])))
            model = replace(model, phrases=phrases)
            seen = _decided(sample, model)
    sides = seen["toxic"].to_numpy(float)
    usual_in_seen = {1: shares[1] / max(1, sides.sum()), 0: shares[0] / max(1, (1 - sides).sum())}
    slope, base = fit_curve(seen["decision"].to_numpy(), sides, np.where(sides == 1, usual_in_seen[1], usual_in_seen[0]))
    return replace(model, slope=slope, base=base)


def _phrase_counts(sample: DataFrame, most: int, usual: float, only: DataFrame | None = None) -> DataFrame:
    """Phrases of up to ``most`` words, or ``only`` some of them, with the number of toxic and clean texts that hold them.

    ``excess`` tells how much more often a phrase stands in toxic texts than their ``usual`` share explains.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1), STEP_BYTES):
                rows = batch.slice(first, last - first)
                # Near copies mostly share the least hash of their word triples, under which they count once.
                triples, at = shingle_sets(rows.column(1), 3)
                least = np.r_[triples, np.uint64(0)][at[:-1]].view(np.int64)
                words = [bare_words(text or "") for text in rows.column(1).to_pylist()]
                phrases = [list({" ".join(own[k:k + size]) for size in range(1, most + 1) for k in range(len(own) - size + 1)}) for own in words]
                many = [len(own) for own in phrases]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(np.repeat(np.arange(len(rows)), many))), pa.array(np.repeat(least, many)), pa.array([w for own in phrases for w in own], pa.string())],
                    ["toxic", "like", "word"])

    places = sample.select("toxic", "text").mapInArrow(cut, "toxic int, like long, word string")
    if only is not None:
        places = places.join(F.broadcast(only), "word", "left_semi")
    counts = places.groupBy("word", "like", "toxic").agg(F.lit(1).alias("one")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    return counts.withColumn("excess", (F.col("toxic") - (F.col("toxic") + F.col("clean")) * usual) / F.sqrt(F.col("toxic") + F.col("clean")))


def _fitted(words: list[str], toxic: np.ndarray, clean: np.ndarray, landmarks: list[str]) -> ToxicityModel:
    """A machine over the space that the landmarks span, from words with a weight for each side."""
    own = kernel(landmarks, landmarks)
    scales, axes = np.linalg.eigh((own + own.T) / 2)
    useful = scales > 1e-3 * scales.max()
    project = axes[:, useful] / np.sqrt(scales[useful])
    w = fit_machine(kernel(words, landmarks) @ project.astype(np.float32), toxic, clean)
    return ToxicityModel(folded(landmarks, project @ w[:-1]), float(w[-1]))


def _decided(sample: DataFrame, model: ToxicityModel):
    """Mark, decision and deciding phrase of every text of the bounded sample, on the driver."""
    return sample.select("doc_id", "toxic", "text").mapInArrow(_decider(model, ["toxic"], True), "doc_id long, toxic int, decision double, word string").toPandas()


def fit_curve(decisions: np.ndarray, marks: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve through marked decisions."""
    x, w = np.c_[decisions, np.ones(len(decisions))], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (marks - p)) - 0.01 * w
        w = w + np.clip(np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope), -3, 3)
    return float(w[0]), float(w[1])


def _decider(model: ToxicityModel, kept: list[str], with_word: bool = False):
    """Arrow function from (doc_id, kept columns, text) to the decision on each text's most toxic phrase, and that phrase."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(batch.num_columns - 1), STEP_BYTES):
                rows = batch.slice(first, last - first)
                texts = [text or "" for text in rows.column(rows.num_columns - 1).to_pylist()]
                words, at = word_decisions(texts, model.weights)
                phrases = words[None]
                if model.phrases:
                    several = phrase_decisions(texts, model.phrases.weights)[0][1:]
                    phrases = np.r_[phrases, several + model.phrases.offset - model.offset]
                    words = phrases.max(axis=0)
                # A text without words is as harmless as a word that shares nothing with any landmark.
                most, full = np.zeros(len(texts)), np.flatnonzero(np.diff(at))
                if len(full):
                    most[full] = np.maximum.reduceat(words, at[full])
                columns = [*rows.columns[:-1], pa.array(most + model.offset)]
                if with_word:
                    places = [int(words[a:b].argmax()) if b > a else None for a, b in zip(at, at[1:])]
                    sizes = phrases.argmax(axis=0) + 1
                    columns.append(pa.array([None if k is None else " ".join(bare_words(text)[k:k + sizes[a + k]]) for a, k, text in zip(at, places, texts)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *kept, "decision", *["word"] * with_word])

    return decide


def bare_words(text: str) -> list[str]:
    """Words of a text as the kernel sees them: A-Z lower-cased, other ASCII characters left out, lone letters in a row joined."""
    spaced = " ".join(word for word in re.sub(_MARKS, "", text.lower()).translate(_SPACES).split(" ") if word)
    return re.sub(_BETWEEN_LETTERS, "", spaced).split(" ") if spaced else []


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row of ``docs``.

    Takes columns ``doc_id`` and ``text``; others are ignored. A null or empty text
    is scored as one without any insult. Repeated rows score alike; without rows the
    result is empty.
    """
    decided = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_decider(model, []), "doc_id long, decision double")
    return decided.select("doc_id", (1 / (1 + F.exp(-(F.col("decision") * model.slope + model.base)))).alias("score"))


def judge_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score and prediction for every row of ``docs``, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels were not learned from.
    """
    model = train(docs, labels.where(~in_fold("doc_id", 4, 2)))
    return score_texts(docs, model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table."""
    return judge_toxicity(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
