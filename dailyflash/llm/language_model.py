"""Score texts with a hashed maximum-entropy language model trained on the corpus.

The next word is predicted from the word before it, the one before that (a skip
feature) and both together, each hashed to a row of weights. The softmax is
factored: first the class of the word, then the word within its class. The most
frequent words have classes of their own. All others form one class, which is split
into 16 parts by the first digit of the word's hash, each of these by the next digit,
and so on until a part holds some 16 to 256 words, whose shares follow from their counts. The
larger the vocabulary, the more often it is split. The weights are trained by
gradient updates: in every round each task improves the shared weights on its part
of the texts, and the changes of all tasks are averaged.

Word counts are exact and cover the whole corpus. Frequent words are looked up in a
table of fixed size; the counts of all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import in_fold, mix, segment_sums, slices, stored, word_hashes

CLASSES, CLASS_WORDS = 16, 32
# Splits of the class of less frequent words: how many ways, how many words a last part has at least on average, and how deep.
WAYS, PART_WORDS, DEEPEST = 16, 16, 5
# Feature rows of each layer, as powers of two: an eighth of the vocabulary within these bounds.
LEAST_ROW_BITS, MOST_ROW_BITS = 12, 14
# Frequent words are kept in this many slots, one each; a word whose slot is taken counts as a rare one.
SLOT_BITS, FREQUENT = 20, 1 << 17
END, START = np.uint64(0x1B873593), np.uint64(0xCC9E2D51)
# Texts are worked through in steps of so many tokens; counts are combined over so many before they are shuffled.
STEP, COMBINED = 1 << 15, 4_000_000
# A training task takes about so many tokens, where the input's own parts are smaller.
TASK_TOKENS = 2_000_000
BLOCK = 1 << 14


@dataclass(frozen=True)
class Fitting:
    """Rounds of shared updates, each over another part of the texts, and the size of a step."""

    rounds: int = 2
    rate: float = 0.3


@dataclass
class LanguageModel:
    """Counts of the words, and the weights of every layer of the softmax.

    ``words`` and ``counts`` are those of the frequent words, most frequent first.
    ``part_tokens`` and ``part_types`` hold the tokens and distinct words of all words
    whose hashes begin with the same digits.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    part_tokens: np.ndarray
    part_types: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        """The first of the frequent words are modelled one by one, the others by the digits of their hashes."""
        slots = np.full(1 << SLOT_BITS, -1, np.int32)
        slots[(self.words >> np.uint64(64 - SLOT_BITS))[::-1]] = np.arange(len(self.words))[::-1]
        self.slots = slots
        held = slots[self.words >> np.uint64(64 - SLOT_BITS)] == np.arange(len(self.words))
        modelled = np.flatnonzero(held)[:(CLASSES - 1) * CLASS_WORDS]
        self.place = np.full(len(self.words) + 1, (CLASSES - 1) * CLASS_WORDS, np.int32)
        self.place[modelled] = np.arange(len(modelled))
        counts = np.zeros(CLASSES * CLASS_WORDS)
        counts[:len(modelled)] = self.counts[modelled]
        rest_tokens = self.tokens - int(counts.sum())
        counts = counts.reshape(CLASSES, CLASS_WORDS)
        whole = counts.sum(axis=1) + np.r_[np.full(CLASSES - 1, 1e-9), rest_tokens + 0.5]
        self.class_prior = np.log(whole / whole.sum()).astype(np.float32)
        self.word_prior = np.log(np.maximum(counts, 1e-9) / np.maximum(counts.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32)

        self.depth = depth_of(len(self.part_tokens))
        own = digits(self.words[modelled], self.depth).astype(np.int64)
        tokens = self.part_tokens - np.bincount(own, self.counts[modelled], minlength=len(self.part_tokens))
        types = self.part_types - np.bincount(own, minlength=len(self.part_types))
        # Each known word weighs its count and a half; one word not seen in training weighs a half.
        self.part_mass = tokens + 0.5 * (types + 1)
        self.part_priors = []
        for level in range(self.depth):
            mass = self.part_mass.reshape(WAYS ** level, WAYS, -1).sum(axis=2)
            self.part_priors.append(np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32))
        self.row_bits = min(MOST_ROW_BITS, max(LEAST_ROW_BITS, self.types.bit_length() - 3))
        self.layers = [np.zeros((1 << self.row_bits, wide), np.float32) for wide in (CLASSES, CLASS_WORDS, *[WAYS] * self.depth)]

    def known(self, tokens: np.ndarray) -> np.ndarray:
        """Number of each token among the frequent words, or -1."""
        at = self.slots[tokens >> np.uint64(64 - SLOT_BITS)]
        return np.where((at >= 0) & (self.words[at] == tokens), at, -1) if len(self.words) else np.full(len(tokens), -1)

    def weights(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def set_weights(self, flat: np.ndarray) -> None:
        ends = np.cumsum([layer.size for layer in self.layers])
        self.layers = [part.reshape(layer.shape).copy() for part, layer in zip(np.split(flat, ends[:-1]), self.layers)]


def depth_of(parts: int) -> int:
    """How many digits tell so many parts apart."""
    return (parts.bit_length() - 1) // (WAYS.bit_length() - 1)


def digits(hashes: np.ndarray, many: int) -> np.ndarray:
    """The first ``many`` digits of each hash, as one number."""
    return hashes >> np.uint64(64 - 4 * many) if many else np.zeros(len(hashes), np.uint64)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, each text followed by an end token, and where each text's tokens begin."""
    words, at = word_hashes(texts)
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def context_hashes(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed features of what stands before each token: one word, the word before it, and both."""
    before = np.r_[START, tokens[:-1]]
    before[at[:-1]] = START
    second = np.r_[START, before[:-1]]
    second[at[:-1]] = START
    return np.stack([mix(before, 1), mix(second, 2), mix(before ^ mix(second, 3), 3)])


def softmax(weights: np.ndarray, rows: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Chances of each outcome for every token, from its feature rows."""
    logits = weights.take(rows[0], axis=0)
    logits += prior
    for own in rows[1:]:
        logits += weights.take(own, axis=0)
    np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
    logits /= np.einsum("ij->i", logits)[:, None]
    return logits


def improve(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, chances: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One gradient update of the feature rows; rows that moved much before move less."""
    np.negative(chances, out=chances)
    chances[np.arange(len(target)), target] += 1
    for own in rows:
        order = np.argsort(own, kind="stable")
        ranked = own[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
        # Read as complex numbers, two columns are added at once.
        pull = np.add.reduceat(chances.take(order, axis=0).view(np.complex64), starts).view(np.float32)
        touched = ranked[starts]
        moved = seen[touched] + np.einsum("ij,ij->i", pull, pull) / pull.shape[1]
        seen[touched] = moved
        pull *= (rate / np.sqrt(1 + moved))[:, None]
        weights[touched] = weights.take(touched, axis=0) + pull


@dataclass
class Choice:
    """One layer's part in predicting some tokens: their feature rows, the chances known beforehand, and what was chosen."""

    layer: int
    tokens: np.ndarray
    rows: np.ndarray
    prior: np.ndarray
    chosen: np.ndarray


def choices(model: LanguageModel, tokens: np.ndarray, at: np.ndarray) -> Iterator[Choice]:
    """All choices that lead to the tokens, stretch by stretch: class, then word in class or digits of the hash."""
    features = context_hashes(tokens, at)
    place = model.place[model.known(tokens)]

    def rows(of: np.ndarray, node: np.ndarray, layer: int) -> np.ndarray:
        # Beyond the first digit the word before says as much as all features, on texts not learned from.
        return (mix(features[:1 if layer > 2 else 3, of] + node, 4 + layer) >> np.uint64(64 - model.row_bits)).astype(np.uint16)

    for first in range(0, len(tokens), STEP):
        every = np.arange(first, min(first + STEP, len(tokens)))
        classes = place[every] // CLASS_WORDS
        yield Choice(0, every, rows(every, np.uint64(0), 0), model.class_prior, classes)
        frequent, own = every[classes < CLASSES - 1], classes[classes < CLASSES - 1]
        if len(frequent):
            yield Choice(1, frequent, rows(frequent, own.astype(np.uint64), 1), model.word_prior[own], place[frequent] % CLASS_WORDS)
        others = every[classes == CLASSES - 1]
        for level in range(model.depth if len(others) else 0):
            node, digit = digits(tokens[others], level), digits(tokens[others], level + 1) % np.uint64(WAYS)
            yield Choice(2 + level, others, rows(others, node, 2 + level), model.part_priors[level][node], digit.astype(np.int64))


def count_words(texts: DataFrame) -> DataFrame:
    """Number of times each token (by hash) occurs in ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for first, last in slices(batch.column(0)):
                held.append(tokens_of(batch.column(0).slice(first, last - first))[0])
                if sum(map(len, held)) >= COMBINED:
                    yield combined(held)
                    held = []
        if held:
            yield combined(held)

    def combined(held: list[np.ndarray]) -> pa.RecordBatch:
        words, many = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(many)], ["word", "many"])

    return texts.select("text").mapInArrow(count, "word long, many long").groupBy("word").agg(F.sum("many").alias("many"))


def trained(texts: DataFrame, model: LanguageModel, fitting: Fitting) -> LanguageModel:
    """``model`` with weights trained on all of ``texts`` (doc_id, text)."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, seen, learned = model.weights(), [np.zeros(len(layer), np.float32) for layer in model.layers], 0
        model.set_weights(start)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                tokens, at = tokens_of(batch.column(0).slice(first, last - first))
                learned += len(tokens)
                for c in choices(model, tokens, at):
                    weights = model.layers[c.layer]
                    improve(weights, seen[c.layer], c.rows, softmax(weights, c.rows, c.prior), c.chosen, fitting.rate)
        if learned:
            change = ((model.weights() - start) * learned).reshape(-1, BLOCK)
            for block, own in enumerate(change):
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([learned], pa.int64()), pa.array([own.tobytes()])], ["block", "learned", "change"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for block, learned, change in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(block, [0, np.zeros(BLOCK)])
                total[0] += learned
                total[1] += np.frombuffer(change, np.float32)
        for block, (learned, change) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([learned]), pa.array([change.astype(np.float32).tobytes()])], ["block", "learned", "change"])

    schema = "block int, learned long, change binary"
    tasks = model.tokens // fitting.rounds // TASK_TOKENS + 1
    for part in range(fitting.rounds):
        own = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(fitting.rounds)) == part).select("text")
        # Changes are added up as they stream by, block by block; what reaches the driver has the size of the model.
        changes = own.coalesce(tasks).mapInArrow(learn, schema).repartition("block").mapInArrow(add, schema).collect()
        flat = model.weights().reshape(-1, BLOCK)
        for row in changes:
            flat[row.block] += np.frombuffer(row.change, np.float32) / row.learned
        model.set_weights(flat.ravel())
    return model


def train(texts: DataFrame, fitting: Fitting = Fitting()) -> tuple[LanguageModel, DataFrame]:
    """A model of ``texts`` (doc_id, text), and the counts of all their tokens."""
    counts = stored(count_words(texts), "word-counts")
    whole = counts.agg(F.coalesce(F.sum("many"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    top = counts.orderBy(F.desc("many"), "word").limit(FREQUENT).toArrow()
    depth = min(DEEPEST, depth_of(max(1, whole.types // PART_WORDS)))
    part = F.shiftrightunsigned("word", 64 - 4 * depth) if depth else F.lit(0).cast("long")
    parts = counts.groupBy(part.alias("part")).agg(F.sum("many").alias("tokens"), F.count("*").alias("types")).toArrow()
    sums = np.zeros((2, WAYS ** depth))
    sums[:, parts["part"].to_numpy()] = parts["tokens"].to_numpy(), parts["types"].to_numpy()
    model = LanguageModel(top["word"].to_numpy().view(np.uint64), top["many"].to_numpy(), whole.tokens, whole.types, *sums)
    return trained(texts, model, fitting), counts


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Token counts and log10 probabilities of every row of ``docs``, by word counts alone and by the model.

    Takes columns ``doc_id`` and ``text``; others are ignored. A null text is scored
    as an empty one, which has its end token only. Repeated rows score alike;
    without rows the result is empty.
    """
    schema = "row long, doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>"
    names = [part.split()[0] for part in schema.split(", ")]
    # The logarithm that each frequent word adds to the count part of a score; -1 stands for a rare word.
    logs = np.r_[np.log10(model.counts + 0.5), 0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(2)):
                tokens, at = tokens_of(batch.column(2).slice(first, last - first))
                chance = np.zeros(len(tokens))
                for c in choices(model, tokens, at):
                    own = softmax(model.layers[c.layer], c.rows, c.prior)[np.arange(len(c.tokens)), c.chosen]
                    chance[c.tokens] += np.log10(np.maximum(own, 1e-30))
                known = model.known(tokens)
                rest = model.place[known] == (CLASSES - 1) * CLASS_WORDS
                # The last part's words share its chance by their counts; counts of rare words are added later.
                chance[rest] += logs[known[rest]] - np.log10(model.part_mass)[digits(tokens[rest], model.depth)]
                rare = known < 0
                by_text = lambda values: pa.array(segment_sums(values, at))
                rare_at = np.r_[0, np.cumsum(rare)][at]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first), pa.array(np.diff(at)), by_text((~rare).astype(np.int64)),
                    by_text(logs[known]), by_text(chance),
                    pa.ListArray.from_arrays(rare_at.astype(np.int32), tokens[rare].view(np.int64)),
                ], names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = stored(rows.mapInArrow(score, schema), "model-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("many", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("many").alias("rare_known"))
    added, whole = F.coalesce("rare_logs", F.lit(0.0)), np.log10(model.tokens + 0.5 * (model.types + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + added - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("model") + added).alias("score"),
    )


def judge_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs``, learned from four fifths of them; ``held_out`` marks the others."""
    texts = docs.where(~in_fold("doc_id", 5, 1)).select("doc_id", F.col("text").cast("string").alias("text"))
    scores = score_texts(docs, *train(texts))
    return scores.select("doc_id", in_fold("doc_id", 5, 1).alias("held_out"), *scores.columns[1:])


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of the whole ``documents`` table."""
    return judge_texts(spark.read.parquet(f"{source_dir}/documents.parquet"))
