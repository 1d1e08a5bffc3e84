import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dailyflash.llm import language_model
from dailyflash.llm.language_model import LanguageModel, choices, judge_texts, softmax

SCHEMA = "doc_id long, text string, word string"


def prose(seed, n):
    """Made-up text in which each word mostly decides the next."""
    rng, word, out = random.Random(seed), 0, []
    for _ in range(n):
        word = (word * 7 + 3) % 60 if rng.random() < 0.8 else rng.randrange(60)
        out.append(f"W{word}" if rng.random() < 0.95 else f"rare{rng.randrange(10 ** 6)}")
    return " ".join(out)


@pytest.mark.parametrize("frequent", [1 << 17, 30])
def test_counts_and_base_score(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = {i: prose(i, 5 + i * 3) for i in range(120)} | {200: "", 201: None, 202: " É é\t\n", 203: "w1 " * 60_000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(7, texts[7], None)], SCHEMA).repartition(3)
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in [*texts.items(), (7, texts[7])] if not held(i) for w in tokens(t))
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = judge_texts(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(w in counts for w in own), sum(counts.values()))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / whole) for w in own), rel_tol=1e-6)
        assert r.score < 0


def test_context_predicts_held_out_texts_better_than_counts(spark):
    docs = spark.createDataFrame([(i, prose(i, 400), None) for i in range(400)], SCHEMA)
    held = judge_texts(docs).where("held_out").collect()
    assert len(held) > 50
    assert np.mean([r.score / r.n_tokens for r in held]) > np.mean([r.base_score / r.n_tokens for r in held]) + 0.3


def test_rare_words_are_predicted_from_their_context(spark):
    # Made-up pairs of words, each too rare to be among the most frequent: the first of a pair tells the second.
    def pairs(seed):
        rng = random.Random(seed)
        return " ".join(f"a{k} b{k}" for k in (rng.randrange(3000) for _ in range(150)))

    docs = spark.createDataFrame([(i, pairs(i), None) for i in range(1500)], SCHEMA)
    held = judge_texts(docs).where("held_out").collect()
    assert np.mean([r.score / r.n_tokens for r in held]) > np.mean([r.base_score / r.n_tokens for r in held]) + 0.4


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_chances_of_all_words_add_up_to_one(depth):
    # After any context, the trained words and one unseen word in each last part share the whole chance.
    rng = np.random.default_rng(depth)
    words, counts = np.unique(rng.integers(0, 1 << 64, 3000, np.uint64)), np.sort(rng.integers(1, 50, 3000))[::-1]
    own = language_model.digits(words, depth).astype(np.int64)
    order = rng.permutation(len(words))
    model = LanguageModel(words[order], counts, int(counts.sum()), len(words), np.bincount(own[order], counts, 16 ** depth), np.bincount(own, minlength=16 ** depth))
    model.set_weights(rng.normal(size=model.weights().shape).astype(np.float32))
    # Each word stands first in a text of its own, so that all have the same context.
    tokens, logs = words[order], np.zeros(len(words))
    for c in choices(model, tokens, np.arange(len(tokens) + 1)):
        logs[c.tokens] += np.log(softmax(model.layers[c.layer], c.rows, c.prior)[np.arange(len(c.tokens)), c.chosen])
    rest = model.place[model.known(tokens)] == (language_model.CLASSES - 1) * language_model.CLASS_WORDS
    part = language_model.digits(tokens, depth).astype(np.int64)
    known = np.exp(logs) * np.where(rest, (counts + 0.5) / model.part_mass[part], 1)
    first = np.unique(part[rest], return_index=True)[1]
    unseen = (np.exp(logs) * 0.5 / model.part_mass[part])[rest][first]
    assert rest.sum() > 1000 and len(first) == 16 ** depth
    assert math.isclose(known.sum() + unseen.sum(), 1, rel_tol=1e-3)


def test_chances_add_up_to_one():
    rng = np.random.default_rng(0)
    chances = softmax(rng.normal(size=(50, 8)).astype(np.float32), rng.integers(0, 50, (3, 20)), np.zeros(8, np.float32))
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)


def test_no_rows_and_only_odd_rows(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = judge_texts(spark.createDataFrame([(None, None, None), (None, "a", None)], SCHEMA)).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 2]
