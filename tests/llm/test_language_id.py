import random
from collections import Counter, defaultdict

import numpy as np

from dailyflash.llm.language_id import documents_by_language, identify_languages, learn_languages, log_chances, sequences, smoothed

SCHEMA = "doc_id long, lang string, text string, score string"
# Invented languages: words are chains of these syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren", "tas"], "bb": ["schu", "ver", "ung", "ö", "keit"], "cc": ["ción", "que", "ña", "el", "do"]}


def texts(n, rng):
    out = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(4, 60))]
        out.append((i, lang, " ".join(words) + ".", "clash"))
    return out


def slow_chance(counts, context, char, unseen):
    """Kneser and Ney's interpolated chance from plain dictionaries: counts[n][context][char]."""
    level = counts[len(context) + 1]
    one = sum(c == 1 for own in level.values() for c in own.values())
    two = sum(c == 2 for own in level.values() for c in own.values())
    less = min(max(one / max(one + 2 * two, 1), 0.1), 0.9)
    own = level.get(context, {})
    shorter = slow_chance(counts, context[1:], char, unseen) if context else unseen
    if not own:
        return shorter
    total = sum(own.values())
    return max(own.get(char, 0) - less, 0) / total + sum(min(less, c) for c in own.values()) / total * shorter


def test_chances_equal_those_worked_out_one_by_one():
    rng = random.Random(1)
    rows = texts(60, rng)
    languages = sorted(SYLLABLES)
    keys, langs, plain = [], [], {lang: Counter() for lang in languages}
    for _, lang, text, _ in rows:
        own = sequences([text])[0]
        keys.append(own)
        langs += [languages.index(lang)] * len(own)
        padded = "   " + text.replace(".", " ")
        plain[lang].update(padded[i - 3:i + 1] for i in range(3, len(padded)))
    keys = np.concatenate(keys)
    models = smoothed(languages, np.array(langs), keys, np.ones(len(keys)))
    alphabet = {gram[-1] for own in plain.values() for gram in own}
    for number, lang in enumerate(languages):
        counts = {4: defaultdict(Counter)}
        for gram, many in plain[lang].items():
            counts[4][gram[:-1]][gram[-1]] += many
        for size in (3, 2, 1):
            counts[size] = defaultdict(Counter)
            for context, own in counts[size + 1].items():
                for char in own:
                    counts[size][context[1:]][char] += 1
        probe = "   kalo queverxyz ción"
        got = log_chances(sequences([probe.strip()])[0], models)[:, number]
        want = [np.log(slow_chance(counts, probe[i - 3:i], probe[i], 1 / (len(alphabet) + 1))) for i in range(3, len(probe))]
        assert np.allclose(got, want, atol=1e-4)


def test_runs_of_other_characters_are_one_white_space():
    keys, at = sequences(["Ab, 12\n\nc", "", "ab c", "..", "é"])
    assert at.tolist() == [0, 4, 4, 8, 8, 9] and keys[:4].tolist() == keys[4:8].tolist()


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = texts(1500, rng)
    known = [(i, lang if i % 3 else None, text, other) for i, lang, text, other in rows]
    models = learn_languages(spark.createDataFrame(known, SCHEMA))
    assert models.languages == sorted(SYLLABLES)
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, SCHEMA), models).collect()}
    held = [(got[i], lang) for i, lang, _, _ in rows if i % 3 == 0]
    assert np.mean([r.lang_pred == lang for r, lang in held]) > 0.98
    assert np.mean([r.accepted for r, _ in held]) > 0.95

    odd = [None, "", "12 .. !", "kalo " * 200_000, "xwpq zjfg hhqx wwzp " * 20, "ñ"]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame([(i, None, t, None) for i, t in enumerate(odd)] * 2, SCHEMA), models).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and not any(got[i].accepted or got[i].score for i in range(3))
    assert got[3].lang_pred == "aa" and got[4].lang_pred in models.languages and not got[4].accepted and got[5].lang_pred == "cc"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_no_rows_and_no_languages(spark):
    docs = spark.createDataFrame([(1, None, "kalo", None), (2, "aa", None, None)], SCHEMA)
    for learned in (docs, docs.limit(0)):
        models = learn_languages(learned)
        assert [r.lang_pred for r in identify_languages(docs, models).collect()] == ["und", "und"]
        assert identify_languages(docs.limit(0), models).count() == 0
    one = learn_languages(spark.createDataFrame([(1, "aa", "kalo mira", None)], SCHEMA))
    assert len(one.languages) <= 1


def test_documents_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = documents_by_language(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert rows.count() == docs.count()
    held = rows.where("held_out").join(docs.where("lang is not null and text is not null").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in held if r.lang_pred != "und"]) > 0.97
