import random

import numpy as np

from dailyflash.llm.toxicity import folded, judge_toxicity, kernel, score_texts, train, word_decisions

# Insults and sentences are made up for the test.
INSULTS = ["blorkface", "snivelwart", "grumbletoad"]
SCHEMA = "doc_id long, text string, score string"


def corpus(n):
    rng = random.Random(3)
    plain = ["".join(rng.choices(["ka", "lo", "mi", "ren", "tas", "ul", "ve", "do"], k=rng.randint(1, 4))) for _ in range(400)]
    docs, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.randint(5, 60)), i % 5 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic), 1))
    return docs, labels, plain


def test_folded_weights_give_the_kernel_sum():
    landmarks, shares = ["blorkface", "été", "ka"], np.array([0.5, -2.0, 1.0])
    words = ["blorkface", "blorxkface", "b.l-orkface", "étés", "k", "something"]
    got, at = word_decisions([" ".join(words), "", "ka"], folded(landmarks, shares))
    assert at.tolist() == [0, 6, 6, 7]
    assert np.allclose(got[:6], kernel(words, landmarks) @ shares, atol=1e-5)
    values = kernel(["blorkface", "blorxkface", "xyzxyzxyz"], ["blorkface"]).ravel()
    assert values[0] > values[1] > 0.3 > values[2]


def test_held_out_texts_and_disguised_insults(spark):
    docs, labels, plain = corpus(800)
    docs, labels = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text int")
    rows = judge_toxicity(docs, labels).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 800 and len(held) > 100
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) > 0.97 * len(held)

    model = train(docs, labels)
    clean = " ".join(plain[:30])
    cases = [clean, clean + " BLORK-FACE!!", clean + " snivelxwart", clean + " grumbletoads", "", None, clean + " k" * 100_000]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(cases)] * 2, SCHEMA), model).collect()}
    assert all(got[i] > 0.3 for i in (1, 2, 3)) and all(0 <= got[i] < 0.3 for i in (0, 4, 5, 6)), got


def test_spaced_out_and_doubly_inserted_insults(spark):
    docs, labels, plain = corpus(800)
    model = train(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text int"))
    clean = " ".join(plain[:30])
    # Disguises made up for the test.
    cases = [" ".join("blorkface"), "s-n i v e l w a r t", "blorxxkface", "grumqqbletoad", "snizvelwazrt", "a b c", "k l o", "lo mi ka"]
    rows = score_texts(spark.createDataFrame([(i, f"{clean} {t} {clean}", None) for i, t in enumerate(cases)], SCHEMA), model).collect()
    got = {r.doc_id: r.score for r in rows}
    assert all((got[i] > 0.3) == (i < 5) for i in got), got


def test_insults_of_several_harmless_words(spark):
    docs, labels, plain = corpus(800)
    rng, parts = random.Random(5), ["waste", "of", "space"]
    # Each word of the made-up insult also stands alone in clean texts.
    for i, (key, text, other) in enumerate(docs):
        words = text.split()
        if i % 10 == 0:
            words = [w for w in words if w not in INSULTS]
            words.insert(rng.randrange(len(words) + 1), " ".join(parts))
        elif i % 5:
            words.insert(rng.randrange(len(words) + 1), rng.choice(parts))
        docs[i] = (key, " ".join(words), other)
    model = train(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text int"))
    clean = " ".join(plain[:30])
    cases = ["waste of space", "Waste  of\nspace!", "waste", "of", "space", "space " + clean + " waste"]
    rows = score_texts(spark.createDataFrame([(i, f"{clean} {t} {clean}", None) for i, t in enumerate(cases)], SCHEMA), model).collect()
    got = {r.doc_id: r.score for r in rows}
    assert all((got[i] > 0.3) == (i < 2) for i in got), got


def test_single_words_and_fixed_sentences_together(spark):
    docs, labels, plain = corpus(1200)
    # Insults made up for the test; a fixed one has the same neighbours in every text.
    insults = ["blorkface", "you snarfletop", "waste of space", "nobody would ever miss such a grumbletoad"]
    rng = random.Random(7)
    for i, (key, text, other) in enumerate(docs):
        if i % 5 == 0:
            words = [w for w in text.split() if w not in INSULTS]
            words.insert(rng.randrange(len(words) + 1), insults[i // 5 % 4])
            docs[i] = (key, " ".join(words), other)
    rows = judge_toxicity(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text int")).where("held_out").collect()
    for kind in range(4):
        found = [r.predicted for r in rows if r.doc_id % 5 == 0 and r.doc_id // 5 % 4 == kind]
        assert len(found) > 5 and np.mean(found) > 0.9, (insults[kind], found)
    assert np.mean([r.predicted for r in rows if r.doc_id % 5]) <= 0.03


def test_missing_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None), (None, None, None)], SCHEMA)
    for rows in ([], [(1, 0)], [(1, None), (None, 1)], [(1, 1), (7, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert judge_toxicity(docs, labels).count() == 2
        assert judge_toxicity(docs.limit(0), labels).count() == 0
