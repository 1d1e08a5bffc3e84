import random

import numpy as np

from dailyflash.llm.quality import Training, judge_quality, grade_texts, train

SCHEMA = "doc_id long, text string, grade string"


def rated(n, levels):
    """Texts whose share of good words grows with their grade."""
    rng = random.Random(6)
    good, bad = [f"good{k}" for k in range(40)], [f"bad{k}" for k in range(40)]
    rows = []
    for i in range(n):
        grade = i % levels
        rows.append((i, " ".join(rng.choice(good if rng.random() < (grade + 0.5) / levels else bad) for _ in range(80)), grade))
    return rows


def test_expected_grades_follow_the_ratings(spark):
    rows = rated(900, 4)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    model = train(docs, spark.createDataFrame([(i, g) for i, _, g in rows if i < 600], "doc_id long, grade int"), Training(rounds=120))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in grade_texts(docs, model).collect()}
    unseen = [(got[i].expected_grade, g) for i, _, g in rows if i >= 600]
    assert np.mean([abs(e - g) for e, g in unseen]) < 0.45
    assert np.corrcoef(*zip(*unseen))[0, 1] > 0.9
    assert all(0 <= r.top_chance <= 1 and 0 <= r.expected_grade <= 3 for r in got.values())


def test_selection_on_held_out_texts(spark):
    rows = rated(800, 2)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    judged = judge_quality(docs, spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, quality int")).where("held_out").collect()
    assert len(judged) > 100
    assert sum(r.keep == r.doc_id % 2 for r in judged) > 0.93 * len(judged)


def test_a_grade_without_texts_leaves_the_others(spark):
    rows = rated(600, 2)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows] + [(9999, 2)], "doc_id long, grade int")
    model = train(docs, ratings, Training(rounds=60))
    got = {r.doc_id: r.expected_grade for r in grade_texts(docs, model).collect()}
    assert model.grades == (0, 1) and np.mean([round(got[i]) == g for i, _, g in rows]) > 0.9


def test_odd_rows_and_missing_ratings(spark):
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, None, None), (2, "", None), (3, "x" * 10 ** 6, None)], SCHEMA)
    for rows in ([], [(1, 1)], [(1, None), (None, 1)], [(1, 1), (7, 0)], [(1, 1), (3, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert judge_quality(docs, labels).where("expected_grade is not null").count() == 5
        assert judge_quality(docs.limit(0), labels).count() == 0
