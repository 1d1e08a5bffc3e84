import hashlib
import random

from dailyflash.llm import fingerprints
from dailyflash.llm.fingerprints import containment, fingerprint, fingerprint_pairs


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(n))


def test_an_insertion_moves_few_chunks():
    text = words(1, 2000)
    mark, moved = fingerprint(text.encode()), fingerprint(("some new words " + text[:5000] + "x" + text[5000:]).encode())
    assert containment(mark, moved) > 0.95
    assert containment(mark, fingerprint(words(2, 2000).encode())) < 0.02


def test_half_of_a_text_is_contained_in_the_whole():
    text = words(3, 3000)
    half, whole = fingerprint(text[:len(text) // 2].encode()), fingerprint(text.encode())
    assert containment(half, whole) > 0.97
    assert 0.45 < containment(whole, half) < 0.55


def test_every_row_meets_its_edit_and_the_next_row(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_ROWS", 7)
    texts = {k * 3: words(k, 5 + k * k % 90) for k in range(60)} | {4: "", 7: None, 10: "ü", 13: "日本語のテキスト", 16: "a" * 30000, 180: words(5, 30)}
    ids = sorted(texts)
    rows = spark.createDataFrame([(i, texts[i], 1) for i in reversed(ids)], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in fingerprint_pairs(rows.repartition(4)).collect()}
    assert sorted(got) == ids
    for i, after in zip(ids, [*ids[1:], ids[0]]):
        text, following = texts[i] or "", texts[after] or ""
        size = len(text) // 4
        edited = text[:len(text) - size] + following[:size]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[i].fingerprint == fingerprint(text.encode())
        assert got[i].near_next == containment(fingerprint(text.encode()), fingerprint(following.encode()))


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (None, None), (2, "d")]
    got = fingerprint_pairs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 1), (1, 3), (1, 3), (2, 1)]
    assert fingerprint_pairs(spark.createDataFrame([], schema)).collect() == []
