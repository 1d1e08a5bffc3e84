import random

import numpy as np

from dailyflash.llm.decontamination import Tiling, find_leaks, tile


def plain_tiling(text, item, least):
    """Repeatedly the longest match of unmarked words, found by trying every pair of places."""
    in_text, in_item, marked = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                k = 0
                while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and i + k not in in_text and j + k not in in_item:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best
        if k < least:
            return marked
        in_text.update(range(-i, -i + k))
        in_item.update(range(-j, -j + k))
        marked += k


def test_tiles_cover_as_much_as_plain_search():
    rng = random.Random(2)
    for _ in range(60):
        text, item = rng.choices("abc", k=40), rng.choices("abc", k=25)
        same = [(i, j) for i in range(38) for j in range(23) if text[i:i + 3] == item[j:j + 3]]
        if same:
            at = np.array(same)
            tiles = tile(at[:, 0], at[:, 1], 3)
            assert all(text[i:i + k] == item[j:j + k] for i, j, k in tiles)
            assert sum(k for _, _, k in tiles) == plain_tiling(text, item, 3)


def test_whole_reordered_and_partial_passages(spark):
    rng = random.Random(1)
    prose = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    items = {k: prose(40) for k in range(20)} | {20: ["only", "three", "words"], 21: []}
    docs = {k: prose(300) for k in range(100)}
    docs[1][50:50] = items[3]
    docs[2][100:100] = [w.upper() for w in items[4][20:]]
    docs[2][10:10] = items[4][:20]
    docs[3][7:7] = items[5][:12]
    docs[4] += items[6] + items[7]
    docs[5] = prose(50000) + items[8]
    docs[6] = items[20]
    docs[7] += items[20]
    docs[8] = []
    text_of = lambda words: " \n".join(words)
    documents = [(k, text_of(w), 1) for k, w in docs.items()] + [(4, text_of(docs[4]), 1), (None, text_of(items[3]), 1), (200, None, 1)]
    benchmark = [(text_of(w), k, 1) for k, w in items.items()] + [(text_of(items[3]), 3, 1), (None, 22, 1), (text_of(items[3]), None, 1)]
    documents = spark.createDataFrame(documents, "doc_id long, text string, at int")
    benchmark = spark.createDataFrame(benchmark, "text string, item_id long, seed int")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(documents, benchmark).collect()}
    assert set(got) == {(1, 3), (2, 4), (4, 6), (4, 7), (5, 8), (6, 20), (7, 20)}
    assert all(r.coverage == 1 for r in got.values())
    assert sorted(tuple(t) for t in got[2, 4].tiles) == [(10, 0, 20), (120, 20, 20)]
    part = find_leaks(documents, benchmark, Tiling(coverage=0.25)).where("doc_id = 3").collect()
    assert [(r.item_id, r.coverage) for r in part] == [(5, 0.3)]
    assert find_leaks(documents.limit(0), benchmark).count() == find_leaks(documents, benchmark.limit(0)).count() == 0
