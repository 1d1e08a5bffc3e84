import random
import re

import pytest

from dailyflash.llm import jaccard_join
from dailyflash.llm.components import components
from dailyflash.llm.jaccard_join import Likeness, jaccard_groups, marked_sets, telling_parts


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def smallest_reachable(ids, links):
    group = {i: i for i in ids}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {i: root(i) for i in ids}


def edited(rng, words, share):
    return [rng.choice("abcdefgh") * 3 + str(rng.random())[:5] if rng.random() < share else w for w in words]


@pytest.mark.parametrize("likeness, block", [(Likeness(3, 90), 4000), (Likeness(5, 80), 4000), (Likeness(3, 90), 10)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, likeness, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(4)
    common = [f"shared{k}" for k in range(12)]
    texts = {1: None, 2: "", 3: " \n", 4: "one", 5: "One", 6: "one two", 7: "ONE\ttwo ", 8: "É x y", 9: "é x y"}
    for length in (12, 25, 60, 150, 400, 2500):
        for _ in range(3):
            origin = [f"w{rng.randrange(500)}" for _ in range(length)] + common
            for _ in range(9):
                texts[len(texts) + 1] = " ".join(edited(rng, origin, rng.choice([0, 0.004, 0.01, 0.02, 0.04])))
            texts[len(texts) + 1] = " ".join(origin[: int(length * 0.93)])
    sets = {i: shingles(t, likeness.width) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= likeness.percent * len(sets[a] | sets[b])]
    least = smallest_reachable(texts, links)
    assert 20 < len(set(least.values())) < len(texts) - 20
    rows = spark.createDataFrame([(t, i, "clash") for i, t in texts.items()], "text string, doc_id long, node string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(rows, likeness).collect()}
    assert got == {i: (len(sets[i]), least[i]) for i in texts}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(3, "a b c d"), (3, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "x"), (None, None)]
    got = [tuple(r) for r in jaccard_groups(spark.createDataFrame(rows, schema), Likeness(3, 90)).collect()]
    assert sorted(got, key=str) == sorted([(3, 2, 2), (3, 2, 2), (2, 2, 2), (None, 2, 2), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard_groups(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("few", [0, 50, 1000])
def test_components_of_paths_stars_and_pairs(spark, monkeypatch, few):
    monkeypatch.setattr("dailyflash.llm.components.FEW_EDGES", few)
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 160)] + [(200, 201), (201, 200), (300, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert set(got) == {*range(1, 61), *range(100, 160), 200, 201}
    assert len({got[k] for k in range(1, 61)}) == len({got[k] for k in range(100, 160)}) == 1
    assert len(set(got.values())) == 3


def test_texts_that_share_many_parts_are_compared_under_one(spark):
    words = [f"word{k}" for k in range(400)]
    alike = [" ".join([*words[:cut], "another", *words[cut:]]) for cut in (100, 300)]
    nodes = marked_sets(spark.createDataFrame(list(enumerate(alike)), "doc_id long, text string"), Likeness()).withColumnRenamed("doc_id", "node")
    parts = [set(row.parts) for row in nodes.collect()]
    assert len(parts[0] & parts[1]) > 20
    assert [row.many for row in telling_parts(nodes).collect()] == [2]
