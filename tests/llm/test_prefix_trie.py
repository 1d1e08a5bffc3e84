import hashlib
import random

import numpy as np

from dailyflash.llm.prefix_trie import Slots, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows, more=()):
    """The trie from plain dictionaries, for rows whose turn numbers differ within a conversation."""
    paths = {c: [] for c in more}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        paths.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    return sorted((
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), sum(not children[other] for other in below[node]),
        sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other),
        hashlib.sha256(",".join(map(str, sorted(c for c in own if len(paths[c]) == len(node)))).encode()).hexdigest(),
    ) for node, own in members.items())


def result(frame):
    return sorted(map(tuple, frame.collect()))


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 2**63, (2, 5000)).astype(np.uint64)
    slots = Slots(x, y)
    assert sorted(slots.find(x, y).tolist()) == list(range(5000))
    assert (slots.find(x, y + np.uint64(1)) == -1).all() and Slots(x[:0], y[:0]).find(x, y).max() == -1


def test_trie_equals_one_of_dictionaries(spark):
    rng = random.Random(4)
    # Chat turns made up for the test; few distinct ones, so that beginnings are shared.
    said = ["hi", "", None, "été", "why?", "hi"]
    rows = [(c, t if t else None, rng.choice(["user", None]), rng.choice(said[:2 + t]), "clash") for c in range(300) for t in range(rng.choice([1, 2, 3, 7]))]
    rows += [(1000 + c, t, "user", "the same", None) for c in range(200) for t in range(3)] + [(None, 1, "user", "x", None)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA)
    assert result(prefix_trie(frame)) == brute_force(rows)
    more = spark.createDataFrame([(5,), (7777,), (7777,), (None,)], "conv_id long")
    assert result(prefix_trie(frame, more)) == brute_force(rows, [7777])


def test_long_and_missing_conversations(spark):
    rows = [(9, t, "user", f"turn {t}", None) for t in range(3000)] + [(8, t, "user", f"turn {t}", None) for t in range(2999)]
    got = result(prefix_trie(spark.createDataFrame(rows, SCHEMA)))
    assert len(got) == 3001 and got[0][:6] == (8, 0, None, 2, 1, 1) and got[-1][:6] == (9, 3000, 8, 1, 0, 1)
    empty = spark.createDataFrame([], SCHEMA)
    assert result(prefix_trie(empty)) == []
    assert [row[:6] for row in result(prefix_trie(empty, spark.createDataFrame([(3,)], "conv_id long")))] == [(3, 0, None, 1, 0, 1)]


def test_repeated_turns_are_ordered_alike(spark):
    rows = [(c, 1, "user", text, None) for c, texts in enumerate((["a", "b", "b"], ["b", "a", "b"])) for text in texts]
    assert [row[3] for row in result(prefix_trie(spark.createDataFrame(rows, SCHEMA)))] == [2, 2, 2, 2]
