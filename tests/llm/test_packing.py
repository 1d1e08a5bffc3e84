import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dailyflash.llm.packing import Capacities, best_fit, pack_documents

SCHEMA = "doc_id long, text string, length string"


def placed(spark, rows, **options):
    return pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()


def test_pieces_round_trip_and_fill_sequences_without_gaps(spark):
    texts = ["", None, "one two three", "one two three", "Ünï cödé  <|endoftext|> x\n\n  y", "word " * 5000, "a b c " * 700]
    rows = placed(spark, [(i, t, "clash") for i, t in enumerate(texts)], keep_ids=True)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) for r in own)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_rows_and_rows_without_id(spark):
    assert placed(spark, []) == []
    rows = placed(spark, [(None, "x y", None), (None, None, None), (1, "x y", None), (1, "x y", None)])
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    rng = np.random.default_rng(5)
    counts = {int(n): int(rng.integers(1, 60)) for n in rng.integers(1, 101, 70)}
    limits = Capacities(tokens=100, documents=4, attention=6000 + 4001, weights=(1, 0.5, 0.5), rule=rule)
    runs = best_fit(counts, limits)
    held = {}
    for length, many in counts.items():
        own = sorted(r for r in runs.tolist() if r[0] == length)
        for run, after in zip(own, [*own[1:], [0, many]]):
            for rank in range(run[1], after[1]):
                held.setdefault(run[2] + rank - run[1], []).append((run[3], length))
    assert sum(map(len, held.values())) == sum(counts.values())
    for places in held.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        lengths = [n for _, n in places]
        assert sum(lengths) <= 100 and len(lengths) <= 4 and sum(n * n for n in lengths) <= 10001


def test_packing_is_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    counts = {int(n): int(c) for n, c in zip(*np.unique(rng.integers(1, 2049, 20000), return_counts=True))}
    runs = best_fit(counts)
    least = -(-sum(n * c for n, c in counts.items()) // 2048)
    assert runs[:, 2].max() < least * 1.01 + 5
