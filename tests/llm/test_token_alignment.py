import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dailyflash.llm.token_alignment import COLUMNS, align_tokens, shared_ends

SCHEMA = "doc_id long, text string, n_a string"


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def byte_letters():
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


def brute_force(texts, encoders):
    """Alignment from byte ranges and plain loops."""
    letters = byte_letters()
    rows, holds = [], Counter()
    for text in texts:
        encoded = encoders[0].encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
        b = [(i, bytes([int(piece[3:5], 16)]) if encoders[1].is_byte(i) else piece.replace("▁", " ").encode())
             for i in encoders[1].encode(text or "") for piece in [encoders[1].id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != f" {text}".encode() or b"".join(t for _, t in b) != f" {text}".encode():
            a, b = [], []
        spans = []
        for own in (a, b):
            ends = np.cumsum([len(t) for _, t in own]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(own, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in own if low <= s and e <= high) for own in spans) for low, high in zip([0, *shared], shared)]
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        holds.update(set(links))
    highest = defaultdict(int)
    for (i, _), many in holds.items():
        highest[i] = max(highest[i], many)
    return [(a, b, groups, len(links), sum(holds[k] == highest[k[0]] for k in links), sum(holds[k] for k in links), digest) for a, b, groups, links, digest in rows]


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(2)
    for _ in range(200):
        total = int(rng.integers(2, 80))
        a, b = (np.unique(np.r_[rng.choice(np.arange(1, total), int(rng.integers(0, total - 1)), False), total]) for _ in range(2))
        in_a, in_b = shared_ends(a, b, np.array([len(a) - 1]))
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


@pytest.mark.parametrize("table_pairs", [0, 20, 500_000])
def test_alignment_equals_plain_loops(spark, encoders, table_pairs):
    rng = random.Random(6)
    parts = ["the", "being", "naïve", "Äpfel", "日本語", "🙂", "<s>", "<|endoftext|>", "  ", "\n", "1234", "don't", "x\x00y", "internationalisation", "é"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "a▁b", texts[0], texts[0], "z"]
    rows = align_tokens(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3), table_pairs=table_pairs)
    assert rows.columns == COLUMNS
    got = {r.doc_id: tuple(r)[1:] for r in rows.collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, encoders)


def test_long_text_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "plain words " * 50_000, None), (1, "other", None), (None, "other", None)], SCHEMA)
    rows = align_tokens(docs).collect()
    assert len(rows) == 3 and max(r.n_groups for r in rows) >= 100_000
    assert align_tokens(docs.limit(0)).count() == 0
