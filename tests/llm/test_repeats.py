"""Removal of repeated passages against a brute-force version on made-up texts."""

import random
from collections import Counter

import pytest

from hourlyframe.llm import repeats
from hourlyframe.llm.repeats import blind_trie_order, deep_shallow_order, without_repeats


def brute_force(texts, length):
    """(kept, removed, runs) of every text."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs))
    return out


def made_up_texts(rng, length):
    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    passages = [prose(rng.randrange(length // 2, 4 * length)) for _ in range(6)]
    texts = [None, "", "a", "a" * 5 * length, "ab" * 2 * length, "xyz" * length, prose(length)]
    for _ in range(60):
        parts = [prose(rng.randrange(2 * length)) for _ in range(3)]
        parts[rng.randrange(3)] = rng.choice(passages)[rng.randrange(length // 4):]
        texts.append("".join(parts))
    for t in texts[-10:]:  # near copies: one letter changed here and there
        letters = list(t)
        for _ in range(3):
            letters[rng.randrange(len(letters))] = "#"
        texts.append("".join(letters))
    return texts + texts[-3:]


@pytest.mark.parametrize("width", [1, 9, 40])
def test_sorted_suffixes_and_what_they_share(width):
    rng = random.Random(width)
    strings = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(width + 1))) for _ in range(300)]
    padded = [s.ljust(width, b"\0") for s in strings]

    def shares(order):
        pairs = [(b"", padded[order[0]]), *((padded[a], padded[b]) for a, b in zip(order, order[1:]))]
        return [next((i for i in range(width) if a[i:i + 1] != b[i:i + 1]), width) for a, b in pairs]

    order, shared = deep_shallow_order(strings, width)
    assert [padded[i] for i in order] == sorted(padded) and sorted(order) == list(range(len(strings)))
    assert list(shared) == shares(order)
    order, shared = blind_trie_order([int.from_bytes(p, "big") for p in padded], width)
    assert [padded[i] for i in order] == sorted(padded)
    assert shared == shares(order)


@pytest.mark.parametrize(("length", "crowd", "seed"), [(40, 4096, 1), (40, 1, 2), (13, 4096, 3), (400, 3, 4)])
def test_exactly_the_repeated_bytes_go(spark, length, crowd, seed):
    texts = made_up_texts(random.Random(seed), length)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(df, "text", length, crowd).collect()}
    assert got == dict(enumerate(brute_force(texts, length)))


def test_texts_longer_than_a_piece_and_no_texts(spark):
    rng = random.Random(5)
    long_text = "".join(rng.choice("abcdefgh") for _ in range(600_000))
    df = spark.createDataFrame([(None, long_text), (2, "!" + long_text[1000:] + "?"), (2, "short"), (2, "short")], "doc_id long, text string")
    got = sorted((r.n_removed, bytes(r.kept)) for r in without_repeats(df, "text").collect())
    assert got == [(0, b"short"), (0, b"short"), (599_000, b"!?"), (599_000, long_text[:1000].encode())]
    assert without_repeats(df.where("false"), "text").count() == 0
