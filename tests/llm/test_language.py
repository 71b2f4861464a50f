"""The recurrent tagger: gradients against finite differences, accuracy on texts it has not seen; all texts are made up."""

import random

import numpy as np
import pytest

from hourlyframe.llm.language import PIECE, Tagger, train, with_language

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "shu"], "bb": ["the", "ing", "er", "and", "st"], "cc": ["ção", "ão", "que", "os", "er"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_gradients_are_those_of_the_loss():
    rng = np.random.default_rng(3)
    tagger = Tagger.fresh(["a", "b", "c"], state=3, seed=1, dtype=np.float64)
    pieces, labels = rng.integers(0, 5, (7, 4)), np.array([0, 2, 1, 1])
    _, gradients = tagger.gradients(pieces, labels)
    for p, g in zip(tagger.parameters(), gradients, strict=True):
        for at in [tuple(rng.integers(0, n) if n < 256 else rng.integers(0, 5) for n in p.shape) for _ in range(12)]:
            old = p[at]
            loss = []
            for d in (1e-6, -1e-6):
                p[at] = old + d
                loss.append(tagger.gradients(pieces, labels)[0])
            p[at] = old
            assert g[at] == pytest.approx((loss[0] - loss[1]) / 2e-6, rel=1e-4, abs=1e-8)


def test_pooled_probabilities_do_not_depend_on_other_texts():
    rng = random.Random(1)
    texts = [prose(rng, "aa", n).encode() for n in (1, 3, 40, 400)] + [b""]
    tagger = train([prose(rng, x, 30).encode() for x in SYLLABLES for _ in range(20)], [x for x in SYLLABLES for _ in range(20)], steps=5)

    def run(some):
        return tagger.probabilities(np.frombuffer(b"".join(some), np.uint8), np.cumsum([0, *map(len, some)]))

    together = run(texts)
    assert np.allclose(together, np.concatenate([run([t]) for t in texts]), atol=1e-5)
    assert np.allclose(together[:-1].sum(axis=1), 1, atol=1e-4) and len(texts[-2]) > 3 * PIECE


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    known = [(i, prose(rng, x, rng.randrange(5, 80)), x) for i, x in enumerate(list(SYLLABLES) * 150)]
    known += [(1, None, "aa"), (2, "12 34", "bb"), (3, prose(rng, "aa", 9), None)]
    new = [(i, prose(rng, x, 60).upper() if i % 2 else prose(rng, x, 60), x) for i, x in enumerate(list(SYLLABLES) * 40)]
    odd = [(None, None, "x"), (7, "", "x"), (7, " 12!\n", "x"), (8, "é" * 100_000, "x"), (9, "the", "x"), (9, "the", "x")]
    labelled = spark.createDataFrame(known, "id long, text string, lang string")
    df = spark.createDataFrame(new + odd, "id long, text string, score string")
    got = with_language(df, "text", labelled, "lang").collect()
    assert len(got) == len(new) + len(odd)
    want = {t: x for _, t, x in new}
    seen = [(r.lang_pred, want[r.text]) for r in got if r.text in want]
    assert sum(a == b for a, b in seen) >= 0.97 * len(seen)
    assert all(0 <= r.score <= 1 for r in got)
    assert [r.lang_pred for r in got if r.text in (None, "", " 12!\n")] == ["und"] * 3
    nothing = with_language(df, "text", labelled.where("false"), "lang").collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0), (None, None)}
    assert with_language(df.where("false"), "text", labelled, "lang").count() == 0
