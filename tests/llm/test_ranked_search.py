"""Ranked search against scores of every text for every item; the texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from hourlyframe.llm.ranked_search import best_of_block, ranked_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, k):
    counts = [(key, Counter(terms(t))) for key, t, *_ in docs if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    wanted = {}
    for key, text in items:
        wanted.setdefault(key, set()).update(terms(text))
    for item, own in wanted.items():
        scores = []
        for key, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            if score > 0:
                scores.append((-score, key is None, key or 0))
        out += [(item, i + 1, None if null else key, -score) for i, (score, null, key) in enumerate(sorted(scores)[:k])]
    return out


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_rankings_equal_those_of_all_scores(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Straße", "É1", "٣x", "naïve"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, odds, k=rng.randrange(1, 80))), "d", "i") for i in range(500)]
    docs += [(1000 + i, docs[3][1].upper(), "d", "i") for i in range(250)]  # many copies, all tied
    docs += [(2000, None, "", ""), (2001, "", "", ""), (2002, " .,!", "", ""), (None, docs[5][1], "", ""), docs[7], docs[7], (2003, "w1 " * 50_000, "", "")]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(40)]
    items += [(40, docs[3][1]), (41, None), (42, "unheard-of zzz"), (43, "w0 W0 w0"), (5, "w9"), (None, "w1 w2")]
    df = spark.createDataFrame(docs, "id long, text string, doc string, item string")
    asked = spark.createDataFrame(items, "id long, text string")
    want = ordered(plain(docs, items, 20))
    for blocks in ((1 << 15, 1 << 10), (100, 7)):
        got = ranked_texts(df, "id", "text", asked, "id", "text", 20, *blocks)
        assert got.columns == ["item", "rank", "doc", "score"]
        assert ordered(tuple(r) for r in got.collect()) == want
    assert ranked_texts(df.where("false"), "id", "text", asked, "id", "text", 20).count() == 0
    assert ranked_texts(df, "id", "text", asked.where("false"), "id", "text", 20).count() == 0


def test_no_accumulators_for_texts_that_come_too_late():
    rare, common = np.arange(5), np.arange(1000)
    terms_ = [(50, rare, np.full(5, 100)), (1, common, np.full(1000, 10))]
    found, scores = best_of_block(terms_, 1000, 5)
    assert found.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [5010] * 5
    found, scores = best_of_block(terms_, 1000, 7)  # two more come from the common term, the first ones
    assert found.tolist() == [0, 1, 2, 3, 4, 5, 6] and scores.tolist() == [5010] * 5 + [10, 10]
