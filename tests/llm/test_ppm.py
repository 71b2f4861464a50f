"""The byte model against a plain version with dictionaries, and word scores against direct sums; texts are made up."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hourlyframe.llm.ppm import END, Table, build, text_keys, text_scores


def plain_probability(texts, order, history, byte):
    """Prediction by partial matching with exclusion, one byte at a time, over everything seen."""
    seen = defaultdict(Counter)
    for t in texts:
        t = b"\xfe" * order + t + b"\xff"
        for i in range(order, len(t)):
            for k in range(order + 1):
                seen[t[i - k:i]][t[i]] += 1
    p, excluded = 1.0, set()
    history = b"\xfe" * order + history
    for k in range(order, -1, -1):
        followers = seen.get(history[len(history) - k:])
        if not followers:
            continue
        rest = {b: n for b, n in followers.items() if b not in excluded}
        if byte in rest:
            return p * (2 * rest[byte] - 1) / (2 * sum(rest.values()))
        if rest:
            p *= len(rest) / (2 * sum(rest.values()))
        excluded |= set(followers)
    return p / (255 - len(excluded))


def test_table_finds_every_key_and_no_other():
    keys = np.unique(np.random.default_rng(1).integers(0, 5000, 2000).astype(np.uint64) << np.uint64(20))
    table = Table(keys)
    asked = np.arange(0, 6000, dtype=np.uint64) << np.uint64(20)
    place = {int(k): i for i, k in enumerate(keys)}
    assert table.find(asked).tolist() == [place.get(int(k), len(keys)) for k in asked]
    assert Table(keys[:0]).find(asked).tolist() == [0] * len(asked)


def byte_model(texts, order):
    return build(*np.unique(text_keys([t.encode() for t in texts], order)[0], return_counts=True), order).model()


@pytest.mark.parametrize("order", [1, 3])
def test_scores_are_those_of_the_plain_version(order):
    texts = ["abracadabra", "abra", "", "cadabra é", "bar bar bar"]
    model = byte_model(texts, order)
    data = [t.encode() for t in texts]
    for new in [*data, b"abrax", b"zz", b"", b"cab bar"]:
        want = sum(math.log10(plain_probability(data, order, new[:i], b)) for i, b in enumerate(new + b"\xff"))
        assert model.score([new])[0] == pytest.approx(want)


@pytest.mark.parametrize(("order", "run_bits"), [(1, 3), (3, 0), (5, 0), (5, 4), (5, 40)])
def test_rare_runs_count_in_full_whatever_is_sent_to_the_workers(spark, order, run_bits):
    texts = ["abracadabra", "abra", "", "cadabra é", "bar bar bar", "a rare word", *["the same text"] * 40]
    data = [t.encode() for t in texts]
    asked = [*texts[:7], "abrax", "zz", "cab bar", "a rare bar", "same rare text", "the same cadabra"]
    df = spark.createDataFrame(list(enumerate(asked)), "id long, t string")
    training = spark.createDataFrame([(t,) for t in texts], "t string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # counted and asked runs come in many batches
    try:
        got = {r.id: r.score for r in text_scores(df, "id", "t", training, order, run_bits).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for i, new in enumerate(t.encode() for t in asked):
        assert got[i] == pytest.approx(sum(math.log10(plain_probability(data, order, new[:k], b)) for k, b in enumerate(new + b"\xff")))


def test_probabilities_of_all_next_bytes_add_up_to_one():
    rng = random.Random(4)
    model = byte_model(["".join(rng.choice("aab cde") for _ in range(40)) for _ in range(30)], 3)
    for history in (b"", b"a", b"ab ", b"zz", b"eeeee"):
        first = sum(int(b) << 8 * (3 - i) for i, b in enumerate((b"\xfe\xfe\xfe" + history)[-3:]))
        keys = np.array([(first + b) % (1 << 32) for b in range(256) if b != 0xFE], np.uint64)
        assert (10 ** model._bytes(keys)).sum() == pytest.approx(1)


def test_word_scores_with_odd_rows_and_an_empty_corpus(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("The the of ä\tx yy zzz".split(" ")) for _ in range(rng.randrange(50))) for _ in range(80)]
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(None, None, 0.0), (3, "new words ÄÄ", 0.0), (3, "new words ÄÄ", 0.0), (9, "the " * 50_000, 0.0)]
    df = spark.createDataFrame(rows, "id long, text string, score double")
    training = df.where("id < 60 and score > 0")
    counts = Counter(w for i, t, _ in rows[:60] for w in [*t.encode().lower().split(), "end"])
    total = sum(counts.values())
    got = text_scores(df, "id", "text", training).collect()
    want = []
    for i, t, _ in rows:
        found = [*(t or "").encode().lower().split(), "end"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        want.append((str(i), len(found), sum(counts[w] > 0 for w in found), total, round(base, 6)))
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)
    nothing = text_scores(df, "id", "text", df.where("false")).where("id = 4").first()
    assert (nothing.n_known, nothing.train_tokens, nothing.base_score) == (0, 0, 0.0)
    assert nothing.score == pytest.approx(-math.log10(255) * (len(texts[4].encode()) + 1))
    assert text_scores(df.where("false"), "id", "text", training).count() == 0


def test_no_level_is_built_from_nothing():
    assert build(np.array([], np.uint64), np.array([], np.int64), 2).model().score([b"ab"])[0] == pytest.approx(-3 * math.log10(255)) and END == 255
