"""Benchmark items in texts against a full edit table; words and texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlyframe.llm.decontaminate import Items, allowed_edits, benchmark_matches, fewest_edits, word_hashes

VOCABULARY = ["the", "of", "and", "to", "in"] * 20 + [f"w{i}" for i in range(400)]


def slow_edits(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at:at + (kind != 1)] = [] if kind == 0 else [f"x{rng.randrange(99)}"]
    return words


def test_edits_are_those_of_the_full_table():
    rng = random.Random(1)
    for _ in range(400):
        item, words = ([rng.randrange(4) for _ in range(rng.randrange(low, 70))] for low in (1, 0))
        places = {w: sum(1 << i for i, x in enumerate(item) if x == w) for w in item}
        assert fewest_edits(places, len(item), words) == slow_edits(item, words)


def test_a_word_has_one_hash_wherever_it_stands():
    long_word = b"q" * 200_000
    texts = [b"", b" One  two\n", b"x" * 65_530 + b" TWO one three " + long_word, b"one", long_word]
    hashes, bounds = word_hashes(texts)
    found = [hashes[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert [len(f) for f in found] == [0, 2, 5, 1, 1]
    assert found[1] == [found[2][2], found[2][1]] and found[3][0] == found[1][0] and found[4][0] == found[2][4]
    assert len({h for f in found for h in f}) == 5


@pytest.mark.parametrize("size", [3, 7, 12, 25, 60])
def test_recall_at_the_most_edits_and_no_false_reports(size):
    rng = random.Random(size)
    items = [[rng.choice(VOCABULARY) for _ in range(size)] for _ in range(50)]
    texts, wanted = [], []
    for n, item in enumerate(items * 4):
        changed = edited(rng, item, rng.choice([0, allowed_edits(size)]))
        around = [[rng.choice(VOCABULARY) for _ in range(rng.randrange(90))] for _ in range(2)]
        texts.append(around[0] + changed + around[1])
        wanted.append(n % 50)
    known = Items(list(range(50)), [" ".join(i).encode() for i in items])
    found = known.find([" ".join(t).encode() for t in texts])
    assert sum(any(n == w for n, *_ in f) for f, w in zip(found, wanted, strict=True)) >= 0.97 * len(texts)
    for f, t in zip(found, texts, strict=True):
        assert all(slow_edits(items[n], t) <= edits <= allowed_edits(size) for n, edits, _ in f)


@pytest.mark.parametrize(("size", "most"), [(30, 0.1), (80, 0.02)])
def test_few_windows_that_only_share_a_run_pass_the_walks(size, most):
    rng = random.Random(size)
    items = [[f"w{rng.randrange(5000)}" for _ in range(size)] for _ in range(300)]
    windows = []
    for item in items:
        at = rng.randrange(size - 2)
        other = [f"w{rng.randrange(5000)}" for _ in range(size)]
        windows.append(" ".join(other[:at] + item[at:at + 3] + other[at + 3:]).encode())
    words, bounds = word_hashes(windows)
    known = Items(list(range(300)), [" ".join(i).encode() for i in items])
    assert known.alike(words, np.arange(300), bounds[:-1], bounds[:-1], bounds[1:]).mean() <= most


def test_tables_with_odd_rows(spark):
    item = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, item), (1, item), (None, "alpha beta gamma"), (2, None), (3, ""), (4, "one"), (5, "one  two")], "item_id long, text string")
    rows = [(1, f"before {item.upper()}\tafter"), (1, f"before {item.upper()}\tafter"), (None, "ALPHA\nbeta gamma"), (3, None), (4, ""), (5, "one two"),
            (6, "x " * 100_000 + item), (7, "one two three 4 five six seven eight nine ten"), (8, "alpha beta x gamma")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = df.select("doc_id", benchmark_matches(F.col("text"), items, "item_id", "text").alias("found")).collect()
    found = [(r.doc_id, [tuple(f) for f in r.found]) for r in got]
    assert found == [(1, [(1, 0, 1)] * 2)] * 2 + [(None, [(None, 0, 0)]), (3, []), (4, []), (5, []), (6, [(1, 0, 100_000)] * 2), (7, [(1, 1, 0)] * 2), (8, [])]
    assert df.select(F.size(benchmark_matches(F.col("text"), items.where("false"), "item_id", "text")).alias("n")).where("n > 0").count() == 0
    assert df.where("false").select(benchmark_matches(F.col("text"), items, "item_id", "text")).count() == 0
