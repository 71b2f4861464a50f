"""Length buckets against all choices of bounds, and batches of made-up tables."""

import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlyframe.llm.packing import optimal_bounds, pack


def tokens(bounds, lengths, counts):
    return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 12])
def test_no_other_bounds_pad_less(buckets):
    rng = np.random.default_rng(buckets)
    lengths, counts = np.sort(rng.choice(200, 9, replace=False)), rng.integers(1, 50, 9)
    bounds = optimal_bounds(lengths, counts, buckets)
    some = [(*c, lengths[-1]) for c in combinations(lengths[:-1], min(buckets, 9) - 1)]
    assert len(bounds) <= buckets and tokens(bounds, lengths, counts) == min(tokens(c, lengths, counts) for c in some)


def test_memory_for_very_many_lengths():
    n = 3_000
    lengths, counts = np.arange(n) * 3 + 1, np.full(n, 2)
    tracemalloc.start()
    bounds = optimal_bounds(lengths, counts, 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(bounds) == 16 and bounds[-1] == lengths[-1]
    assert peak < 200 * n  # bytes for each length, whatever their number


def test_batches_keep_to_the_budget_and_hold_every_row(spark):
    rng = np.random.default_rng(3)
    lengths = [int(n) for n in rng.lognormal(4, 1.5, 3000)] + [0, None, 500_000] + [77] * 40
    df = spark.createDataFrame([(i % 2900 or None, n, "x") for i, n in enumerate(lengths)], "id long, n int, batch string")
    out = pack(df, "id", F.col("n"), 6, 4096).collect()
    assert sorted(r.tokens for r in out) == sorted(n or 0 for n in lengths)
    batches = defaultdict(list)
    for r in out:
        batches[r.batch].append(r)
    assert sorted(batches) == list(range(len(batches)))
    for rows in batches.values():
        assert len({(r.bucket, r.padded) for r in rows}) == 1
        assert sorted(r.place for r in rows) == list(range(len(rows)))
        assert all(r.tokens <= r.padded for r in rows) and (len(rows) == 1 or len(rows) * rows[0].padded <= 4096)
    full = sum(len(rows) == max(1, 4096 // max(rows[0].padded, 1)) for rows in batches.values())
    assert full >= len(batches) - 6


def test_no_rows(spark):
    assert pack(spark.createDataFrame([], "id long, n int"), "id", F.col("n")).count() == 0


def test_close_lengths_get_buckets_of_their_own_where_that_pads_less(spark):
    df = spark.range(103).select("id", F.when(F.col("id") < 100, 1000).otherwise(1007).alias("n"))
    assert pack(df, "id", F.col("n"), 2).where("padded != tokens").count() == 0
