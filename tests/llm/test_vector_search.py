"""Exact search against a comparison of all pairs, on vectors made here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlyframe.llm.vector_search import describe, nearest


def all_pairs(rows, k):
    """(query, rank, vector, score) by Python integers."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in usable:
        if i % 3 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i and len(w) == len(v))
            out += [(i, r, j, max(-2**63, min(-s, 2**63 - 1))) for r, (s, j) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("segments", [1, 4, 7, 64])
def test_descriptions_bound_products_from_above(segments):
    rng = np.random.default_rng(segments)
    a, b = rng.normal(size=(40, 30)), np.cumsum(rng.normal(size=(50, 30)), axis=1)
    assert (describe(a, segments) @ describe(b, segments).T >= a @ b.T - 1e-9).all()


@pytest.mark.parametrize(("count", "dims", "block"), [(400, 24, 2000), (150, 3, 1 << 24), (4, 8, 1 << 24)])
def test_same_rows_as_all_pairs(spark, count, dims, block):
    rng = np.random.default_rng(count)
    centres = rng.normal(size=(6, dims)) / 4
    rows = [(int(i), [float(x) for x in centres[i % 6] + rng.normal(size=dims) / 30]) for i in rng.permutation(count)]
    rows += [(count + i, rows[0][1]) for i in range(8)]  # ties
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = nearest(df, "vec_id", "embedding", F.col("vec_id") % 3 == 0, 5, block=block).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (2, None), (3, []), (6, [1.0, None]), (9, [float("nan"), 1.0]), (12, [math.inf, 1.0]),
            (None, [1.0, 1.0]), (15, [1.0, 2.0, 3.0]), (18, [0.0, 0.0]), (21, [1e6, 1e6]), (22, [5.0, 5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest(df, "vec_id", "embedding", F.col("vec_id") % 3 == 0, 3).collect())) == all_pairs(rows, 3)
    assert nearest(df.where("false"), "vec_id", "embedding", F.col("vec_id") % 3 == 0, 3).count() == 0
