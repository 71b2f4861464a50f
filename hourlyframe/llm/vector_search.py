"""Exact nearest vectors by inner product, with segment statistics to skip most products.

A vector is cut into segments and described by each one's mean and standard deviation.  Two vectors
are at least as far apart as their descriptions:

    |q - x|^2  >=  sum over segments of length * ((mean_q - mean_x)^2 + (deviation_q - deviation_x)^2)

and since q * x = (|q|^2 + |x|^2 - |q - x|^2) / 2, a lower bound of the distance is an upper bound of
the product.  Bounds are taken coarse to fine; the product is computed for what is left.  Queries and
vectors meet in a grid of blocks: no task sees more than one block of each.  Every vector is sent once for each
block of queries and the other way round, so blocks are as large as a task can hold, and components travel as
short integers where they fit.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed

#: Segments at each level, and bytes of vectors, and of queries, in a block of the grid.
LEVELS = (4, 16)
BLOCK = 1 << 24
#: Queries, and vectors of a block, that are compared at once.
TOGETHER = 64
CHUNK = 8192
#: Integers up to this size give products that doubles hold exactly; larger ones use Python's.
EXACT = 2.0**22


def describe(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of a vector's segments, scaled so that the product of two descriptions bounds that of the vectors."""
    starts = np.unique(np.arange(segments) * vectors.shape[1] // segments)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / sizes
    squares = np.add.reduceat(vectors * vectors, starts, axis=1) / sizes
    return np.concatenate([means, np.sqrt(np.maximum(squares - means * means, 0))], axis=1) * np.sqrt(np.tile(sizes, 2))


def best_large_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The same as ``best_products``, for ascending ``ids`` and components of any size."""
    top, ends = np.finfo(float).max, np.iinfo(np.int64)
    own, all_ = (np.array([[int(v) for v in row] for row in np.clip(x, -top, top)], object) for x in (queries, vectors))
    found = []
    for i, query in enumerate(own):
        products = all_ @ query
        best = heapq.nsmallest(k, np.flatnonzero(ids != query_ids[i]).tolist(), key=lambda j: (-products[j], j))
        found += [(i, ids[j], min(max(products[j], ends.min), ends.max)) for j in best]
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query's place, id, product) of each query's ``k`` best vectors with another id; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    if max(np.abs(queries).max(), np.abs(vectors).max()) >= EXACT:
        return best_large_products(queries, query_ids, vectors[order], ids, k)
    queries = queries.astype(float)
    own = [describe(queries, s) for s in LEVELS]
    # Queries whose segment means have the same signs are compared together: they rule out much the same vectors.
    together = np.lexsort(np.sign(own[0][:, :own[0].shape[1] // 2]).T)
    lengths = np.sqrt((queries**2).sum(axis=1))
    scores, best = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    for at in range(0, len(ids), CHUNK):
        some_ids, some = ids[at:at + CHUNK], vectors[order[at:at + CHUNK]].astype(float)
        levels = [describe(some, s) for s in LEVELS]
        slack = 1e-6 * (1 + lengths * np.sqrt((some**2).sum(axis=1).max()))
        for first in range(0, len(queries), TOGETHER):
            asked = together[first:first + TOGETHER]
            beat = scores[asked, -1:]  # held by smaller ids, which win ties
            left = np.arange(len(some))
            for q, x in zip(own, levels, strict=True):
                left = left[(q[asked] @ x[left].T >= beat - slack[asked, None]).any(axis=0)]
            products = queries[asked] @ some[left].T
            products[query_ids[asked, None] == some_ids[left]] = -np.inf
            better = products > beat
            if products.shape[1] > k and np.count_nonzero(better) > 4 * k * len(asked):
                better &= products >= np.partition(products, -k, axis=1)[:, [-k]]
            q, x = np.nonzero(better)
            q = np.concatenate([np.repeat(np.arange(len(asked)), k), q])
            all_scores = np.concatenate([scores[asked].ravel(), products[better]])
            all_ids = np.concatenate([best[asked].ravel(), some_ids[left[x]]])
            by = np.lexsort((-all_scores, q))  # stable: of equal scores, smaller ids come first
            by = by[np.arange(len(q)) - np.searchsorted(q[by], q[by]) < k].reshape(-1, k)
            scores[asked], best[asked] = all_scores[by], all_ids[by]
    q, rank = np.nonzero(scores > -np.inf)
    return q, best[q, rank], scores[q, rank].astype(np.int64)


def nearest(df: DataFrame, key: str, vector: str, is_query: Column, k: int, scale: float = 256.0, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the ``k`` rows with another key and the highest products.

    Components are multiplied by ``scale`` and rounded down; the score is the integer product.  Ties go to
    the smaller key.  Rows with a null key and vectors that are null, empty or hold a null or non-finite
    component take no part; vectors of different lengths are not compared.  A repeated row counts each time.
    Without queries or other rows the result is empty.  Scores beyond the range of a long are returned as its ends.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    ready = landed(df.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.size(vector).alias("dims"), F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("asks"), F.monotonically_increasing_id().alias("at")), "nearest_vectors")
    largest, components, asking = ready.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))), F.sum("dims"),
                                            F.sum(F.when(F.col("asks"), F.col("dims")))).first()
    short = scale * (largest or 0) < 2**15 - 1
    scaled = F.transform("vector", lambda v: F.floor(scale * v).cast("short") if short else scale * v).alias("vector")
    width = 2 if short else 8
    high = -(-width * (asking or 0) // block) or 1
    # Several cells for each task, so that their work evens out.
    cells = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = max(-(-width * (components or 0) // block), -(-cells // high))

    def cell(blocks: int) -> Column:
        return F.pmod(F.xxhash64("at"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    grid = ["dims", "down", "across"]
    ready = ready.select("id", "dims", "asks", "at", scaled)
    queries = ready.where("asks").select("id", "vector", "dims", cell(high).alias("down"), every(wide).alias("across"))
    vectors = ready.select("id", "vector", "dims", cell(wide).alias("across"), every(high).alias("down"))

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        found = ([], [], [])
        if own.num_rows and others.num_rows:
            (a, a_ids), (b, b_ids) = ((np.floor(t["vector"].combine_chunks().flatten().to_numpy()).reshape(t.num_rows, -1), t["id"].to_numpy())
                                      for t in (own, others))
            q, ids, products = best_products(a, a_ids, b, b_ids, k)
            found = (a_ids[q], ids, products)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), found, strict=True)})

    best = queries.groupBy(*grid).cogroup(vectors.groupBy(*grid)).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5)
