"""Batches of texts of similar length, so that little of a batch is padding.

Every text of a bucket is padded to the bucket's longest.  The buckets' bounds are chosen by dynamic
programming over the histogram of all lengths, so that no other choice pads less.  Inside a bucket,
texts in random order form batches that hold a given number of tokens, padding included.
"""

from __future__ import annotations

from array import array
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed

BUCKETS = 16
BUDGET = 1 << 17


def optimal_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ascending bounds of at most ``buckets`` buckets that pad least; ``lengths`` ascend."""
    # What j lengths pad with the last bucket from i on is, but for a term of j alone, a line in the j-th length
    # for each i. Later lines are steeper, so those that can be lowest form a hull that is walked only once.
    # Arrays of plain numbers, but for totals, which may pass 64 bits: a million lengths take less than 200 MB.
    lengths, n = array("q", lengths.astype(np.int64).tobytes()), len(lengths)
    below = array("q", accumulate(counts.tolist(), initial=0))
    best = [0, *(x * rows for x, rows in zip(lengths, below[1:], strict=True))]  # tokens of the j shortest in the buckets so far
    choices = [array("i", bytes(4 * (n + 1)))]
    for used in range(1, min(buckets, n)):
        more, choice, hull, low = [0] * (n + 1), array("i", bytes(4 * (n + 1))), array("i"), 0
        for j in range(used + 1, n + 1):
            i, x = j - 1, lengths[j - 1]
            while len(hull) - low > 1:
                a, b = hull[-2:]
                if (best[i] - best[a]) * (below[b] - below[a]) > (best[b] - best[a]) * (below[i] - below[a]):
                    break
                hull.pop()
            hull.append(i)
            while low + 1 < len(hull) and best[hull[low + 1]] - x * below[hull[low + 1]] <= best[hull[low]] - x * below[hull[low]]:
                low += 1
            choice[j] = hull[low]
            more[j] = best[hull[low]] + x * (below[j] - below[hull[low]])
        best = more
        choices.append(choice)
    bounds, at = [], n
    for choice in reversed(choices):
        bounds.append(lengths[at - 1])
        at = choice[at]
    return bounds[::-1]


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``own``, each row's place from 0 among those of its ``bucket``.

    Rows are dealt out at random, so that the longest texts don't meet in one task, and sorted by bucket there.
    What a bucket has in earlier partitions is added to the places.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that a row's partition and its place there cannot change any more.
    runs = landed(df.withColumn("at", F.monotonically_increasing_id()).repartition(parts, "mix", "at")
                  .sortWithinPartitions("bucket", "mix", "at").withColumn("place", F.monotonically_increasing_id()), "packing")
    runs = runs.withColumn("part", F.shiftright("place", 33))
    sizes = runs.groupBy("part", "bucket").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("bucket").orderBy("part")) - F.col("rows")
    starts = F.broadcast(sizes.select("part", "bucket", (before - F.col("first")).alias("start")))  # a row for each partition and bucket
    return runs.join(starts, ["part", "bucket"]).withColumn("own", F.col("place") + F.col("start"))


def pack(df: DataFrame, key: str, length: Column, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """``df`` with ``tokens`` (its length), ``bucket``, ``padded`` (the bucket's bound), ``batch`` and ``place`` in the batch.

    A batch holds as many texts of one bucket as ``budget`` tokens allow once padded, one at least: a text
    longer than the budget is a batch of its own.  A null length is 0, and texts without tokens share batches
    as if they had one.  Keys only mix the order; null and repeated ones are fine.  An empty table gives an empty one.  Columns already
    named like an added one are replaced.
    """
    added = ("tokens", "bucket", "padded", "batch", "place")
    row = F.struct(*[c for c in df.columns if c not in added]).alias("row")
    measured = df.select(row, F.xxhash64(key).alias("mix"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long").alias("tokens"))
    # One row for each different length: at most the square root of twice all tokens, and one more.
    found = measured.groupBy("tokens").agg(F.count("*").alias("n")).orderBy("tokens").toPandas()
    bounds = optimal_bounds(found["tokens"].to_numpy(), found["n"].to_numpy(), buckets) if len(found) else [0]
    within = np.searchsorted(bounds, found["tokens"])
    rows = [int(found["n"][within == b].sum()) for b in range(len(bounds))]
    room = [max(1, budget // max(b, 1)) for b in bounds]
    first_batch = [0, *accumulate(-(-n // r) for n, r in zip(rows, room, strict=True))]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v).cast("long") for v in values[:len(bounds)]]), F.col("bucket") + 1)

    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("tokens")))
    own = F.col("own")
    return _numbered(measured.withColumn("bucket", bucket)).select(
        "row.*", "tokens", "bucket", of_bucket(bounds).alias("padded"),
        (of_bucket(first_batch) + F.floor(own / of_bucket(room))).alias("batch"), (own % of_bucket(room)).alias("place"))


def document_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches of all documents for a model that reads bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs.select("doc_id", F.octet_length("text").alias("length")), "doc_id", F.col("length")).drop("length")
