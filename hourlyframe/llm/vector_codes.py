"""Compression of vectors to short codes: each part of a vector becomes the number of the codebook entry nearest to it.

Codebooks are fitted by Lloyd's rounds in whole numbers.  Parts live where their entry does: the table of
members is bucketed by (position, entry, salt), and the salt spreads an entry that very many parts share.
Every round sums the members where they are, so only an entry's partial sums leave a task, and a part
is shuffled only if its entry has changed.  A codebook is the one thing that every task gets; its size is set.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.llm.landing import landed
from hourlyframe.plans.workspace import run_folder

ENTRIES, PARTS, ROUNDS, SCALE = 256, 4, 4, 1024
#: Components are held as 32-bit numbers; greater ones count as the greatest.
LEAST, MOST = -(1 << 31), (1 << 31) - 1
#: Errors of a part that doubles hold exactly, and the greatest that is told.
EXACT, FARTHEST = 1 << 53, 1 << 60
HOME = ["position", "entry", "salt"]

Books = list[np.ndarray]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the lower one of two as near, and the squared distance to it."""
    reach = int(np.abs(parts).max(initial=0)) + int(np.abs(book).max(initial=0))
    if reach * reach * parts.shape[1] < EXACT:
        x, c = parts.astype(float), book.astype(float)
        far = (x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)
        entry = far.argmin(axis=1)
        return entry, far[np.arange(len(x)), entry].astype(np.int64)
    entries, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    wide = book.astype(object)
    for i, part in enumerate(parts.astype(object)):  # Python's integers, a part at a time
        far = ((wide - part) ** 2).sum(axis=1)
        entries[i] = min(range(len(far)), key=far.__getitem__)
        errors[i] = min(far[entries[i]], FARTHEST)
    return entries, errors


def _nearest(spark: SparkSession, books: Books) -> Column:
    """A struct of entry and error for the columns position and part."""
    shared = spark.sparkContext.broadcast(books)

    def assign(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for positions, parts in columns:
            at = positions.to_numpy()
            found = np.zeros((2, len(at)), np.int64)
            for p, book in enumerate(shared.value):
                own = np.flatnonzero(at == p)
                flat = parts.take(pa.array(own)).flatten().to_numpy().astype(np.int64)
                found[:, own] = nearest_entries(flat.reshape(len(own), book.shape[1]), book)
            yield pa.StructArray.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1])], names=["entry", "error"])

    return F.arrow_udf(assign, "entry int, error long")("position", "part")


def _settled(members: DataFrame, buckets: int) -> DataFrame:
    """Members written in buckets by the entry that they live with, and read back."""
    spark, name = members.sparkSession, f"vector_members_{uuid.uuid4().hex}"
    (members.write.bucketBy(buckets, *HOME).option("path", run_folder(spark, "vector_members"))
     .option("compression", "zstd").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files stay, and so does the table as read
    return table


def _moved(members: DataFrame, buckets: int) -> DataFrame:
    """Members with the entry that they have chosen; only those that leave theirs are shuffled."""
    stay = members.where("next = entry").drop("next")
    leave = members.where("next != entry").withColumn("entry", F.col("next")).drop("next").repartition(buckets, *HOME)
    return stay.unionByName(leave)


def _updated(members: DataFrame, books: Books) -> Books:
    """Codebooks whose entries are the means, rounded down, of the members that chose them; others stay."""
    width = max(b.shape[1] for b in books)
    sums = [F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(width)]
    new = [b.copy() for b in books]
    for position, entry, count, *total in members.groupBy("position", "next").agg(F.count("*"), *sums).collect():  # a row an entry
        size = new[position].shape[1]
        new[position][entry] = [s // count for s in total[:size]]
    return new


def vector_codes(df: DataFrame, key: str, vector: str, entries: int = ENTRIES, parts: int = PARTS, rounds: int = ROUNDS,
                 scale: int = SCALE) -> tuple[DataFrame, Books]:
    """``df`` with ``code`` and ``error``, and the codebooks: for each part, its entries as rows of whole numbers.

    Components are multiplied by ``scale`` and rounded down.  Codebooks begin as the parts of the ``entries``
    (256 at most) vectors with the smallest keys.  ``code`` holds two hexadecimal digits for each part and
    ``error`` the squared distance to the entries.  Rows whose vector is null, empty or holds a null or
    non-finite component are left out, as are those with a vector of another length than the first one
    has.  Null keys come last, and equal keys are ordered by their vectors; a repeated row counts each time.
    Columns already named like an added one are replaced.  Without rows there are no codebooks.
    """
    spark = df.sparkSession
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    whole = F.transform(vector, lambda v: F.least(F.greatest(F.floor(v.cast("double") * scale), F.lit(LEAST)), F.lit(MOST)).cast("int"))
    row = F.struct(*[c for c in df.columns if c not in ("code", "error")]).alias("row")
    rows = landed(df.where((F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
                  .select(row, F.col(key).alias("key"), whole.alias("whole"), F.monotonically_increasing_id().alias("at")), "vector_rows")
    first = [r.whole for r in rows.select("key", "whole").orderBy(F.asc_nulls_last("key"), "whole").limit(entries).collect()]
    if not first:
        return rows.select("row.*", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), []
    size = len(first[0])
    edges = [size * i // parts for i in range(parts + 1)]
    books = [np.array([v[a:b] for v in first if len(v) == size], np.int64) for a, b in zip(edges, edges[1:], strict=False)]

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = F.array(*[F.struct(F.lit(p).alias("position"), F.slice("whole", a + 1, b - a).alias("part"))
                    for p, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
    # With an eighth as many salts as buckets, even an entry with all parts of a position fills no bucket much more than the rest.
    members = (rows.where(F.size("whole") == size)
               .select("at", F.pmod(F.xxhash64("at"), F.lit(max(1, buckets // 8))).cast("int").alias("salt"), F.inline(cut))
               .withColumn("entry", _nearest(spark, books)["entry"]).repartition(buckets, *HOME))
    members = _settled(members.withColumn("next", F.col("entry")), buckets)
    for left in reversed(range(rounds)):
        books = _updated(members, books)
        if left:
            members = _settled(_moved(members, buckets).withColumn("next", _nearest(spark, books)["entry"]), buckets)

    digits = [F.max(F.when(F.col("position") == p, F.lpad(F.lower(F.hex("found.entry")), 2, "0"))) for p in range(parts)]
    codes = (members.select("at", "position", _nearest(spark, books).alias("found")).groupBy("at")
             .agg(F.concat(*digits).alias("code"), F.sum("found.error").alias("error")))
    return rows.select("at", "row").join(codes, "at").select("row.*", "code", "error"), books


def books_digest(books: Books) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()


def with_label_sums(df: DataFrame, label: str, value: str, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows of the same label, null being one; sums end at the greatest long."""
    total = F.least(F.sum(F.col(value).cast("decimal(38,0)")), F.lit((1 << 63) - 1)).cast("long")
    df = landed(df, "vector_codes")
    # Both written before they are joined, so that Spark can split a frequent label.
    sums = landed(df.groupBy(F.col(label).alias("__label")).agg(total.alias(name)), "vector_labels")
    return df.join(sums, F.col(label).eqNullSafe(F.col("__label"))).drop("__label")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, their errors and those of their labels, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = vector_codes(vectors, "vec_id", "embedding")
    return with_label_sums(coded.drop("embedding"), "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
