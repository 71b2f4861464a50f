"""Ranked search: for every item of a query table, the texts that match its words best.

Texts become postings that hold only words that an item may have, and meet the items in a grid of blocks.
In a cell the items are answered term at a time, rarest term first.  Each text that a term reaches gets an
accumulator.  As soon as the terms left can't lift a new text to the k-th best sum so far, no more
accumulators are made; those that exist are carried on to their exact scores.  A text among the best of
all is among the best of its block, so only each block's best are shuffled for the final ranking.

A term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and a text scores w * (10^9 tf div (1000 tf + 20 m)) for it, with
m = 50 + 50 n N div L.  N texts hold L terms, df of them this one; the text holds n, this one tf times.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from hourlyframe.llm.landing import landed

#: Texts and items in a block of the grid, and size of the table that tells which words no item has.
TEXTS = 1 << 15
ITEMS = 1 << 10
SIEVE = 1 << 20

#: Letters and digits of ASCII and all bytes of other characters belong to terms; A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def _item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """(item, term), each once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(dict.fromkeys(terms_of(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["item", "terms"])

    schema = StructType([StructField("item", items.schema[key].dataType), StructField("terms", ArrayType(BinaryType()))])
    rows = items.select(F.col(key).alias("item"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(split, schema).select("item", F.explode("terms").alias("term")).distinct()


def _postings(texts: DataFrame, key: str, text: str, sieve: np.ndarray) -> DataFrame:
    """(doc, n, terms, counts) of texts with a term; ``terms`` are those that pass the sieve."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: dict[bytes, bool] = {}
        for batch in batches:
            rows: dict[str, list] = {"n": [], "terms": [], "counts": []}
            for t in batch.column(1):
                words = terms_of(t.as_py())
                own = []
                for term, tf in Counter(words).items():
                    keep = wanted.get(term)
                    if keep is None:
                        if len(wanted) >= SIEVE:
                            wanted.clear()
                        keep = wanted[term] = bool(shared.value[xxhash.xxh64_intdigest(term, 42) % SIEVE])  # Spark's xxhash64
                    if keep:
                        own.append((term, tf))
                rows["n"].append(len(words))
                rows["terms"].append([t for t, _ in own])
                rows["counts"].append([tf for _, tf in own])
            kinds = (pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int32()))
            columns = [pa.array(c, kind) for c, kind in zip(rows.values(), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc", *rows])

    schema = StructType([StructField("doc", texts.schema[key].dataType), StructField("n", LongType()),
                         StructField("terms", ArrayType(BinaryType())), StructField("counts", ArrayType(IntegerType()))])
    return texts.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text")).mapInArrow(count, schema).where("n > 0")


def best_of_block(terms: list[tuple[int, np.ndarray, np.ndarray]], texts: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, score) of the ``k`` best of a block, the first of equal ones; ``terms`` are (weight, texts, shares), rarest first.

    Texts are numbers below ``texts``, each once a term; a share is what a text scores for a weight of one.
    """
    sums, reached = np.zeros(texts, np.int64), np.zeros(texts, bool)
    left = np.cumsum([w * int(shares.max(initial=0)) for w, _, shares in terms][::-1])[::-1].tolist() + [0]
    open_, most = True, 0
    for (weight, at, shares), rest in zip(terms, left[1:], strict=True):
        if not open_:
            known = reached[at]
            at, shares = at[known], shares[known]
        sums[at] += weight * shares
        if open_:
            reached[at] = True
            most = max(most, int(sums[at].max(initial=0)))
            if rest < most:  # else not even the best sum keeps new texts out
                held = sums[reached]
                open_ = len(held) < k or rest >= np.partition(held, len(held) - k)[len(held) - k]
    found = np.flatnonzero(sums)
    if len(found) > k:
        found = found[sums[found] >= np.partition(sums[found], len(found) - k)[len(found) - k]]
        found = found[np.argsort(-sums[found], kind="stable")[:k]]
    return found, sums[found]


def ranked_texts(texts: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int,
                 block: int = TEXTS, item_block: int = ITEMS) -> DataFrame:
    """(item, rank, doc, score): for every item the ``k`` texts with the highest scores above 0, best first.

    Equal scores rank by ``key``, null last.  A term counts once however often an item holds it, and items that
    share a key are one item.  Null and empty texts and those without a term match nothing and count for
    nothing; a repeated row counts each time.
    """
    wanted = landed(_item_terms(items, item_key, item_text), "search_items")
    sieve = np.zeros(SIEVE, bool)
    sieve[[r.slot for r in wanted.select(F.pmod(F.xxhash64("term"), F.lit(SIEVE)).alias("slot")).distinct().collect()]] = True  # at most SIEVE numbers
    postings = landed(_postings(texts, key, text, sieve), "search_postings")
    rows, length = postings.agg(F.count("*"), F.sum(F.col("n").cast("decimal(38,0)"))).first()
    rows, length = int(rows), int(length or 1)

    df = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * rows + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weighed = landed(wanted.join(df, "term").select("item", "term", "df", weight.alias("w")), "search_weights")
    asking = weighed.select("item").distinct().count()
    high, wide = -(-asking // item_block) or 1, -(-rows // block) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    # Each text's length is put against the average one here, where Spark's decimals can't run over.
    m = (50 + F.expr(f"(cast(n as decimal(38,0)) * {50 * rows}) div {length}")).alias("m")
    grid = ["down", "across"]
    asked = weighed.select("item", "term", "df", "w", F.pmod(F.xxhash64("item"), F.lit(high)).cast("int").alias("down"), every(wide).alias("across"))
    held = postings.where(F.size("terms") > 0).select("doc", m, "terms", "counts", F.pmod(F.xxhash64("doc", "n", F.monotonically_increasing_id()), F.lit(wide)).cast("int")
                           .alias("across"), every(high).alias("down"))
    schema = StructType([StructField("item", items.schema[item_key].dataType), StructField("doc", texts.schema[key].dataType),
                         StructField("score", LongType())])
    found_schema = to_arrow_schema(schema)

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows or not others.num_rows:
            return found_schema.empty_table()
        others = others.sort_by("doc")  # null last: the order in which equal scores rank
        numbers = {t: i for i, t in enumerate(dict.fromkeys(own["term"].to_pylist()))}
        terms = others["terms"].combine_chunks()
        found = terms.flatten().dictionary_encode()
        flat = np.array([numbers.get(t, -1) for t in found.dictionary.to_pylist()], np.int64)[found.indices.to_numpy()]
        lengths = terms.value_lengths().to_numpy()
        at = np.repeat(np.arange(len(lengths)), lengths)
        tf = others["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        shares = 10**9 * tf // (1000 * tf + 20 * others["m"].to_numpy()[at])
        order = np.argsort(flat, kind="stable")
        bounds = np.searchsorted(flat[order], np.arange(len(numbers) + 1))
        at, shares = at[order], shares[order]
        asked = defaultdict(list)
        for place, (term, df, w) in enumerate(zip(*(own[c].to_pylist() for c in ("term", "df", "w")), strict=True)):
            a, b = bounds[numbers[term]], bounds[numbers[term] + 1]
            asked[own["item"][place].as_py()].append((df, term, place, w, at[a:b], shares[a:b]))
        places, docs, scores = [], [], []
        for terms_ in asked.values():
            terms_.sort(key=lambda t: t[:2])
            doc, score = best_of_block([t[3:] for t in terms_], len(lengths), k)
            places.append(np.full(len(doc), terms_[0][2]))
            docs.append(doc)
            scores.append(score)
        return pa.table({"item": own["item"].take(pa.array(np.concatenate(places))), "doc": others["doc"].take(pa.array(np.concatenate(docs))),
                         "score": pa.array(np.concatenate(scores))})

    best = asked.groupBy(*grid).cogroup(held.groupBy(*grid)).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "doc", "score")


def benchmark_rankings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return ranked_texts(docs, "doc_id", "text", items, "item_id", "text", 50).select(
        F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")
