"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked, links form groups.

Close fingerprints are found by the pigeonhole principle.  The 64 bits are cut into blocks; two
fingerprints that differ in at most ``distance`` bits agree on all but ``distance`` of the blocks.
Each distinct fingerprint is sent once for every choice of agreeing blocks, keyed by their bits, and
only fingerprints with equal keys are compared.  With six blocks and two bits a key fixes at least 42
bits, so no key can hold more than 2**22 different fingerprints, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hourlyframe.llm.components import connected_components
from hourlyframe.llm.landing import landed

SEED = 42


def simhash(text: bytes | None, width: int) -> int:
    """Majority of the bits of the XXH64 hashes of all runs of ``width`` words, as a signed 64-bit integer.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text with fewer words is one
    run; a text with none has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*[words[i:] for i in range(width)], strict=False)) if len(words) >= width else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(r, SEED) for r in runs], dtype=np.uint64)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(``key``, fingerprint) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([simhash(t.as_py(), width) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["key", "fingerprint"])

    schema = StructType([StructField("key", df.schema[key].dataType), StructField("fingerprint", LongType(), False)])
    return df.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def _block_masks(distance: int, blocks: int) -> list[int]:
    """One mask for every choice of blocks that a close pair can agree on."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(c) for c in combinations(parts, blocks - distance)]


def _links_in_bucket(members: np.ndarray, distance: int, free: int) -> np.ndarray:
    """Links between the sorted distinct fingerprints of one key that keep all its close pairs connected.

    Small buckets compare their members with each other, one offset in the order at a time; large ones
    look up every fingerprint within ``distance`` flips of the ``free`` bits, which is linear in their size.
    """
    root = np.arange(len(members))
    bits = [np.uint64(1 << b) for b in range(64) if free >> b & 1]
    if len(members) < 512:
        found = [(i[near := np.bitwise_count(members[s:] ^ members[:-s]) <= distance], i[near] + s)
                 for s in range(1, len(members)) for i in [np.arange(len(members) - s)]]
    else:
        found = []
        for flips in (c for n in range(1, distance + 1) for c in combinations(bits, n)):
            other = members ^ np.bitwise_xor.reduce(np.array(flips))
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            i = np.flatnonzero((members[at] == other) & (other > members))
            found.append((i, at[i]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    while len(a):  # spread the smallest member of each group over its links, halving the paths each time
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(members)))
    return np.stack([members[moved], members[root[moved]]])


def close_links(prints: DataFrame, distance: int, blocks: int = 6) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart.

    Not every close pair is listed: a bucket gives one link fewer than the members it connects.
    """
    masks = _block_masks(distance, blocks)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m).cast("long")) for m in masks])).alias("choice", "bits"))

    def links(members: np.ndarray, choice: int) -> pa.RecordBatch:
        found = _links_in_bucket(np.sort(members), distance, ~masks[choice]).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by choice and bits; the last bucket of a batch may go on in the next."""
        rest = [np.array([], np.int64)] * 3
        for batch in batches:
            choice, bits, prints = (np.concatenate([r, np.asarray(c)]) for r, c in zip(rest, batch.columns, strict=True))
            ends = np.flatnonzero((np.diff(choice) != 0) | (np.diff(bits) != 0)) + 1
            starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
            for i in np.flatnonzero(ends - starts > 1):
                yield links(prints[starts[i]:ends[i]].view(np.uint64), choice[starts[i]])
            last = ends[-1] if len(ends) else 0
            rest = [choice[last:], bits[last:], prints[last:]]
        if len(rest[0]) > 1:
            yield links(rest[2].view(np.uint64), rest[0][0])

    return (keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
            .select("choice", "bits", "fingerprint").mapInArrow(run, "a long, b long"))


def near_duplicates(df: DataFrame, key: str, text: str, width: int = 3, distance: int = 2) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``df``.

    component_id is the smallest key among the documents that can be reached over links between
    fingerprints at most ``distance`` bits apart, the row's own included.  A null text counts as empty;
    all texts without a word have fingerprint 0 and are linked like any other.  Null keys never become a
    component_id unless a component has no other; repeated rows are returned as often as they come.
    A long text is hashed whole, with memory for its words; an empty table gives an empty one.
    """
    rows = landed(fingerprints(df, key, text, width), "simhash_fingerprints")
    distinct = landed(rows.groupBy("fingerprint").agg(F.min("key").alias("least")), "simhash_distinct")
    roots = connected_components(close_links(distinct, distance))
    placed = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(placed.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def one_of_each_group(df: DataFrame, key: str, text: str, width: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``df`` that stay when every near-duplicate group keeps the one with its smallest key.

    Rows with null keys come after all others.  Rows with equal keys are told apart by their contents, and
    of rows equal in every column one stays.
    """
    row = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.xxhash64("*").alias("a"), F.hash("*").alias("b"))
    # The type that it has when read back, so that documents are shuffled once for the join and what follows.
    row = row.cast(f"struct<last: boolean, key: {df.schema[key].dataType.simpleString()}, a: bigint, b: int>")
    rows = df.select(F.struct("*").alias("doc"), row.alias("row"), F.col(text).alias("text"))
    kept = near_duplicates(rows.select("row", "text"), "row", "text", width, distance).select(F.col("component_id").alias("row")).distinct()
    return rows.drop("text").join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word runs, fingerprints two bits apart or less."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
