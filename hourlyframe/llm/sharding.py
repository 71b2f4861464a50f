"""Multidimensional shards: rows sorted along a Hilbert curve over their metadata and cut into runs.

Every dimension is quantised to ``BITS`` bits by quantiles, exact ones for strings, so that each cell of the
grid holds a similar number of rows, and the cells are visited along the Hilbert curve.  Rows close
on the curve are close in every dimension; a run of the curve therefore has narrow minimum and
maximum values in all dimensions at once, and a reader that filters on any of them skips files.
Only DataFrame functions are used.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from hourlyframe.llm.landing import ranked

#: Bits per dimension: 32 quantile steps each.
BITS = 5


def _axis(df: DataFrame, name: str) -> Column:
    """The dimension as a double that keeps its order, or as it is where it holds strings; null and NaN come first."""
    kind = df.schema[name].dataType
    if isinstance(kind, (NumericType, BooleanType)):
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value)
    if kind.typeName() in ("date", "timestamp", "timestamp_ntz"):
        return F.col(name).cast("timestamp").cast("double")
    return F.col(name)


def _cuts(given: DataFrame, axes: Sequence[str]) -> list[list[float] | list[str]]:
    """Ascending values that cut each axis into 2**``BITS`` steps with similar numbers of rows."""
    steps = 1 << BITS
    numbers = [a for a in axes if isinstance(given.schema[a].dataType, NumericType)]
    found = dict(zip(numbers, given.approxQuantile(numbers, [i / steps for i in range(1, steps)], 0.005), strict=True)) if numbers else {}
    for axis in axes:
        if axis not in found:
            placed = ranked(given.select(axis).where(F.col(axis).isNotNull()), [axis], "hilbert_strings")
            ends = placed.where(f"(rank + 1) * {steps} div total > rank * {steps} div total and rank + 1 < total")
            found[axis] = [r[0] for r in ends.select(axis).collect()]
    return [sorted(set(found[a])) for a in axes]


def _step(value: Column, cuts: Sequence[float] | Sequence[str]) -> Column:
    """How many of the ascending ``cuts`` lie below ``value``, by binary search."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(cuts[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(value.isNull(), F.lit(0)).otherwise(search(0, len(cuts)))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def hilbert_index(axes: Column, dims: int, bits: int = BITS) -> Column:
    """Position along the Hilbert curve of a cell, given as an array of ``dims`` integers below 2**bits.

    Works from the top bit down: each axis either inverts the lower bits of the first axis or swaps
    them with its own; a Gray code of the result, read bit by bit across the axes, is the position.
    """
    top_down = range(bits - 1, -1, -1)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in top_down for i in range(dims)])
    above_last = F.array(*[F.lit(1 << b) for b in top_down])

    def turn(x: Column, s: Column) -> Column:
        low, own = s["bit"] - 1, F.element_at(x, s["axis"] + 1)
        swap = x[0].bitwiseXOR(own).bitwiseAND(low)
        invert = own.bitwiseAND(s["bit"]) != 0
        return F.transform(x, lambda v, k: F.when(invert & (k == 0), v.bitwiseXOR(low))
                           .when(~invert & ((k == 0) | (k == s["axis"])), v.bitwiseXOR(swap)).otherwise(v))

    def gray(x: Column) -> Column:
        return F.transform(x, lambda _, k: F.aggregate(F.slice(x, F.lit(1), k + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))

    def flip(x: Column) -> Column:
        flips = F.aggregate(above_last, F.lit(0), lambda t, bit: F.when(
            F.element_at(x, -1).bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t))
        return _once(flips, lambda t: F.transform(x, lambda v: v.bitwiseXOR(t)))

    def position(x: Column) -> Column:
        return F.aggregate(steps, F.lit(0).cast("long"), lambda h, s: h * 2 + F.when(
            F.element_at(x, s["axis"] + 1).bitwiseAND(s["bit"]) != 0, 1).otherwise(0))

    return _once(F.aggregate(steps, axes, turn), lambda x: _once(gray(x), lambda y: _once(flip(y), position)))


def hilbert_shards(df: DataFrame, dims: Sequence[str], shards: int, key: str) -> DataFrame:
    """``df`` with ``curve`` (position on the curve), ``shard`` and ``slot``.

    Shards are runs of the curve whose row counts differ by one at most; ``slot`` counts the rows of
    a shard from 0 in curve order.  Rows in the same cell are ordered by ``key`` and, where that is
    null or repeated, by their place in the input.  Nulls come first in their dimension; an empty
    table gives an empty result; columns already named like an added one are replaced.
    """
    row = F.struct(*[c for c in df.columns if c not in ("curve", "shard", "slot")]).alias("row")
    given = df.select(row, F.col(key).alias("key"), *[_axis(df, d).alias(f"axis{i}") for i, d in enumerate(dims)])
    axes = given.columns[2:]
    cells = F.array(*[_step(F.col(a), c) for a, c in zip(axes, _cuts(given, axes), strict=True)])
    placed = given.withColumn("cell", cells).select("row", hilbert_index(F.col("cell"), len(dims)).alias("curve"), "key")
    return ranked(placed, ["curve", "key"], "hilbert_shards").withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)")).select(
        "row.*", "curve", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``hilbert_shards`` as one folder of Parquet files per shard, in curve order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents along source, language, length and id, with equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return hilbert_shards(docs, ["source", "lang", "size", "doc_id"], 8, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve")
