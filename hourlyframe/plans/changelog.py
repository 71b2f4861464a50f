"""Keyed tables kept as an append-only log of batches.

Each batch appends, under its number, the new rows of every key it touched (``rows/batch=<n>``) and
then the touched keys themselves (``keys/batch=<n>``).  The current table is, for each key, the rows
of the latest batch that touched it; a touched key without rows in that batch is deleted.  A write
therefore costs the size of the batch, not of the table, and a batch that is repeated after a failure
overwrites its own folders, so it counts once.  The keys folder is written last: a batch cut short
before it is ignored by readers until it is repeated.

Readers resolve the latest batch per key with one aggregation of the key log.  ``compact`` writes the
current rows as a base (``base/upto=<n>``), after which readers skip all batches up to ``n``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hourlyframe.plans.workspace import last_number


def append_batch(table: str, rows: DataFrame, keys: Sequence[str], batch: int, touched: DataFrame | None = None) -> DataFrame:
    """Record one batch, the rows of its touched keys and then the keys; returns the rows as written.

    ``touched`` lists the keys, by default those of ``rows``.
    """
    path = f"{table}/rows/batch={batch}"
    rows.write.mode("overwrite").parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    (written if touched is None else touched).select(*keys).distinct().write.mode("overwrite").parquet(f"{table}/keys/batch={batch}")
    return written


def _match(a: DataFrame, b: DataFrame, keys: Sequence[str]):
    return reduce(lambda x, y: x & y, [a[k].eqNullSafe(b[k]) for k in keys])


def read_current(spark: SparkSession, table: str, schema: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The current rows, or those before the batch ``before``; null keys match each other."""
    row_schema = StructType.fromDDL(schema)
    if last_number(spark, f"{table}/keys", before) is None:
        return spark.createDataFrame([], row_schema)
    base = last_number(spark, f"{table}/base", before)

    def log(part: str, fields: list[StructField]) -> DataFrame:
        df = spark.read.schema(StructType([*fields, StructField("batch", IntegerType())])).parquet(f"{table}/{part}")
        df = df if base is None else df.where(F.col("batch") > base)
        return df if before is None else df.where(F.col("batch") < before)

    latest = log("keys", [row_schema[k] for k in keys]).groupBy(*keys).agg(F.max("batch").alias("batch"))
    rows = log("rows", row_schema.fields)
    current = rows.join(latest, _match(rows, latest, [*keys, "batch"]), "left_semi").drop("batch")
    if base is not None:
        old = spark.read.schema(row_schema).parquet(f"{table}/base/upto={base}")
        current = current.unionByName(old.join(latest, _match(old, latest, keys), "left_anti"))
    return current


def compact(spark: SparkSession, table: str, schema: str, keys: Sequence[str]) -> None:
    """Write the current rows as a base, so that readers need none of the batches so far."""
    last = last_number(spark, f"{table}/keys")
    if last is not None:
        read_current(spark, table, schema, keys, last + 1).write.mode("overwrite").parquet(f"{table}/base/upto={last}")
