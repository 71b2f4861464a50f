"""Intermediate tables of the corpus operators, written where every executor can read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlyframe.plans.workspace import run_folder


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Cuts the lineage: what follows reads files, so a lost executor repeats no earlier work.
    """
    path = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, order: Sequence[str], job: str) -> DataFrame:
    """``df`` with ``rank``, each row's place from 0 in the given order, and ``total``, the number of rows.

    Rows are sorted in partitions, written, and numbered from where their partition starts; no task sees
    more than its partition.  Rows that are equal in ``order`` keep their order in the input.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*order, "__at"]
    # Written once, so that a row's partition and its place there cannot change any more.
    runs = landed(df.withColumn("__at", F.monotonically_increasing_id()).repartitionByRange(parts, *by).sortWithinPartitions(*by)
                  .drop("__at").withColumn("__place", F.monotonically_increasing_id()), job)
    part = F.shiftright("__place", 33).alias("__part")
    sizes = runs.groupBy(part).agg(F.count("*").alias("__rows"))
    # One row per partition of the sort, whatever the number of rows.
    starts = sizes.select("__part", (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__start"),
                          F.sum("__rows").over(Window.partitionBy()).alias("total"))
    return (runs.select("*", part).join(F.broadcast(starts), "__part")
            .withColumn("rank", F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1)).drop("__part", "__place", "__start"))
