"""The batch job run incrementally over landings.

Every run finds the request documents and payloads that no earlier run applied, whenever they say they
landed, and applies them in time order in one or more batches.  A batch parses its new documents,
finds the requests that it touches, reruns the batch job for just those requests over all that has
been applied, and replaces their rows in every output.  Rows of a superseded version (say, a
resubmission that moved a request from hourly to daily) disappear because the whole request is replaced.

Everything kept under ``out`` is partitioned by ``bucket``, a hash of the request, so a batch reads and
rewrites only the buckets of the requests it touches:

* ``scanned`` and ``calls`` hold the parsed documents and the payloads applied so far, by batch and bucket;
* each output of the batch job is a table whose touched buckets Spark overwrites.

A batch has two steps.  First the new contents of its buckets are written to its own folder, and last of all
``ready``, the landings that it takes.  Then they replace the buckets, and ``applied`` records the landings.
A batch stopped in the first step is started afresh by the next run; one stopped in the second is finished
from its folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.operators import requests as R
from hourlyframe.plans import extract as X
from hourlyframe.plans.workspace import landed, last_number
from hourlyframe.sources.tables import load_catalog

KEY = ["request_id"]
BUCKETS = 64


def bucket_of(buckets: int = BUCKETS) -> Column:
    """The bucket of a row's request."""
    return F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int").alias("bucket")


def _pending(spark: SparkSession, docs: DataFrame, payloads: DataFrame, out: str, batches: int) -> tuple[DataFrame, int]:
    """(kind, id, t, part) of all landings not applied yet, cut into time-ordered parts, and the number of parts.

    Of the landings only ids and times are read.
    """
    known = (docs.select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), F.col("landed_at").alias("t"))
             .unionByName(payloads.select(F.lit("call").alias("kind"), F.col("call_id").alias("id"), F.col("fetched_at").alias("t")).distinct()))
    if last_number(spark, f"{out}/applied") is not None:
        known = known.join(spark.read.parquet(f"{out}/applied"), ["kind", "id"], "left_anti")
    new = landed(known, f"{out}/_runs/{uuid.uuid4().hex}/pending")
    if new.isEmpty():
        return new, 0
    t = F.unix_micros("t")
    cuts = sorted(set(new.select(t.alias("t")).approxQuantile("t", [i / batches for i in range(1, batches)], 0.001))) if batches > 1 else []
    part = sum((F.when(t > c, 1).otherwise(0) for c in cuts), F.lit(0))
    return new.select("kind", "id", "t", part.alias("part")), len(cuts) + 1


def _taken(landings: DataFrame, key: str, time: str, now: DataFrame) -> DataFrame:
    """The landings of a batch; its span of time is pushed to the scan, which skips the files outside."""
    first, last = now.agg(F.min("t"), F.max("t")).first()
    return landings.where(F.col(time).between(F.lit(first), F.lit(last))).join(now.select(F.col("id").alias(key)), key, "left_semi")


def _held(spark: SparkSession, out: str, name: str, batch: int, buckets: list[int]) -> DataFrame:
    """Documents or payloads applied up to ``batch`` whose requests lie in these buckets; no other folder is read."""
    return (spark.read.parquet(f"{out}/{name}").where((F.col("batch") <= batch) & F.col("bucket").isin(buckets)).drop("batch", "bucket"))


def _prepare(spark: SparkSession, docs: DataFrame, payloads: DataFrame, catalog_df: DataFrame, out: str, batch: int, now: DataFrame,
             buckets: int) -> None:
    """Write the new contents of the buckets that a batch touches, and its landings last."""
    catalog, folder = load_catalog(catalog_df), f"{out}/_batches/{batch}"
    new_docs = landed(_taken(docs, "doc_id", "landed_at", now.where("kind = 'doc'")), f"{folder}/docs")
    landed(R.request_quarantine(new_docs), f"{out}/quarantine/batch={batch}")
    for name, rows in (("scanned", R.request_scan(new_docs, catalog)), ("calls", _taken(payloads, "call_id", "fetched_at", now.where("kind = 'call'")))):
        # A row without a request in bucket -1 keeps the folder readable where a batch has no rows.
        blank = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.lit(-1).alias("bucket"))
        rows.select("*", bucket_of(buckets)).unionByName(blank).write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/{name}/batch={batch}")
    own = [spark.read.parquet(f"{out}/{name}/batch={batch}").where("bucket >= 0").select(*KEY, "bucket") for name in ("scanned", "calls")]
    touched = landed(own[0].union(own[1]).distinct(), f"{folder}/touched")
    at = sorted(r.bucket for r in touched.select("bucket").distinct().collect())  # at most the number of buckets

    scanned, calls = (_held(spark, out, name, batch, at).join(touched, KEY, "left_semi") for name in ("scanned", "calls"))
    X.run_extract(spark, None, calls, catalog_df, f"{folder}/run", scanned=scanned)

    def merged(name: str) -> DataFrame:
        rows = spark.read.parquet(f"{folder}/run/{name}").select("*", bucket_of(buckets))
        if batch:
            kept = spark.read.parquet(f"{out}/{name}").where(F.col("bucket").isin(at) & F.col("request_id").isNotNull())
            rows = rows.unionByName(kept.join(touched, KEY, "left_anti"))
        # A row without a request stands for each bucket, so that one which has lost all its rows is replaced too.
        blank = spark.createDataFrame([(b,) for b in at], "bucket int")
        return rows.unionByName(blank.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != "bucket"], "bucket"))

    X.write_together({n: (lambda n=n: merged(n).write.mode("overwrite").parquet(f"{folder}/merged/{n}")) for n in X.ALL_OUTPUTS})
    now.select("kind", "id").write.mode("overwrite").parquet(f"{out}/ready/batch={batch}")


def _replace(spark: SparkSession, out: str, batch: int) -> None:
    """Put what a batch has prepared in place of the buckets that it touches; can be repeated."""

    def write(name: str) -> None:
        rows = spark.read.parquet(f"{out}/_batches/{batch}/merged/{name}")
        order = ["bucket", *KEY, *[c for c in ("time",) if c in rows.columns]]
        (rows.repartition("bucket", *KEY).sortWithinPartitions(*[F.asc_nulls_last(c) for c in order]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{out}/{name}"))

    X.write_together({n: (lambda n=n: write(n)) for n in X.ALL_OUTPUTS})
    spark.read.parquet(f"{out}/ready/batch={batch}").write.mode("overwrite").parquet(f"{out}/applied/batch={batch}")


def run_incremental(spark: SparkSession, docs: DataFrame, payloads: DataFrame, catalog_df: DataFrame, out: str,
                    batches: int = 1, stop_after: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Apply to ``out`` what has landed since the last run, in ``batches`` parts, and return the current status rows.

    ``stop_after`` applies at most that many parts in this call; the next call takes the rest.  ``buckets``
    must stay the same for all runs on ``out``; more of them make a small batch cheaper and its files smaller.
    """
    ready, applied = (last_number(spark, f"{out}/{n}") for n in ("ready", "applied"))
    if ready != applied:
        _replace(spark, out, ready)
    pending, parts = _pending(spark, docs, payloads, out, batches)
    for part in range(parts if stop_after is None else min(parts, stop_after)):
        last = last_number(spark, f"{out}/applied")
        batch = 0 if last is None else last + 1
        _prepare(spark, docs, payloads, catalog_df, out, batch, pending.where(F.col("part") == part), buckets)
        _replace(spark, out, batch)
    return read_incremental(spark, out, "status")


def read_incremental(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The current rows of one output, as of the last batch that was applied in full."""
    last = last_number(spark, f"{out}/applied")
    if last is None:
        raise ValueError(f"no batch has been applied to {out}")
    rows = spark.read.parquet(f"{out}/{name}").where(F.col("request_id").isNotNull()).drop("bucket")
    if name == "rejects":  # documents without a request are told apart by nothing but their own id
        documents = spark.read.parquet(f"{out}/quarantine").where(F.col("batch") <= last)
        rows = rows.unionByName(X.document_rejects(documents))
    return rows
