"""The batch extraction job.

Request documents and landed archive answers go in; per-resolution weather
datasets, a rejects table, an audit table and one status row per request
come out.  Stages:

1. parse request documents (quarantining what cannot be a request), keep
   the current document per request_id and validate it;
2. keep the latest landed attempt per (request, group), decode it and
   decide whether the group was delivered;
3. explode delivered payloads into hourly rows and land them once as a
   Parquet table (this cuts the lineage: the bodies are parsed once, and a
   lost executor re-reads landed rows instead of re-decoding);
4. align the group tables for hourly requests, roll them up for daily and
   monthly requests, and write each resolution as its own folder;
5. write the rejects and audit tables and the per-request status.

Every write replaces its folder, so a rerun gives the same outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.operators import payloads as P
from hourlyframe.operators import requests as R
from hourlyframe.operators.align import align_groups, sort_by_time, sorted_within_series
from hourlyframe.functions.columns import round_stat
from hourlyframe.operators.rollups import GRAIN_STATS, aligned_rollup
from hourlyframe.plans.workspace import landed
from hourlyframe.sources.tables import Catalog, load_catalog

RESULT_MULTIPLIER = {"hourly": 1, "daily": 3, "monthly": 4}

STATUS_COLUMNS = ["request_id", "status", "reason", "resolution", "delivered", "result_rows", "output_file"]


@dataclass
class Batch:
    """The lazily planned stages of one extraction batch."""

    catalog: Catalog
    catalog_df: DataFrame
    quarantine: DataFrame
    current: DataFrame
    validated: DataFrame
    valid: DataFrame
    active: DataFrame
    group_status: DataFrame
    delivered: DataFrame
    unserved: DataFrame
    retry: DataFrame
    decoded_latest: DataFrame

    def rejects(self) -> DataFrame:
        """Every rejected document, request and group, with stage and reason."""
        invalid = self.validated.where(~F.col("valid")).select(
            F.lit("request").alias("stage"), F.lit(None).cast("bigint").alias("doc_id"),
            "request_id", F.lit(None).cast("string").alias("group_name"), "reason")
        unserved = self.unserved.select(
            F.lit("request").alias("stage"), F.lit(None).cast("bigint").alias("doc_id"),
            "request_id", F.lit(None).cast("string").alias("group_name"), "reason")
        groups = self.retry.select(
            F.lit("group").alias("stage"), F.lit(None).cast("bigint").alias("doc_id"),
            "request_id", "group_name", "reason")
        return document_rejects(self.quarantine).unionByName(invalid).unionByName(unserved).unionByName(groups)


def document_rejects(quarantine: DataFrame) -> DataFrame:
    """Rows of the rejects table for documents that cannot become a request."""
    return quarantine.select(
        F.lit("document").alias("stage"), "doc_id", F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("string").alias("group_name"), "reason")


def decode_latest(payloads: DataFrame, catalog: Catalog) -> DataFrame:
    """The latest attempt of each (request, group), decoded to typed arrays.

    Keeps the keys, ``attempts``, ``status``, ``n_times`` and the arrays;
    the body text is dropped once it is decoded.
    """
    return P.decode(P.latest_attempts(payloads), catalog, keep_arrays=True).drop("body", "error")


def delivery_status(decoded: DataFrame) -> DataFrame:
    """(request_id, group_name, call_id, status, delivered) of decoded latest attempts."""
    return decoded.select("request_id", "group_name", "call_id", "status",
                          (F.col("status") == "ok").alias("delivered"))


def land_decoded(payloads: DataFrame, catalog: Catalog, path: str, arrays: bool = True) -> DataFrame:
    """Decode the latest attempts once and land them as Parquet, without their ``arrays`` if not wanted.

    Every later stage (status, explosion, audit counts) reads the landed
    rows, so the JSON bodies are parsed exactly once per run.
    """
    latest = P.latest_attempts(payloads)
    decoded = decode_latest(payloads, catalog) if arrays else P.decode(latest, catalog).drop("body", "error")
    return landed(decoded, path)


def plan_batch(docs: DataFrame | None, decoded: DataFrame, catalog_df: DataFrame,
               catalog: Catalog | None = None, scanned: DataFrame | None = None) -> Batch:
    """Plan every stage of a batch lazily over the landed ``decoded`` payloads.

    ``scanned`` holds request documents that are parsed already, in place of ``docs``.
    """
    catalog = catalog or load_catalog(catalog_df)
    if scanned is None:
        scanned, quarantine = R.request_scan(docs, catalog), R.request_quarantine(docs)
    else:
        quarantine = scanned.where("false").select("doc_id", "file_path", "landed_at", F.lit("").alias("reason"))
    current = R.request_latest(scanned)
    validated = R.validate(current)
    valid = validated.where(F.col("valid"))
    active = R.active_groups(valid, catalog_df)
    status = delivery_status(decoded)
    judged = active.join(decoded.select("request_id", "group_name", "call_id", "status", "attempts", (F.col("status") == "ok").alias("delivered")),
                         ["request_id", "group_name"], "left")
    delivered = (judged.where(F.col("delivered"))
                 .select("request_id", "group_name", "group_pos", "call_id"))
    retry = judged.where(~F.coalesce(F.col("delivered"), F.lit(False))).select(
        "request_id", "group_name",
        F.coalesce(F.col("status"), F.lit("not_fetched")).alias("reason"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"))
    unserved = (valid.join(delivered.select("request_id").distinct(), "request_id", "left_anti")
                .select("request_id",
                        F.when(F.size("groups_on") == 0, "no_active_group")
                         .otherwise("no_delivered_group").alias("reason"),
                        F.size("groups_on").cast("int").alias("active")))
    return Batch(catalog, catalog_df, quarantine, current, validated, valid, active,
                 status, delivered, unserved, retry, decoded)


def hourly_result(hours: DataFrame, catalog: Catalog, resolution: str = "hourly") -> DataFrame:
    """Aligned readings of the delivered groups of requests at one resolution."""
    tables = [hours.where((F.col("group_name") == g) & (F.col("resolution") == resolution))
              .select("request_id", "time", *catalog.variables(g)) for g in catalog.names]
    return align_groups(tables, columns=["request_id", "time", *catalog.all_variables])


def rollup_result(hours: DataFrame, delivered: DataFrame, catalog: Catalog, resolution: str,
                  grain: str | None = None, long: bool = True) -> DataFrame:
    """Rollup of the aligned rows of requests at ``resolution`` to ``grain``."""
    grain = grain or resolution
    sel = hours.where(F.col("resolution") == resolution)
    tables = {g: sel.where(F.col("group_name") == g).select("request_id", "time", *catalog.variables(g))
              for g in catalog.names}
    variables = {g: catalog.variables(g) for g in catalog.names}
    return aligned_rollup(tables, variables, grain, delivered=delivered.select("request_id", "group_name"),
                          long=long)


def summary_of_rollups(spark: SparkSession, out: str, delivered: DataFrame, catalog: Catalog) -> DataFrame:
    """Daily summary of the landed daily and monthly results, long.

    The daily option applied to already rolled-up output: per request, date
    of the rollup's time and rollup column (``{variable}_{stat}``), the
    mean, min, max and sum of that column.  A rollup has one row per
    request and bucket, so each summary group is that single value, rounded
    again; the sum is 0 for a missing value of a delivered group and null
    for a group that was not delivered.  Computed row by row from the
    landed results, with no aggregation.
    """
    group_of = catalog.group_of()
    grp = F.create_map(*[x for v, g in group_of.items() for x in (F.lit(v), F.lit(g))])
    flags = delivered.select("request_id", "group_name", F.lit(True).alias("__d"))
    out_df = None
    for resolution in ("daily", "monthly"):
        stats = GRAIN_STATS[resolution]
        rows = spark.read.parquet(f"{out}/{resolution}")
        cells = F.array(*[F.struct(F.concat(F.col("variable"), F.lit(f"_{s}")).alias("column"),
                                   F.col(s).alias("value")) for s in stats])
        long_ = (rows.where(F.col("time").isNotNull())
                 .withColumn("group_name", grp[F.col("variable")])
                 .join(flags, ["request_id", "group_name"], "left")
                 .select("request_id", F.col("time").cast("date").alias("date"), "__d", F.inline(cells)))
        v = round_stat(F.nanvl(F.col("value"), F.lit(None).cast("double")))
        long_ = long_.select(
            "request_id", F.lit(resolution).alias("resolution"), "date", "column",
            v.alias("mean"), v.alias("min"), v.alias("max"),
            F.when(F.col("__d"), F.coalesce(v, F.lit(0.0))).alias("sum"))
        out_df = long_ if out_df is None else out_df.unionByName(long_)
    return out_df


def result_rows(root: str, spark: SparkSession) -> DataFrame:
    """Rows of each served request's written result, per request."""
    parts = []
    for res in ("hourly", "daily", "monthly"):
        parts.append(spark.read.parquet(f"{root}/{res}").groupBy("request_id")
                     .agg(F.count(F.lit(1)).alias("result_rows")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


ALL_OUTPUTS = ("hourly", "daily", "monthly", "daily_summary", "summary_of_rollups",
               "rejects", "run_counts", "status")

# What each output needs written first.
_NEEDS = {"run_counts": ("hourly", "daily", "monthly"), "status": ("hourly", "daily", "monthly"),
          "summary_of_rollups": ("daily", "monthly")}


def land_hours(spark: SparkSession, batch: Batch, out: str) -> tuple[DataFrame, DataFrame]:
    """Explode the delivered payloads of served requests once and land them.

    Returns the landed hourly rows (partitioned by resolution and group) and
    the landed (request_id, group_name) pairs that were delivered.  Reading
    the landed rows back cuts the lineage to the JSON bodies: every later
    output starts from typed Parquet, and a lost executor re-reads files
    rather than re-parsing bodies.
    """
    cat = batch.catalog
    res = batch.delivered.join(batch.valid.select("request_id", "resolution"), "request_id", "inner")
    ok = (batch.decoded_latest.where(F.col("status") == "ok")
          .join(res.select("call_id", "resolution"), "call_id", "inner"))
    hours = P.explode_hours(P.spread(ok, "call_id"), cat, carry=("resolution",))
    write_together({
        "hours": lambda: hours.write.mode("overwrite")
        .partitionBy("resolution", "group_name").parquet(f"{out}/hours"),
        "delivered": lambda: batch.delivered.select("request_id", "group_name")
        .write.mode("overwrite").parquet(f"{out}/delivered"),
    })
    # A batch may deliver nothing, which writes no partition folder: read with the schema.
    return (spark.read.schema(hours.schema).parquet(f"{out}/hours"),
            spark.read.parquet(f"{out}/delivered"))


def run_extract(spark: SparkSession, docs: DataFrame | None, payloads: DataFrame,
                catalog_df: DataFrame, out: str, outputs=ALL_OUTPUTS,
                scanned: DataFrame | None = None) -> DataFrame | None:
    """Run the batch into folder ``out``; return the status rows if written.

    Writes ``hours`` (landed delivered readings) and the requested
    ``outputs``, by default all of: ``hourly``, ``daily``, ``monthly``,
    ``daily_summary`` (summary of hourly results, a sibling of the main
    output), ``summary_of_rollups``, ``rejects``, ``run_counts`` and
    ``status``.  Each is its own folder, replaced on a rerun, so rerunning
    after a stop gives the same outputs and no duplicates.  ``scanned`` holds
    request documents that are parsed already, in place of ``docs``.
    """
    wanted = []
    for o in outputs:
        for n in (*_NEEDS.get(o, ()), o):
            if n not in wanted:
                wanted.append(n)
    cat = load_catalog(catalog_df)
    decoded = land_decoded(payloads, cat, f"{out}/decoded")
    batch = plan_batch(docs, decoded, catalog_df, cat, scanned)
    hours, delivered = land_hours(spark, batch, out)

    def writes(plans: dict[str, Callable[[], DataFrame]]) -> None:
        write_together({n: (lambda n=n, plan=plan: plan().write.mode("overwrite").parquet(f"{out}/{n}"))
                        for n, plan in plans.items() if n in wanted})

    # The results and rejects read only the landed rows, so they are written
    # together; the outputs that count written results follow.
    writes({
        "hourly": lambda: sorted_within_series(hourly_result(hours, cat)),
        "daily": lambda: rollup_result(hours, delivered, cat, "daily"),
        "monthly": lambda: rollup_result(hours, delivered, cat, "monthly"),
        "daily_summary": lambda: rollup_result(hours, delivered, cat, "hourly", grain="daily_summary"),
        "rejects": batch.rejects,
    })
    if not {"summary_of_rollups", "run_counts", "status"} & set(wanted):
        return None
    counts = result_rows(out, spark) if {"run_counts", "status"} & set(wanted) else None
    writes({
        "summary_of_rollups": lambda: summary_of_rollups(spark, out, delivered, cat),
        "run_counts": lambda: run_counts_table(batch, counts),
        "status": lambda: status_table(batch, counts),
    })
    return spark.read.parquet(f"{out}/status") if "status" in wanted else None


def write_together(steps: dict[str, Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all.

    Each step plans and writes its own folder.  Concurrent jobs share the
    executors, so a small output does not leave the cluster idle while it
    runs alone.  The first failure is raised once every step has ended.
    """
    if len(steps) <= 1:
        for step in steps.values():
            step()
        return
    with ThreadPoolExecutor(max_workers=len(steps), thread_name_prefix="write") as pool:
        futures = [pool.submit(step) for step in steps.values()]
    for f in futures:
        f.result()


def run_counts_table(batch: Batch, counts: DataFrame) -> DataFrame:
    """One audit row per served request and delivered group."""
    cat = batch.catalog
    group_rows = batch.decoded_latest.select("call_id", F.col("n_times").alias("group_rows"))
    widths = {g: len(cat.variables(g)) for g in cat.names}
    width = F.create_map(*[x for g, n in widths.items() for x in (F.lit(g), F.lit(n))])
    served = batch.delivered.join(batch.valid.select("request_id", "resolution"), "request_id", "inner")
    measures = (served.groupBy("request_id", "resolution")
                .agg(F.sum(width[F.col("group_name")]).alias("__vars")))
    mult = F.create_map(*[x for r, n in RESULT_MULTIPLIER.items() for x in (F.lit(r), F.lit(n))])
    return (served.join(group_rows, "call_id", "inner")
            .join(measures, ["request_id", "resolution"], "inner")
            .join(counts, "request_id", "left")
            .select("request_id", "group_name", "group_rows", "resolution",
                    F.coalesce(F.col("result_rows"), F.lit(0)).cast("long").alias("result_rows"),
                    (F.col("__vars") * mult[F.col("resolution")]).cast("int").alias("measures")))


def status_table(batch: Batch, counts: DataFrame) -> DataFrame:
    """One row per request with a current document: served, unserved or invalid."""
    n_delivered = batch.delivered.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("delivered"))
    status = (batch.validated.select("request_id", "valid", "reason", "resolution", "output_file")
              .join(batch.unserved.select("request_id", F.col("reason").alias("__ureason")), "request_id", "left")
              .join(n_delivered, "request_id", "left")
              .join(counts, "request_id", "left"))
    served = F.col("valid") & F.col("__ureason").isNull()
    return status.select(
        "request_id",
        F.when(~F.col("valid"), "invalid").when(F.col("__ureason").isNotNull(), "unserved")
         .otherwise("served").alias("status"),
        F.when(~F.col("valid"), F.col("reason")).otherwise(F.col("__ureason")).alias("reason"),
        "resolution",
        F.coalesce(F.col("delivered"), F.lit(0)).cast("int").alias("delivered"),
        F.when(served, F.coalesce(F.col("result_rows"), F.lit(0))).otherwise(F.lit(0))
         .cast("long").alias("result_rows"),
        "output_file",
    )


def read_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{out}/{name}")
    if name == "hourly":
        return sort_by_time(df)
    return df
