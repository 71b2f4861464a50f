"""From request documents to results in one run, with the archive's answers fetched on the way.

Both jobs take ``fetch``, a function of (calls, path) that sends every planned call once, appends the
answers to the payload table at ``path`` and returns the new rows: ``fetch_and_land`` with the wanted
transport and number of calls in flight.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.operators.requests import planned_calls
from hourlyframe.plans import extract as X
from hourlyframe.plans.workspace import landed
from hourlyframe.sources.archive import fetch_and_land
from hourlyframe.sources.tables import load_catalog

Fetch = Callable[[DataFrame, str], DataFrame]


def _with_counts(status: DataFrame, counts: DataFrame, *names: str) -> DataFrame:
    """``status`` with per-request counts, 0 where there are none, before ``delivered``."""
    at = status.columns.index("delivered")
    filled = [F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in names]
    return status.join(counts, "request_id", "left").select(*status.columns[:at], *filled, *status.columns[at:])


def extract_from_archive(spark: SparkSession, docs: DataFrame, catalog_df: DataFrame, out: str, fetch: Fetch = fetch_and_land) -> DataFrame:
    """Fetch all planned calls, land the answers below ``out`` and run the batch job over them.

    Returns the status rows with ``calls``, the number of planned calls.  A failed call costs the request
    that group and nothing else.
    """
    calls = landed(planned_calls(docs, catalog_df), f"{out}/calls")
    status = X.run_extract(spark, docs, fetch(calls, f"{out}/payloads"), catalog_df, out)
    return _with_counts(status, calls.groupBy("request_id").agg(F.count("*").alias("calls")), "calls")


def resume_extract(spark: SparkSession, docs: DataFrame, payloads: DataFrame, catalog_df: DataFrame, out: str,
                   fetch: Fetch = fetch_and_land) -> DataFrame:
    """Fetch again only the groups that ``payloads`` don't deliver, and run the batch job over old and new answers.

    New attempts count as later than all landed ones, whatever the clocks said.  Returns the status rows with
    ``repeated``, the calls sent, and ``recovered``, those that are delivered now.
    """
    catalog = load_catalog(catalog_df)
    before = X.land_decoded(payloads, catalog, f"{out}/decoded_before", arrays=False)
    missing = X.plan_batch(docs, before, catalog_df, catalog).retry
    keys = ["request_id", "group_name"]
    calls = landed(planned_calls(docs, catalog_df).join(missing.select(*keys), keys, "left_semi"), f"{out}/calls")
    answers = fetch(calls, f"{out}/payloads")
    latest = payloads.agg(F.max("fetched_at")).first()[0]
    if latest is not None:
        answers = answers.withColumn("fetched_at", F.greatest("fetched_at", F.lit(latest) + F.expr("INTERVAL 1 SECOND")))
    status = X.run_extract(spark, docs, payloads.unionByName(answers), catalog_df, out)
    delivered = spark.read.parquet(f"{out}/delivered").withColumn("ok", F.lit(True))
    counts = calls.select(*keys).join(delivered, keys, "left").groupBy("request_id").agg(
        F.count("*").alias("repeated"), F.count("ok").alias("recovered"))
    return _with_counts(status, counts, "repeated", "recovered")
