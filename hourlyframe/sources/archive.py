"""Fetching planned calls from the remote hourly archive, in parallel.

Each call (one active group of one valid request, see ``request_params``)
is one HTTP GET.  Calls are spread over ``concurrency`` partitions and
fetched with ``mapInPandas``: each task walks its calls one by one, so at
most ``concurrency`` calls are in flight, which keeps the load on a free
public service bounded however large the cluster.  A failed call becomes a
row with its error text, never a failed task, so one bad call cannot fail
the job; the caller lands the rows once and every later stage reads the
landed rows, so no action repeats a call.

The transport is a parameter: a function of (endpoint, params, timeout,
call) that returns the body text or raises, where ``call`` is the whole
call row as a dict (extra columns of the calls table reach the transport
this way).  The default uses the standard library; tests and replays pass
their own.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fetch runs in Python workers; shipping this module's functions by
# value means the workers need nothing of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The public historical weather archive's endpoint, and its time limit per call.
ARCHIVE_ENDPOINT = "https://archive-api.open-meteo.com/v1/archive"
TIMEOUT_SECONDS = 60
FETCH_SCHEMA = ("request_id bigint, group_name string, fetched_at timestamp, "
                "error string, body string")
PARAM_COLUMNS = ("latitude", "longitude", "start_date", "end_date", "hourly", "timezone")

Transport = Callable[[str, dict, float, dict], str]


def http_get(endpoint: str, params: dict, timeout: float, call: dict | None = None) -> str:
    """One GET of ``endpoint`` with query ``params``; HTTP errors raise."""
    url = f"{endpoint}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return r.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        raise RuntimeError(f"HTTP {e.code} {e.reason} for url: {url}") from None


def _number(x) -> str:
    return repr(float(x))


def fetch_partition(transport: Transport, endpoint: str, timeout: float):
    """The per-partition function: one GET per call row, errors kept as text."""
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"request_id": [], "group_name": [], "fetched_at": [], "error": [], "body": []}
            for rec in pdf.to_dict("records"):
                params = {"latitude": _number(rec["latitude"]), "longitude": _number(rec["longitude"]),
                          "start_date": rec["start_date"], "end_date": rec["end_date"],
                          "hourly": rec["hourly"], "timezone": rec["timezone"]}
                try:
                    body, error = transport(endpoint, params, timeout, rec), None
                except Exception as e:  # every failure becomes a landed error row
                    body, error = None, f"{type(e).__name__}: {e}"
                out["request_id"].append(rec["request_id"])
                out["group_name"].append(rec["group_name"])
                out["fetched_at"].append(pd.Timestamp.now(tz="UTC"))
                out["error"].append(error)
                out["body"].append(body)
            df = pd.DataFrame(out)
            df["fetched_at"] = pd.to_datetime(df["fetched_at"], utc=True)
            yield df
    return fetch


def archive_fetch(calls: DataFrame, transport: Transport = http_get,
                  endpoint: str = ARCHIVE_ENDPOINT, timeout: float = TIMEOUT_SECONDS,
                  concurrency: int = 4) -> DataFrame:
    """Fetch every call; one landed payload row per call.

    ``calls`` has request_id, group_name and the parameter columns of
    ``request_params``.  The result has the payloads table's columns; the
    call_id is a hash of the request, group and fetch time, so a retry gets
    a new id.  Evaluate it once (write it): every evaluation calls again.
    """
    fetched = (calls.repartition(concurrency, "request_id", "group_name")
               .mapInPandas(fetch_partition(transport, endpoint, timeout), FETCH_SCHEMA))
    return fetched.select(
        F.xxhash64("request_id", "group_name", "fetched_at").alias("call_id"),
        "request_id", "group_name", "fetched_at", "error", "body")


def fetch_and_land(calls: DataFrame, path: str, transport: Transport = http_get,
                   endpoint: str = ARCHIVE_ENDPOINT, timeout: float = TIMEOUT_SECONDS,
                   concurrency: int = 4) -> DataFrame:
    """Fetch every call and append the rows to the landed payloads at ``path``.

    Each run lands in its own ``landing=<id>`` partition; returns this
    run's rows, read back from the files.
    """
    run_id = uuid.uuid4().hex
    run = archive_fetch(calls, transport, endpoint, timeout, concurrency)
    run.withColumn("landing", F.lit(run_id)).write.mode("append").partitionBy("landing").parquet(path)
    return (run.sparkSession.read.parquet(path).where(F.col("landing") == run_id)
            .select("call_id", "request_id", "group_name", "fetched_at", "error", "body"))
