"""Streaming jobs end equal to their batch counterparts, across a restart.

Each source table is split into files that land in two waves, in shuffled
order; the stream runs over the first wave, stops, and is restarted from its
checkpoint after the second wave lands.  The final table must equal the
batch job over the whole table.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from compare import norm, table_set
from pyspark.sql import functions as F

from hourlyframe.plans import jobs
from hourlyframe.streaming import jobs as streams


def _land(spark, src: str, root: str, table: str, wave: int) -> None:
    df = spark.read.parquet(f"{src}/{table}.parquet")
    part = df.where(F.abs(F.xxhash64(*df.columns)) % 2 == wave).orderBy(F.rand(7)).repartition(3 - wave)
    part.write.mode("append").parquet(f"{root}/{table}.parquet")


def _rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


CASES = {
    "request_stream_upsert": (streams.request_stream_upsert, jobs.requests_current, ["request_docs"]),
    "request_stream_validate": (streams.request_stream_validate, jobs.requests_validated, ["request_docs"]),
    "payload_stream_decode": (streams.payload_stream_decode, jobs.group_delivery, ["payloads"]),
    "payload_stream_explode": (streams.payload_stream_explode, jobs.payload_rows, ["payloads"]),
    "hourly_stream_daily": (streams.hourly_stream_daily, jobs.basic_daily, ["basic_hours"]),
    "hourly_stream_monthly": (streams.hourly_stream_monthly, jobs.soil_monthly_wide, ["soil_hours"]),
    "hourly_stream_align": (streams.hourly_stream_align, jobs.aligned_hours,
                            ["basic_hours", "solar_hours", "soil_hours"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch_after_restart(spark, data_dir, name):
    stream_job, batch_job, tables = CASES[name]
    src = table_set(data_dir, "odd")
    root = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    spark.read.parquet(f"{src}/group_catalog.parquet").write.parquet(f"{root}/group_catalog.parquet")
    for t in tables:
        _land(spark, src, root, t, 0)
    first = stream_job(spark, root, out=out)
    assert first.count() > 0
    for t in tables:
        _land(spark, src, root, t, 1)
    final = stream_job(spark, root, out=out)
    expected = batch_job(spark, root)
    assert final.columns == expected.columns
    assert _rows(final) == _rows(expected)


def test_overdue_calls_after_a_restart(spark, data_dir):
    src = table_set(data_dir, "odd")
    root, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    spark.read.parquet(f"{src}/group_catalog.parquet").write.parquet(f"{root}/group_catalog.parquet")
    for wave in (0, 1):
        for t in ("request_docs", "payloads"):
            _land(spark, src, root, t, wave)
        found = streams.overdue_calls_stream(spark, root, out=out, days=3)
        landed = {r.request_id: r.landed_at for r in jobs.requests_current(spark, root).collect()}
        calls = spark.read.parquet(f"{root}/payloads.parquet").collect()
        answers = {}
        for c in calls:
            if c.error is None:
                key = c.request_id, c.group_name
                answers[key] = min(answers.get(key, c.fetched_at), c.fetched_at)
        now = max(r.landed_at for r in spark.read.parquet(f"{root}/request_docs.parquet").collect())
        now = max(now, max(c.fetched_at for c in calls))
        want = Counter()
        for r in jobs.requests_active_groups(spark, root).collect():
            due, answer = landed[r.request_id] + dt.timedelta(days=3), answers.get((r.request_id, r.group_name))
            if due < now and (answer is None or answer > due):
                want[r.request_id, r.group_name, due, answer] += 1
        assert Counter(map(tuple, found.collect())) == want and want
