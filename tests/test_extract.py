"""The batch job: per-request status, outputs that agree with each other,
reruns, and the incremental form ending where the whole job ends."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from pathlib import Path

import plain
import pytest
from compare import norm, table_set
from pyspark.sql import functions as F

from hourlyframe.operators import requests as R
from hourlyframe.plans import extract as X
from hourlyframe.plans import incremental
from hourlyframe.plans.incremental import bucket_of, read_incremental, run_incremental
from hourlyframe.sources.tables import load_catalog, read_catalog, read_payloads, read_request_docs


def _inputs(spark, sf_dir):
    return read_request_docs(spark, sf_dir), read_payloads(spark, sf_dir), read_catalog(spark, sf_dir)


def _rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def odd_run(spark, data_dir):
    sf_dir = table_set(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="extract-")
    status = X.run_extract(spark, *_inputs(spark, sf_dir), out)
    return sf_dir, out, status


def test_status_follows_validation_and_delivery(spark, odd_run):
    sf_dir, out, status = odd_run
    docs = [r.asDict() for r in spark.read.parquet(f"{sf_dir}/request_docs.parquet").collect()]
    catalog = [r.group_name for r in spark.read.parquet(f"{sf_dir}/group_catalog.parquet").orderBy("group_pos").collect()]
    variables = {r.group_name: list(r.variables) for r in spark.read.parquet(f"{sf_dir}/group_catalog.parquet").collect()}
    cur = plain.current(docs, catalog)
    latest = plain.latest_attempts([r.asDict() for r in spark.read.parquet(f"{sf_dir}/payloads.parquet").collect()])
    got = {r.request_id: r for r in status.collect()}
    assert set(got) == set(cur)
    for rid, r in cur.items():
        v = plain.validate(r)
        delivered = [g for g in r["groups_on"]
                     if (rid, g) in latest and plain.decode(latest[(rid, g)][0], variables[g])[0] == "ok"]
        s = got[rid]
        assert s.resolution == v["resolution"]
        if not v["valid"]:
            assert (s.status, s.reason, s.result_rows) == ("invalid", v["reason"], 0)
        elif not delivered:
            want = "no_active_group" if not r["groups_on"] else "no_delivered_group"
            assert (s.status, s.reason, s.delivered) == ("unserved", want, 0)
        else:
            assert (s.status, s.reason, s.delivered) == ("served", None, len(delivered))


def test_result_rows_and_outputs_agree(spark, odd_run):
    _, out, status = odd_run
    counts = Counter()
    for res in ("hourly", "daily", "monthly"):
        for r in spark.read.parquet(f"{out}/{res}").groupBy("request_id").count().collect():
            counts[r.request_id] += r["count"]
    for s in status.collect():
        assert s.result_rows == (counts.get(s.request_id, 0) if s.status == "served" else 0)
    runs = spark.read.parquet(f"{out}/run_counts")
    served = {s.request_id for s in status.collect() if s.status == "served"}
    assert {r.request_id for r in runs.collect()} == served


def test_daily_rows_are_the_daily_summary_without_sums_for_daily_requests(spark, odd_run):
    # The hourly-result summary and the daily result use the same rules on disjoint requests.
    _, out, status = odd_run
    daily = spark.read.parquet(f"{out}/daily")
    ids = {s.request_id for s in status.collect() if s.status == "served" and s.resolution == "daily"}
    assert {r.request_id for r in daily.select("request_id").distinct().collect()} == ids
    assert daily.where(~F.col("min").isNull() & (F.col("min") > F.col("max"))).count() == 0
    assert daily.where(F.col("mean") < F.col("min") - 1e-9).count() == 0


def test_hourly_files_are_sorted_within_each_request(spark, odd_run):
    _, out, _ = odd_run
    hourly = spark.read.parquet(f"{out}/hourly").withColumn("f", F.input_file_name())
    for f in [r.f for r in hourly.select("f").distinct().collect()]:
        keys = [(r.request_id, r.time is None, r.time) for r in
                spark.read.parquet(f).select("request_id", "time").collect()]
        assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))


def test_rerun_gives_the_same_outputs(spark, odd_run):
    sf_dir, out, status = odd_run
    before = {n: _rows(spark.read.parquet(f"{out}/{n}")) for n in ("hourly", "daily", "monthly", "status")}
    X.run_extract(spark, *_inputs(spark, sf_dir), out)
    after = {n: _rows(spark.read.parquet(f"{out}/{n}")) for n in ("hourly", "daily", "monthly", "status")}
    assert before == after


def test_incremental_runs_end_where_the_whole_job_ends(spark, odd_run):
    """Landings come in two runs; the first one is stopped midway, and the second holds older rows as well as newer ones."""
    sf_dir, out, _ = odd_run
    docs, payloads, catalog = _inputs(spark, sf_dir)
    inc = tempfile.mkdtemp(prefix="incremental-")
    some = docs.where(F.xxhash64("doc_id") % 2 == 0), payloads.where(F.xxhash64("call_id") % 3 == 0), catalog
    run_incremental(spark, *some, inc, batches=3, stop_after=1)
    run_incremental(spark, *some, inc)
    final = run_incremental(spark, docs, payloads, catalog, inc)
    assert _rows(final) == _rows(spark.read.parquet(f"{out}/status"))
    for n in X.ALL_OUTPUTS:
        assert _rows(read_incremental(spark, inc, n)) == _rows(spark.read.parquet(f"{out}/{n}")), n
    assert _rows(run_incremental(spark, docs, payloads, catalog, inc)) == _rows(final)


def _files(folder):
    """Data files by bucket, with the time of their last change."""
    found = {}
    for path in Path(folder).glob("bucket=*/*.parquet"):
        found.setdefault(path.parent.name, set()).add((path.name, path.stat().st_mtime_ns))
    return found


def test_a_batch_reads_and_rewrites_only_the_buckets_it_touches(spark, odd_run, tmp_path):
    sf_dir, _, _ = odd_run
    docs, payloads, catalog = _inputs(spark, sf_dir)
    one = R.request_scan(docs, load_catalog(catalog)).orderBy("request_id", "doc_id").first()
    inc, last = str(tmp_path / "inc"), docs.where(F.col("doc_id") == one.doc_id)
    run_incremental(spark, docs.where(F.col("doc_id") != one.doc_id), payloads, catalog, inc)
    before = {n: _files(f"{inc}/{n}") for n in X.ALL_OUTPUTS}
    run_incremental(spark, last, payloads, catalog, inc)
    own = spark.createDataFrame([(one.request_id,)], "request_id long").select(bucket_of()).first().bucket
    for n in X.ALL_OUTPUTS:
        after = _files(f"{inc}/{n}")
        assert {b for b in after if after[b] != before[n].get(b)} == {f"bucket={own}"}, n
    plan = incremental._held(spark, inc, "calls", 1, [own])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = %d\)" % own, plan)


def test_a_batch_stopped_while_it_replaces_buckets_is_finished(spark, odd_run, tmp_path, monkeypatch):
    sf_dir, out, _ = odd_run
    inputs, inc = _inputs(spark, sf_dir), str(tmp_path / "inc")
    run_incremental(spark, *inputs, inc, batches=2, stop_after=1)
    with monkeypatch.context() as m:
        m.setattr(incremental, "_replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_incremental(spark, *inputs, inc)
    assert _rows(run_incremental(spark, *inputs, inc)) == _rows(spark.read.parquet(f"{out}/status"))


def test_results_equal_a_plain_reading(spark, odd_run):
    sf_dir, out, _ = odd_run
    docs = [r.asDict() for r in spark.read.parquet(f"{sf_dir}/request_docs.parquet").collect()]
    payloads = [r.asDict() for r in spark.read.parquet(f"{sf_dir}/payloads.parquet").collect()]
    catalog = [(r.group_pos, r.group_name, list(r.variables)) for r in
               spark.read.parquet(f"{sf_dir}/group_catalog.parquet").orderBy("group_pos").collect()]
    names = [x for _, _, vs in catalog for x in vs]
    group_of = {x: g for _, g, vs in catalog for x in vs}
    hourly, summary, rollups, counts = Counter(), Counter(), Counter(), Counter()
    results = {"daily": Counter(), "monthly": Counter()}
    for rid, (res, series) in plain.served_series(docs, payloads, catalog).items():
        aligned = plain.align(series, catalog)
        if res == "hourly":
            hourly.update((rid, t, *[norm(v) for v in vals]) for t, vals in aligned)
        buckets = {}
        for t, vals in aligned:
            if t is not None:
                buckets.setdefault(t.replace(day=1 if res == "monthly" else t.day, hour=0, minute=0), []).append(vals)
        for start, rows in buckets.items():
            for i, x in enumerate(names):
                found = plain.stats([r[i] for r in rows]) if group_of[x] in series else (None,) * 4
                if res == "hourly":
                    summary[(rid, start.date(), x, *found)] += 1
                    continue
                kinds = ("mean", "min", "max", "sum")[:3 if res == "daily" else 4]
                results[res][(rid, start, x, *found[:len(kinds)])] += 1
                for kind, v in zip(kinds, found, strict=False):
                    total = (v or 0.0) if group_of[x] in series else None
                    rollups[(rid, res, start.date(), f"{x}_{kind}", v, v, v, total)] += 1
        measures = sum(len(vs) for _, g, vs in catalog if g in series) * {"hourly": 1, "daily": 3, "monthly": 4}[res]
        for g, rows in series.items():
            counts[(rid, g, len(rows), res, len(aligned) if res == "hourly" else len(buckets) * len(names), measures)] += 1
    for name, want in {"hourly": hourly, **results, "daily_summary": summary, "summary_of_rollups": rollups, "run_counts": counts}.items():
        assert _rows(spark.read.parquet(f"{out}/{name}")) == want, name
