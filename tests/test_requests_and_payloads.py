"""Request and payload jobs against plain-Python readings of every row."""

from __future__ import annotations

import plain
import pytest
from compare import norm, table_set

from hourlyframe.plans import jobs

SETS = ("sf0.01", "odd")


def _rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _expect(rows, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)


def _docs(spark, sf_dir):
    return [r.asDict() for r in spark.read.parquet(f"{sf_dir}/request_docs.parquet").collect()]


def _payloads(spark, sf_dir):
    return [r.asDict() for r in spark.read.parquet(f"{sf_dir}/payloads.parquet").collect()]


def _catalog(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/group_catalog.parquet").orderBy("group_pos").collect()
    return [(r.group_pos, r.group_name, list(r.variables)) for r in rows]


@pytest.mark.parametrize("name", SETS)
def test_scan_and_quarantine(spark, data_dir, name):
    sf_dir = table_set(data_dir, name)
    groups = [g for _, g, _ in _catalog(spark, sf_dir)]
    docs = _docs(spark, sf_dir)
    scanned = [plain.scan(d, groups) for d in docs if plain.parse(d["body"])[1] is None]
    df = jobs.requests_scanned(spark, sf_dir)
    assert _rows(df) == _expect(scanned, df.columns)
    bad = [{**d, "reason": plain.parse(d["body"])[1]} for d in docs if plain.parse(d["body"])[1]]
    q = jobs.requests_quarantined(spark, sf_dir)
    assert _rows(q) == _expect(bad, q.columns)


@pytest.mark.parametrize("name", SETS)
def test_current_validation_and_groups(spark, data_dir, name):
    sf_dir = table_set(data_dir, name)
    catalog = _catalog(spark, sf_dir)
    groups = [g for _, g, _ in catalog]
    cur = plain.current(_docs(spark, sf_dir), groups)
    df = jobs.requests_current(spark, sf_dir)
    assert _rows(df) == _expect(cur.values(), df.columns)

    verdicts = [plain.validate(r) for r in cur.values()]
    v = jobs.requests_validated(spark, sf_dir)
    assert _rows(v) == _expect(verdicts, v.columns)

    valid = [cur[x["request_id"]] for x in verdicts if x["valid"]]
    pos = {g: p for p, g, _ in catalog}
    variables = {g: vs for _, g, vs in catalog}
    active = [{"request_id": r["request_id"], "group_name": g, "group_pos": pos[g]}
              for r in valid for g in r["groups_on"]]
    a = jobs.requests_active_groups(spark, sf_dir)
    assert _rows(a) == _expect(active, a.columns)

    params = [{**r, "group_name": g, "hourly": ",".join(variables[g]), "timezone": "auto"}
              for r in valid for g in r["groups_on"]]
    p = jobs.requests_call_params(spark, sf_dir)
    assert _rows(p) == _expect(params, p.columns)

    routes = [{"request_id": r["request_id"], "requested": r["temporal_resolution"],
               "resolution": plain.resolution(r["temporal_resolution"])} for r in valid]
    rt = jobs.requests_routing(spark, sf_dir)
    assert _rows(rt) == _expect(routes, rt.columns)


@pytest.mark.parametrize("name", SETS)
def test_decode_status_and_delivery(spark, data_dir, name):
    sf_dir = table_set(data_dir, name)
    variables = {g: vs for _, g, vs in _catalog(spark, sf_dir)}
    payloads = _payloads(spark, sf_dir)
    distinct = {p["call_id"]: p for p in payloads}.values()
    decoded = []
    for p in distinct:
        status, n, _, _ = plain.decode(p, variables.get(p["group_name"], []))
        decoded.append({**p, "status": status, "n_times": n})
    d = jobs.payloads_decoded(spark, sf_dir)
    assert _rows(d) == _expect(decoded, d.columns)

    latest = plain.latest_attempts(payloads)
    delivery = []
    for (rid, g), (p, _) in latest.items():
        status = plain.decode(p, variables.get(g, []))[0]
        delivery.append({"request_id": rid, "group_name": g, "call_id": p["call_id"],
                         "status": status, "delivered": status == "ok"})
    s = jobs.group_delivery(spark, sf_dir)
    assert _rows(s) == _expect(delivery, s.columns)


@pytest.mark.parametrize("name", SETS)
def test_explode_and_times(spark, data_dir, name):
    sf_dir = table_set(data_dir, name)
    variables = {g: vs for _, g, vs in _catalog(spark, sf_dir)}
    long_rows, time_rows = [], []
    for (rid, g), (p, _) in plain.latest_attempts(_payloads(spark, sf_dir)).items():
        status, n, times, arrays = plain.decode(p, variables.get(g, []))
        if status != "ok":
            continue
        for i, t in enumerate(times):
            ts = plain.local_time(t)
            time_rows.append({"request_id": rid, "group_name": g, "idx": i, "time_text": t, "time": ts})
            for x in variables[g]:
                a = arrays.get(x)
                val = None if a is None or a[i] is None else float(a[i])
                long_rows.append({"request_id": rid, "group_name": g, "idx": i, "variable": x,
                                  "time": ts, "value": val})
    e = jobs.payload_rows(spark, sf_dir)
    assert _rows(e) == _expect(long_rows, e.columns)
    t = jobs.payload_times(spark, sf_dir)
    assert _rows(t) == _expect(time_rows, t.columns)


@pytest.mark.parametrize("name", SETS)
def test_refetch_unserved_and_rejects(spark, data_dir, name):
    sf_dir = table_set(data_dir, name)
    catalog = _catalog(spark, sf_dir)
    groups = [g for _, g, _ in catalog]
    variables = {g: vs for _, g, vs in catalog}
    docs = _docs(spark, sf_dir)
    cur = plain.current(docs, groups)
    latest = plain.latest_attempts(_payloads(spark, sf_dir))
    verdicts = {k: plain.validate(r) for k, r in cur.items()}
    retry, unserved = [], []
    for rid, r in cur.items():
        if not verdicts[rid]["valid"]:
            continue
        delivered = 0
        for g in r["groups_on"]:
            if (rid, g) not in latest:
                retry.append({"request_id": rid, "group_name": g, "reason": "not_fetched", "attempts": 0})
                continue
            p, n = latest[(rid, g)]
            status = plain.decode(p, variables[g])[0]
            if status == "ok":
                delivered += 1
            else:
                retry.append({"request_id": rid, "group_name": g, "reason": status, "attempts": n})
        if delivered == 0:
            unserved.append({"request_id": rid, "active": len(r["groups_on"]),
                             "reason": "no_active_group" if not r["groups_on"] else "no_delivered_group"})
    rf = jobs.groups_to_refetch(spark, sf_dir)
    assert _rows(rf) == _expect(retry, rf.columns)
    us = jobs.requests_unserved(spark, sf_dir)
    assert _rows(us) == _expect(unserved, us.columns)

    rejects = [{"stage": "document", "doc_id": d["doc_id"], "request_id": None, "group_name": None,
                "reason": plain.parse(d["body"])[1]} for d in docs if plain.parse(d["body"])[1]]
    rejects += [{"stage": "request", "doc_id": None, "request_id": k, "group_name": None, "reason": v["reason"]}
                for k, v in verdicts.items() if not v["valid"]]
    rejects += [{"stage": "request", "doc_id": None, "request_id": u["request_id"], "group_name": None,
                 "reason": u["reason"]} for u in unserved]
    rejects += [{"stage": "group", "doc_id": None, **{k: x[k] for k in ("request_id", "group_name", "reason")}}
                for x in retry]
    rj = jobs.batch_rejects(spark, sf_dir)
    assert _rows(rj) == _expect(rejects, rj.columns)
