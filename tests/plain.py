"""Plain-Python versions of request and payload handling, row by row.

They restate the rules with the standard library's JSON reader, so the
Spark jobs can be checked against an independent reading of every row.
"""

from __future__ import annotations

import datetime as dt
import json
import re

DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
TIME_TEXT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})")
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def parse(body: str):
    """(object, None) for a request document, else (None, reason)."""
    try:
        v = json.loads(body, parse_constant=_reject)
    except (ValueError, TypeError):
        return None, "bad_json"
    if not isinstance(v, dict):
        return None, "not_object"
    rid = v.get("request_id")
    if not (type(rid) is int and INT64[0] <= rid <= INT64[1]):
        return None, "no_id"
    return v, None


def _reject(name):
    raise ValueError(name)


def _number(v):
    return float(v) if type(v) in (int, float) else None


def _string(v):
    return v if isinstance(v, str) else None


def scan(doc, groups):
    v, _ = parse(doc["body"])
    switches = v.get("variable_groups")
    switches = switches if isinstance(switches, dict) else {}
    return {
        "doc_id": doc["doc_id"], "file_path": doc["file_path"], "landed_at": doc["landed_at"],
        "request_id": v["request_id"], "latitude": _number(v.get("latitude")),
        "longitude": _number(v.get("longitude")), "start_date": _string(v.get("start_date")),
        "end_date": _string(v.get("end_date")), "temporal_resolution": _string(v.get("temporal_resolution")),
        "output_file": _string(v.get("output_file")),
        "groups_on": [g for g in groups if bool(switches.get(g))],
    }


def current(docs, groups):
    """request_id -> current scanned row plus versions."""
    out = {}
    for d in docs:
        if parse(d["body"])[1] is not None:
            continue
        r = scan(d, groups)
        k = r["request_id"]
        if k not in out:
            out[k] = (r, 1)
        else:
            best, n = out[k]
            if (r["landed_at"], r["doc_id"]) > (best["landed_at"], best["doc_id"]):
                best = r
            out[k] = (best, n + 1)
    return {k: {**r, "versions": n} for k, (r, n) in out.items()}


def parse_date(text):
    if text is None or not DATE_TEXT.fullmatch(text):
        return None
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def resolution(text):
    return text if text in ("daily", "monthly") else "hourly"


def validate(r):
    s, e = parse_date(r["start_date"]), parse_date(r["end_date"])
    if r["latitude"] is None or r["longitude"] is None or r["start_date"] is None or r["end_date"] is None:
        reason = "missing_field"
    elif s is None or e is None:
        reason = "bad_date"
    elif s > e:
        reason = "reversed_range"
    else:
        reason = None
    both = s is not None and e is not None
    return {"request_id": r["request_id"], "valid": reason is None, "reason": reason,
            "start": s if both else None, "end": e if both else None,
            "resolution": resolution(r["temporal_resolution"])}


def local_time(text):
    """The wall-clock time a 'YYYY-MM-DDTHH:MM' text names, else None."""
    if text is None:
        return None
    m = TIME_TEXT.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime(*(int(x) for x in m.groups()))
    except ValueError:
        return None


def decode(row, variables):
    """(status, n_times, times, arrays) of one payload row."""
    if row["error"] is not None or row["body"] is None:
        return "fetch_error", None, None, None
    try:
        v = json.loads(row["body"], parse_constant=_reject)
    except (ValueError, TypeError):
        return "bad_json", None, None, None
    if not isinstance(v, dict):
        return "bad_json", None, None, None
    h = v.get("hourly")
    if not isinstance(h, dict):
        return "no_hourly", None, None, None
    if not isinstance(h.get("time"), list):
        return "no_time", None, None, None
    times = [None if t is None else str(t) for t in h["time"]]
    n = len(times)
    arrays = {x: h[x] for x in variables if isinstance(h.get(x), list)}
    if any(len(a) != n for a in arrays.values()):
        return "ragged", n, None, None
    if any(t not in (None, "") and local_time(t) is None for t in times):
        return "bad_time", n, None, None
    return "ok", n, times, arrays


def latest_attempts(payloads):
    """(request_id, group_name) -> (latest distinct row, distinct attempts)."""
    by_call = {}
    for p in payloads:
        by_call[p["call_id"]] = p
    out = {}
    for p in by_call.values():
        k = (p["request_id"], p["group_name"])
        best, n = out.get(k, (None, 0))
        if best is None or (p["fetched_at"], p["call_id"]) > (best["fetched_at"], best["call_id"]):
            best = p
        out[k] = (best, n + 1)
    return out


def served_series(docs, payloads, catalog):
    """request_id -> (resolution, {group: [(time, [values...]), ...]}) of served requests."""
    groups = [g for _, g, _ in catalog]
    variables = {g: vs for _, g, vs in catalog}
    latest = latest_attempts(payloads)
    out = {}
    for rid, r in current(docs, groups).items():
        v = validate(r)
        if not v["valid"]:
            continue
        series = {}
        for g in r["groups_on"]:
            if (rid, g) not in latest:
                continue
            status, n, times, arrays = decode(latest[(rid, g)][0], variables[g])
            if status != "ok":
                continue
            rows = []
            for i, t in enumerate(times):
                vals = []
                for x in variables[g]:
                    a = arrays.get(x)
                    vals.append(None if a is None or a[i] is None else float(a[i]))
                rows.append((local_time(t) if t not in (None, "") else None, vals))
            series[g] = rows
        if series:
            out[rid] = (v["resolution"], series)
    return out


def align(series, catalog):
    """Full outer alignment on time of one request's group rows, catalog order."""
    groups = [g for _, g, _ in catalog]
    width = {g: len(vs) for _, g, vs in catalog}
    times = []
    for g in groups:
        for t, _ in series.get(g, []):
            if t not in times:
                times.append(t)
    out = []
    for t in times:
        combos = [[]]
        for g in groups:
            rows = [vals for tt, vals in series.get(g, []) if tt == t] or [[None] * width[g]]
            combos = [c + vals for c in combos for vals in rows]
        out += [(t, c) for c in combos]
    return out


def round_stat(v):
    return None if v is None else round(v * 100.0) / 100.0 + 0.0


def stats(values):
    """(mean, min, max, sum) of one bucket, NaN and None missing, rounded."""
    xs = [x for x in values if x is not None and x == x]
    if not xs:
        return None, None, None, 0.0
    total = sum(round(x * 1_000_000) for x in xs) / 1_000_000.0
    return (round_stat(total / len(xs)), round_stat(min(xs)), round_stat(max(xs)), round_stat(total))
