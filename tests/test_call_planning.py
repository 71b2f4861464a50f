"""Merged calls, value coverage and the run from requests to results, on made-up requests and answers."""

from __future__ import annotations

import datetime as dt
import json

from hourlyframe.operators.profile import value_coverage
from hourlyframe.operators.requests import shared_calls
from hourlyframe.plans.from_archive import extract_from_archive, resume_extract
from hourlyframe.sources.archive import fetch_and_land
from hourlyframe.sources.tables import CATALOG_SCHEMA, REQUEST_DOCS_SCHEMA


def _day(n):
    return dt.date(2024, 1, n)


def test_calls_merge_where_their_days_meet(spark):
    rows = [(1.0, 2.0, "soil", a, b) for a, b in [(1, 3), (1, 2), (3, 5), (6, 6), (8, 9), (20, 30), (21, 22), (25, 31)]]
    rows += [(1.0, 2.0, "basic_weather", 7, 7), (1.0, 2.5, "soil", 7, 7)]
    calls = spark.createDataFrame([(*r[:3], _day(r[3]), _day(r[4])) for r in rows], "latitude double, longitude double, group_name string, start date, end date")
    found = sorted((r.longitude, r.group_name, r.start.day, r.end.day, r.days, r.requests, r.saved_days) for r in shared_calls(calls).collect())
    assert found == [(2.0, "basic_weather", 7, 7, 1, 1, 0), (2.0, "soil", 1, 6, 6, 4, 3), (2.0, "soil", 8, 9, 2, 1, 0),
                     (2.0, "soil", 20, 31, 12, 3, 8), (2.5, "soil", 7, 7, 1, 1, 0)]


def test_hours_with_a_value_against_the_range(spark):
    at = dt.datetime(2024, 1, 1)
    hours = [(0, 1.0, None), (0.5, 2.0, None), (1, float("nan"), 5.0), (23, None, 5.0), (24, 1.0, None), (-1, 1.0, None), (None, 1.0, 1.0)]
    rows = [(1, "g", None if h is None else at + dt.timedelta(hours=h), a, b) for h, a, b in hours]
    df = spark.createDataFrame(rows, "request_id long, group_name string, time timestamp_ntz, a double, b double")
    wanted = spark.createDataFrame([(r, "g", v, _day(1), _day(1)) for r in (1, 2) for v in "ab"],
                                   "request_id long, group_name string, variable string, start date, end date")
    found = sorted(map(tuple, value_coverage(df, wanted, ["a", "b"]).collect()))
    assert found == [(1, "g", "a", 24, 1, 2), (1, "g", "b", 24, 2, 0), (2, "g", "a", 24, 0, 0), (2, "g", "b", 24, 0, 0)]


def _archive(down):
    """A made-up archive: one hour of invented readings for each call, an error for the variables that are down."""

    def get(endpoint, params, timeout, call):
        if params["hourly"] in down:
            raise RuntimeError("HTTP 503")
        return json.dumps({"hourly": {"time": [params["start_date"] + "T00:00"], **{n: [1.5] for n in params["hourly"].split(",")}}})

    return lambda calls, path: fetch_and_land(calls, path, transport=get, concurrency=2)


def test_a_run_fetches_all_and_a_second_one_what_was_missing(spark, tmp_path):
    catalog = spark.createDataFrame([(1, "basic_weather", ["rain"]), (2, "soil", ["soil_moisture_0_1cm"])], CATALOG_SCHEMA)
    request = {"latitude": 1, "longitude": 2, "start_date": "2024-01-01", "end_date": "2024-01-01"}
    bodies = [{**request, "request_id": 1, "variable_groups": {"basic_weather": True, "soil": True}, "temporal_resolution": "daily"},
              {**request, "request_id": 2, "variable_groups": {"soil": True}}, {**request, "request_id": 3}, {"request_id": 4}, [5]]
    docs = spark.createDataFrame([(i, "p", dt.datetime(2024, 1, 1), json.dumps(b)) for i, b in enumerate(bodies)], REQUEST_DOCS_SCHEMA)

    first = extract_from_archive(spark, docs, catalog, f"{tmp_path}/a", _archive({"soil_moisture_0_1cm"}))
    assert sorted((r.request_id, r.status, r.calls, r.delivered, r.result_rows) for r in first.collect()) == [
        (1, "served", 2, 1, 2), (2, "unserved", 1, 0, 0), (3, "unserved", 0, 0, 0), (4, "invalid", 0, 0, 0)]
    landed = spark.read.parquet(f"{tmp_path}/a/payloads").drop("landing")
    again = resume_extract(spark, docs, landed, catalog, f"{tmp_path}/b", _archive({"rain"}))
    assert sorted((r.request_id, r.status, r.repeated, r.recovered, r.delivered) for r in again.collect()) == [
        (1, "served", 1, 1, 2), (2, "served", 1, 1, 1), (3, "unserved", 0, 0, 0), (4, "invalid", 0, 0, 0)]
