"""The parallel fetch: one landed row per call, errors as rows, landed once."""

from __future__ import annotations

import json
import tempfile

from hourlyframe.sources.archive import archive_fetch, fetch_and_land

CALLS = [
    (1, "basic_weather", 46.7, 7.28, "2024-1-5", "2024-01-05", "temperature_2m,rain", "auto"),
    (1, "soil", 46.7, 7.28, "2024-1-5", "2024-01-05", "soil_temperature_0cm", "auto"),
    (2, "basic_weather", -33.9, 151.2, "2023-06-01", "2023-06-02", "temperature_2m,rain", "auto"),
]
SCHEMA = ("request_id bigint, group_name string, latitude double, longitude double, start_date string, "
          "end_date string, hourly string, timezone string")


def made_up_archive():
    # A made-up archive for the test: soil fails like an overloaded server,
    # every other call gets one hour of invented readings.  Built inside a
    # function so that Spark ships it to the workers by value.
    def get(endpoint, params, timeout, call):
        if "soil" in params["hourly"]:
            raise RuntimeError("HTTP 429 Too Many Requests")
        names = params["hourly"].split(",")
        return json.dumps({"latitude": float(params["latitude"]),
                           "hourly": {"time": [params["start_date"] + "T00:00"], **{n: [1.5] for n in names}}})
    return get


def test_every_call_lands_once_with_body_or_error(spark):
    calls = spark.createDataFrame(CALLS, SCHEMA)
    path = tempfile.mkdtemp(prefix="landed-")
    landed = fetch_and_land(calls, f"{path}/payloads", transport=made_up_archive(), concurrency=2)
    rows = {(r.request_id, r.group_name): r for r in landed.collect()}
    assert set(rows) == {(1, "basic_weather"), (1, "soil"), (2, "basic_weather")}
    assert rows[(1, "soil")].body is None and "429" in rows[(1, "soil")].error
    body = json.loads(rows[(2, "basic_weather")].body)
    assert body["hourly"]["time"] == ["2023-06-01T00:00"] and rows[(2, "basic_weather")].error is None
    assert landed.select("call_id").distinct().count() == 3
    # Reading the landed rows again makes no new calls.
    assert landed.count() == 3 and landed.count() == 3


def test_parameters_reach_the_transport(spark):
    seen = spark.sparkContext.accumulator(0)

    def echo(endpoint, params, timeout, call):
        seen.add(1)
        assert timeout == 60 and params["timezone"] == "auto"
        return json.dumps(params)

    out = archive_fetch(spark.createDataFrame(CALLS, SCHEMA), transport=echo).collect()
    params = {(r.request_id, r.group_name): json.loads(r.body) for r in out}
    assert params[(1, "basic_weather")] == {
        "latitude": "46.7", "longitude": "7.28", "start_date": "2024-1-5", "end_date": "2024-01-05",
        "hourly": "temperature_2m,rain", "timezone": "auto"}
    assert seen.value == 3
    assert all(r.fetched_at is not None for r in out)
    assert all(r.error is None for r in out)
