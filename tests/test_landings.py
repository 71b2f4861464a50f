"""Landed documents and answers, made up for these tests: strict JSON, exact totals, merges of several landings."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hourlyframe.operators import payloads as P
from hourlyframe.operators import requests as R
from hourlyframe.operators.profile import site_monthly_total
from hourlyframe.operators.rollups import rollup_long
from hourlyframe.plans import jobs
from hourlyframe.sources import sinks
from hourlyframe.sources.tables import CATALOG_SCHEMA, PAYLOADS_SCHEMA, REQUEST_DOCS_SCHEMA, load_catalog

T = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([(1, "basic_weather", ["rain", "snowfall"]), (2, "soil", ["soil_moisture_0_1cm"])], CATALOG_SCHEMA)


def test_a_request_is_the_whole_document(spark, catalog):
    bodies = {
        '{"request_id": 1}': None, ' {"#": 1, "#": 2, "request_id": 1}\n': None,
        '{"request_id": 1} trailing junk': "bad_json", '{"request_id": 1}}': "bad_json",
        '{"request_id": 1}{"request_id": 2}': "bad_json", '{"request_id": 1}, {"request_id": 2}': "bad_json",
        '{"request_id": 1': "bad_json", "\ufeff{}": "bad_json", "": "bad_json", "[1]": "not_object", "null": "not_object",
        '{"request_id": "1"}': "no_id",
    }
    docs = spark.createDataFrame([(i, "p", T, b) for i, b in enumerate(bodies)], REQUEST_DOCS_SCHEMA)
    found = {r.doc_id: r.reason for r in R.request_quarantine(docs).collect()}
    assert found == {i: reason for i, reason in enumerate(bodies.values()) if reason}
    assert sorted(r.doc_id for r in R.request_scan(docs, load_catalog(catalog)).collect()) == [0, 1]


def test_an_answer_is_the_whole_body(spark, catalog):
    good = '{"hourly": {"time": ["2024-01-01T00:00", "", null], "rain": [1, null, 2]}}'
    bodies = {
        good: "ok", '{"a": 1, "a": 2, ' + good[1:]: "ok", good + "<html></html>": "bad_json", "[1]": "bad_json",
        '{"hourly": null}': "no_hourly", '{"hourly": [1]}': "no_hourly", '{"hourly": {"rain": [1]}}': "no_time",
        '{"hourly": {"time": ["2024-01-01T00:00\\n"]}}': "bad_time", '{"hourly": {"time": ["2024-01-01T00:00"], "rain": []}}': "ragged",
    }
    rows = [(i, 1, "basic_weather", T, None, b) for i, b in enumerate(bodies)]
    found = P.decode(spark.createDataFrame(rows, PAYLOADS_SCHEMA), load_catalog(catalog)).collect()
    assert {r.call_id: r.status for r in found} == dict(enumerate(bodies.values()))


def test_readings_in_documented_units(spark, tmp_path, catalog):
    def body(units, **values):
        return json.dumps({"hourly_units": units, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], **values}})

    rows = [(1, 1, "basic_weather", body({"rain": "mm", "snowfall": "cm"}, rain=[1, None], snowfall=[0.7, None])),
            (2, 2, "basic_weather", body({"rain": 5, "snowfall": "CM"}, rain=[1, 2], snowfall=[3, 4])),
            (3, 3, "soil", body(None, soil_moisture_0_1cm=[0.1, 0.2])), (4, 4, "soil", body({"soil_moisture_0_1cm": "m³/m³"}, soil_moisture_0_1cm=[0.25, 0]))]
    _land(spark, tmp_path, "payloads", [(c, r, g, T, None, b) for c, r, g, b in rows], PAYLOADS_SCHEMA)
    catalog.write.parquet(f"{tmp_path}/group_catalog.parquet")
    got = {(r.request_id, r.variable, r.idx): (r.value, r.unit, r.converted) for r in jobs.readings_in_documented_units(spark, str(tmp_path)).collect()}
    assert got == {
        (1, "rain", 0): (1.0, "mm", False), (1, "rain", 1): (None, "mm", False), (1, "snowfall", 0): (7.0, "mm", True), (1, "snowfall", 1): (None, "mm", True),
        (2, "rain", 0): (1.0, None, False), (2, "rain", 1): (2.0, None, False), (2, "snowfall", 0): (3.0, "CM", False), (2, "snowfall", 1): (4.0, "CM", False),
        (3, "soil_moisture_0_1cm", 0): (0.1, None, False), (3, "soil_moisture_0_1cm", 1): (0.2, None, False),
        (4, "soil_moisture_0_1cm", 0): (25.0, "%", True), (4, "soil_moisture_0_1cm", 1): (0.0, "%", True)}


def test_totals_keep_small_and_large_readings(spark):
    rows = [(1, T, 0.1250004), (1, T, 0.1250004), (2, T, 3e13), (2, T, 1e13), (3, T, 0.1), (3, T, 0.15)]
    out = rollup_long(spark.createDataFrame(rows, "request_id long, time timestamp_ntz, x double"), "daily_summary").collect()
    assert {r.request_id: (r["mean"], r["sum"]) for r in out} == {1: (0.13, 0.25), 2: (2e13, 4e13), 3: (0.12, 0.25)}


def test_json_rows_hold_null_for_nan(spark, tmp_path):
    sinks.write_json(spark.createDataFrame([(1, float("nan")), (2, 0.5)], "k long, x double").coalesce(1), str(tmp_path / "j"))
    assert [json.loads(r.value) for r in spark.read.text(str(tmp_path / "j")).collect()] == [{"k": 1, "x": None}, {"k": 2, "x": 0.5}]


def test_variables_of_active_groups(spark, catalog):
    active = spark.createDataFrame([(7, "soil", 2), (8, "basic_weather", 1)], "request_id long, group_name string, group_pos int")
    found = sorted(map(tuple, R.expand_variables(active, catalog).collect()))
    assert found == [(7, "soil", 1, "soil_moisture_0_1cm"), (8, "basic_weather", 1, "rain"), (8, "basic_weather", 2, "snowfall")]


def test_rain_of_overlapping_requests_counts_once(spark):
    hour = dt.timedelta(hours=1)
    rows = [(r, 46.0, 7.0, T + i * hour, v) for r in (1, 2) for i, v in enumerate([0.0, 1.5, 2.25])] + [(2, 46.0, 7.0, T + 3 * hour, None)]
    out = site_monthly_total(spark.createDataFrame(rows, "request_id long, latitude double, longitude double, time timestamp_ntz, precipitation double"))
    assert [tuple(r) for r in out.collect()] == [(46.0, 7.0, T, 3, 2, 2, 3.75, 2.25)]


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_second_landing_joins_the_first(spark, tmp_path, catalog):
    tables = f"{tmp_path}/payloads", f"{tmp_path}/requests"
    found = []
    for i, (calls, docs) in enumerate([([(1, 1, 0), (2, 1, 5), (3, 2, 0)], [(1, 1, 0), (2, 2, 0)]),
                                       ([(2, 1, 5), (4, 1, 3), (4, 1, 3), (5, 3, 0)], [(3, 1, 9), (4, 3, 0)])]):
        folder = f"{tmp_path}/{i}"
        _land(spark, folder, "payloads", [(c, r, "soil", T + dt.timedelta(hours=h), None, f"b{c}") for c, r, h in calls], PAYLOADS_SCHEMA)
        body = '{"request_id": %d}'
        _land(spark, folder, "request_docs", [(d, "p", T + dt.timedelta(hours=h), body % r) for d, r, h in docs], REQUEST_DOCS_SCHEMA)
        catalog.write.parquet(f"{folder}/group_catalog.parquet")
        latest, current = jobs.payloads_latest(spark, folder, tables[0]), jobs.requests_current(spark, folder, tables[1])
        found.append((sorted((r.request_id, r.call_id, r.body, r.attempts) for r in latest.collect()),
                      sorted((r.request_id, r.doc_id, r.versions) for r in current.collect())))
    assert found[0] == ([(1, 2, "b2", 2), (2, 3, "b3", 1)], [(1, 1, 1), (2, 2, 1)])
    assert found[1] == ([(1, 2, "b2", 3), (2, 3, "b3", 1), (3, 5, "b5", 1)], [(1, 3, 2), (2, 2, 1), (3, 4, 1)])
