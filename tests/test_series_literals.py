"""Rollups, alignment and sinks on small literal series with hand-computed answers."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hourlyframe.functions.columns import day_start, epoch_millis, month_start, round_stat
from hourlyframe.operators.align import align_groups, sort_by_time
from hourlyframe.operators.rollups import aligned_rollup, rollup, summary_of_rollup
from hourlyframe.sources import sinks

T = dt.datetime
BASIC = [
    (1, T(2024, 1, 31, 22), 1.0, 0.25),
    (1, T(2024, 1, 31, 23), 2.0, 0.0),
    (1, T(2024, 2, 1, 0), -3.0, None),
    (1, T(2024, 2, 1, 1), None, None),
    (1, T(2024, 2, 29, 12), 8.0, 1.5),
]
SOLAR = [
    (1, T(2024, 1, 31, 23), 0.0),
    (1, T(2024, 2, 1, 0), 10.0),
    (1, T(2024, 2, 1, 2), 25.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    basic = spark.createDataFrame(BASIC, "request_id bigint, time timestamp_ntz, "
                                         "temperature_2m double, precipitation double")
    solar = spark.createDataFrame(SOLAR, "request_id bigint, time timestamp_ntz, shortwave_radiation double")
    return {"basic_weather": basic, "solar_radiation": solar}


VARIABLES = {"basic_weather": ["temperature_2m", "precipitation"], "solar_radiation": ["shortwave_radiation"]}


def _stats(df, key):
    return {(r[key], r["variable"]): tuple(r[s] for s in ("mean", "min", "max", "sum") if s in r)
            for r in (x.asDict() for x in df.collect())}


def test_align_gives_six_rows(tables):
    aligned = align_groups([tables["basic_weather"], tables["solar_radiation"]])
    assert aligned.count() == 6


def test_daily_summary_of_aligned_groups(tables):
    out = _stats(aligned_rollup(tables, VARIABLES, "daily_summary"), "date")
    d = dt.date
    assert out[(d(2024, 1, 31), "temperature_2m")] == (1.5, 1.0, 2.0, 3.0)
    assert out[(d(2024, 1, 31), "precipitation")] == (0.12, 0.0, 0.25, 0.25)
    assert out[(d(2024, 1, 31), "shortwave_radiation")] == (0.0, 0.0, 0.0, 0.0)
    assert out[(d(2024, 2, 1), "temperature_2m")] == (-3.0, -3.0, -3.0, -3.0)
    assert out[(d(2024, 2, 1), "precipitation")] == (None, None, None, 0.0)
    assert out[(d(2024, 2, 1), "shortwave_radiation")] == (17.5, 10.0, 25.0, 35.0)
    assert out[(d(2024, 2, 29), "precipitation")] == (1.5, 1.5, 1.5, 1.5)
    assert out[(d(2024, 2, 29), "shortwave_radiation")] == (None, None, None, 0.0)


def test_monthly_of_aligned_groups(tables):
    out = _stats(aligned_rollup(tables, VARIABLES, "monthly"), "time")
    assert out[(T(2024, 1, 1), "temperature_2m")] == (1.5, 1.0, 2.0, 3.0)
    assert out[(T(2024, 2, 1), "temperature_2m")] == (2.5, -3.0, 8.0, 5.0)
    assert out[(T(2024, 2, 1), "shortwave_radiation")] == (17.5, 10.0, 25.0, 35.0)


def test_rollup_of_aligned_rows_equals_aligned_rollup_with_repeats(spark):
    # Repeated times multiply in the alignment; both ways must agree.
    a = spark.createDataFrame([(1, T(2024, 3, 1, 5), 1.0), (1, T(2024, 3, 1, 5), 3.0), (1, None, 7.0)],
                              "request_id bigint, time timestamp_ntz, a double")
    b = spark.createDataFrame([(1, T(2024, 3, 1, 5), 10.0), (1, T(2024, 3, 1, 5), 20.0), (1, None, 5.0)],
                              "request_id bigint, time timestamp_ntz, b double")
    aligned = align_groups([a, b])
    assert aligned.count() == 5  # 2 x 2 at 05:00, and the null times matched once
    assert aligned.where(F.col("time").isNull()).count() == 1
    direct = _stats(rollup(aligned, "daily_summary", ["a", "b"], long=True), "date")
    weighted = _stats(aligned_rollup({"A": a, "B": b}, {"A": ["a"], "B": ["b"]}, "daily_summary"), "date")
    assert direct == weighted
    assert direct[(dt.date(2024, 3, 1), "a")] == (2.0, 1.0, 3.0, 8.0)


def test_rounding_ties_to_even_on_scaled_double(spark):
    values = [0.125, 0.545, 0.575, 1.005, 1.015, 2.675, -0.001]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_stat("v")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.0, 1.01, 2.68, 0.0]
    assert str(got[-1]) == "0.0"


def test_nan_is_missing(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1, 0), 1.0), (1, T(2024, 1, 1, 1), float("nan"))],
                               "request_id bigint, time timestamp_ntz, x double")
    r = rollup(df, "monthly", ["x"]).first()
    assert (r.x_mean, r.x_min, r.x_max, r.x_sum) == (1.0, 1.0, 1.0, 1.0)


def test_buckets_follow_the_wall_clock_in_a_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(T(2018, 11, 4, 12),)], "t timestamp_ntz")
        r = df.select(day_start("t").alias("d"), month_start("t").alias("m")).first()
        assert r.d == T(2018, 11, 4) and r.m == T(2018, 11, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_left_table_wins_a_shared_column(spark):
    left = spark.createDataFrame([(1, T(2024, 1, 1, 0), 1.0)], "request_id bigint, time timestamp_ntz, rain double")
    right = spark.createDataFrame([(1, T(2024, 1, 1, 0), 9.0), (1, T(2024, 1, 1, 1), 9.0)],
                                  "request_id bigint, time timestamp_ntz, rain double")
    rows = {r.time: r.rain for r in align_groups([left, right]).collect()}
    assert rows == {T(2024, 1, 1, 0): 1.0, T(2024, 1, 1, 1): None}


def test_group_not_delivered_has_null_sums(spark):
    soil = spark.createDataFrame([(1, T(2024, 1, 1, 0), None), (2, T(2024, 1, 1, 0), 4.0)],
                                 "request_id bigint, time timestamp_ntz, s double")
    delivered = spark.createDataFrame([(1, "soil")], "request_id bigint, group_name string")
    out = {r.request_id: r["sum"] for r in
           aligned_rollup({"soil": soil}, {"soil": ["s"]}, "monthly", delivered=delivered).collect()}
    assert out == {1: 0.0, 2: None}


def test_mean_of_wind_directions_is_arithmetic(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1, 0), 350.0), (1, T(2024, 1, 1, 1), 10.0)],
                               "request_id bigint, time timestamp_ntz, wind_direction_10m double")
    assert rollup(df, "daily").first().wind_direction_10m_mean == 180.0


def test_summary_of_daily_rollup(tables):
    daily = rollup(tables["basic_weather"], "daily")
    summary = summary_of_rollup(daily)
    assert summary.count() == 3
    assert len(summary.columns) == 2 + 2 * 3 * 4
    r = summary.where(F.col("date") == dt.date(2024, 2, 1)).first()
    assert (r.precipitation_mean_mean, r.precipitation_mean_sum) == (None, 0.0)
    assert summary.columns == [c for c in rollup(daily, "daily_summary").columns]
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, rollup(daily, "daily_summary").collect()))


def test_sort_puts_null_times_last(spark):
    df = spark.createDataFrame([(1, None), (1, T(2024, 1, 2)), (0, T(2024, 1, 3)), (1, T(2024, 1, 1))],
                               "request_id bigint, time timestamp_ntz")
    assert [(r.request_id, r.time) for r in sort_by_time(df).collect()] == [
        (0, T(2024, 1, 3)), (1, T(2024, 1, 1)), (1, T(2024, 1, 2)), (1, None)]


def test_csv_sink_writes_times_with_a_space_and_empty_nulls(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 31, 22), None), (1, T(2024, 1, 31, 23), float("nan"))],
                               "request_id bigint, time timestamp_ntz, rain double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)  # a rerun replaces the output
    lines = []
    for f in sorted(os.listdir(path)):
        if f.endswith(".csv"):
            with open(os.path.join(path, f)) as fh:
                lines += [x.rstrip("\n") for x in fh if not x.startswith("request_id")]
    assert sorted(lines) == ["1,2024-01-31 22:00:00,", "1,2024-01-31 23:00:00,"]


def test_json_sink_writes_epoch_millis_and_explicit_nulls(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 31, 22), None)], "request_id bigint, time timestamp_ntz, rain double")
    assert df.select(epoch_millis("time")).first()[0] == 1706738400000
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "out")
    sinks.write_json(df, path)
    objs = []
    for f in os.listdir(path):
        if f.endswith(".json"):
            with open(os.path.join(path, f)) as fh:
                objs += [json.loads(x) for x in fh]
    assert objs == [{"request_id": 1, "time": 1706738400000, "rain": None}]


def test_export_rejects_an_unknown_format_before_writing(spark, tables):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    with pytest.raises(ValueError):
        sinks.export(tables["basic_weather"], path, daily=True, fmt="xlsx")
    assert not os.path.exists(path)
