"""Properties that hold on the real tables: partitioning and session zone do
not change results, and statistics are ordered."""

from __future__ import annotations

from collections import Counter

from compare import norm, table_set
from pyspark.sql import functions as F

from hourlyframe.operators.rollups import aligned_rollup
from hourlyframe.plans import jobs
from hourlyframe.sources.tables import GROUPS, read_catalog, read_hourly, load_catalog


def _rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def _tables(spark, sf_dir, parts=None):
    cat = load_catalog(read_catalog(spark, sf_dir))
    out = {}
    for g in GROUPS:
        t = read_hourly(spark, sf_dir, g).select("request_id", "time", *cat.variables(g))
        out[g] = t.repartition(parts, F.rand(11)) if parts else t
    return out, {g: cat.variables(g) for g in cat.names}


def test_rollups_do_not_depend_on_partitioning(spark, data_dir):
    sf_dir = table_set(data_dir, "odd")
    base, variables = _tables(spark, sf_dir)
    shuffled, _ = _tables(spark, sf_dir, parts=7)
    for grain in ("daily", "monthly", "daily_summary"):
        assert _rows(aligned_rollup(base, variables, grain)) == _rows(aligned_rollup(shuffled, variables, grain))


def test_rollups_do_not_depend_on_the_session_zone(spark, data_dir):
    sf_dir = table_set(data_dir, "odd")
    utc = _rows(jobs.monthly_all_groups(spark, sf_dir))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        assert _rows(jobs.monthly_all_groups(spark, sf_dir)) == utc
        assert _rows(jobs.basic_daily(spark, sf_dir)) == _rows_in_utc(spark, jobs.basic_daily, sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _rows_in_utc(spark, job, sf_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        return _rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_min_mean_max_are_ordered(spark, data_dir):
    sf_dir = table_set(data_dir, "odd")
    df = jobs.daily_summary_all_groups(spark, sf_dir)
    bad = df.where((F.col("min") > F.col("mean") + 0.01) | (F.col("mean") > F.col("max") + 0.01))
    assert bad.count() == 0
    assert df.where(F.col("mean").isNull() & F.col("min").isNotNull()).count() == 0


def test_a_batch_equals_its_series_run_singly(spark, data_dir):
    sf_dir = table_set(data_dir, "odd")
    tables, variables = _tables(spark, sf_dir)
    whole = aligned_rollup(tables, variables, "monthly")
    ids = [r.request_id for r in whole.select("request_id").distinct().orderBy("request_id").limit(3).collect()]
    for rid in ids:
        one = {g: t.where(F.col("request_id") == rid) for g, t in tables.items()}
        assert _rows(aligned_rollup(one, variables, "monthly")) == _rows(whole.where(F.col("request_id") == rid))
