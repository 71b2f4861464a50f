"""Each query that has reference SQL returns exactly the rows DuckDB gives."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, table_set

from hourlyframe.plans import jobs, site_jobs
from hourlyframe.plans.oracle import oracle_queries

# Query name -> the job computing it.
JOBS = {
    "daily_all_groups": jobs.daily_all_groups,
    "monthly_all_groups": jobs.monthly_all_groups,
    "daily_summary_all_groups": jobs.daily_summary_all_groups,
    "site_daily_temperature": jobs.site_daily_temperature,
    "site_monthly_precipitation": jobs.site_monthly_precipitation,
    "site_month_anomaly": jobs.site_month_anomaly,
    "hourly_gaps": jobs.hourly_gaps,
    "site_hourly_archive": site_jobs.site_hourly_archive,
    "asof_fill": site_jobs.gaps_filled,
    "wind_direction_mean": site_jobs.wind_direction_mean,
    "wettest_day_window": site_jobs.wettest_day_window,
    "day_coverage": jobs.basic_day_coverage,
    "series_extent": jobs.basic_series_extent,
    "rollup_layout": jobs.layout_of_rollups,
    "csv_sink": jobs.csv_round_trip,
    "json_sink": jobs.json_round_trip,
    "export": jobs.soil_export,
    "summary_of_monthly_rollup": jobs.soil_summary_of_monthly,
    "payload_dedup": jobs.payloads_distinct,
    "payload_latest": jobs.payloads_latest,
    "catalog_list": jobs.catalog_groups,
    "variable_catalog": jobs.catalog_variables,
    "align_groups": jobs.aligned_hours,
    "drop_shadowed_columns": jobs.aligned_with_location,
    "sort_by_time": jobs.basic_sorted,
    "hourly_dedup": jobs.basic_deduplicated,
    "resample_daily": jobs.basic_daily,
    "daily_summary": jobs.basic_daily_summary,
    "resample_monthly": jobs.basic_monthly,
    "summary_of_rollup": jobs.solar_summary_of_daily,
    "summary_head": jobs.basic_summary_head,
    "day_bucket": jobs.solar_day_bucket,
    "month_bucket": jobs.solar_month_bucket,
    "round_stats": jobs.soil_moisture_rounded,
}

SETS = ("sf0.001", "odd")


def test_every_sql_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("table_set_name", SETS)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, data_dir, name, table_set_name):
    sf_dir = table_set(data_dir, table_set_name)
    df = JOBS[name](spark, sf_dir)
    assert_same_rows(df, oracle_queries()[name], sf_dir)
