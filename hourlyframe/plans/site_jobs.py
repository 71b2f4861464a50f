"""Named jobs on places: series merged over requests, and what can be learnt from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.operators import sites as S
from hourlyframe.plans import extract as X
from hourlyframe.plans.workspace import landed, run_folder
from hourlyframe.sources.tables import GROUPS, load_catalog, read_catalog, read_hourly, read_payloads, read_request_docs


def site_hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    """One hourly series per site with the readings of all requests, written as a dataset."""
    catalog = load_catalog(read_catalog(spark, root))
    merged = S.site_hours({g: read_hourly(spark, root, g) for g in GROUPS}, {g: catalog.variables(g) for g in GROUPS})
    return landed(merged, f"{run_folder(spark, 'site_hourly_archive')}/hours")


def gaps_filled(spark: SparkSession, root: str) -> DataFrame:
    """The merged series with gaps of up to three hours filled by the last reading."""
    return S.filled_gaps(site_hourly_archive(spark, root), load_catalog(read_catalog(spark, root)).all_variables)


def wettest_day_window(spark: SparkSession, root: str) -> DataFrame:
    """The wettest 24 hours of every site and year."""
    return S.wettest_days(read_hourly(spark, root, "basic_weather"))


def temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature percentiles per site, answered from stored summaries of days."""
    days = landed(S.day_sketches(read_hourly(spark, root, "basic_weather")), f"{run_folder(spark, 'temperature_percentiles')}/days")
    return S.month_percentiles(days)


def wind_direction_mean(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean wind direction and steadiness of every request."""
    return S.daily_wind(read_hourly(spark, root, "basic_weather"))


def nearest_site_readings(spark: SparkSession, root: str) -> DataFrame:
    """For every group that the archive failed to deliver, the nearest site that holds its days; the readings are written.

    ``readings/<group>`` holds the site's rows on these days, each once, with the request that they serve.
    """
    out, catalog_df = run_folder(spark, "nearest_site_readings"), read_catalog(spark, root)
    catalog = load_catalog(catalog_df)
    batch = X.plan_batch(read_request_docs(spark, root), X.land_decoded(read_payloads(spark, root), catalog, f"{out}/decoded", arrays=False),
                         catalog_df, catalog)
    failed = landed(batch.retry.select("request_id", "group_name").join(
        batch.valid.select("request_id", "latitude", "longitude", "start", "end"), "request_id"), f"{out}/failed")
    found = []
    for group in GROUPS:
        wanted, hours = failed.where(F.col("group_name") == group), read_hourly(spark, root, group)
        near = landed(S.nearest_sites(wanted, hours), f"{out}/sites/{group}")
        serves = near.join(wanted, "request_id").select("request_id", "start", "end", F.col("site_latitude").alias("latitude"),
                                                        F.col("site_longitude").alias("longitude"))
        S.supplied_readings(hours, serves, catalog.variables(group)).write.parquet(f"{out}/readings/{group}")
        found.append(wanted.select("request_id", "group_name").join(near, "request_id", "left"))
    return reduce(DataFrame.unionByName, found).withColumn("hours", F.coalesce("hours", F.lit(0)))
