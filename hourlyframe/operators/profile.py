"""Profiles of hourly series: coverage, gaps, extent, and figures per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlyframe.functions.columns import (
    clock_hour,
    day_of,
    exact_total,
    hour_start,
    missing_as_null_sql,
    month_start,
    round_stat,
    total_parts_sql,
    total_sql,
)


def day_coverage(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Rows, distinct clock hours and repeats per (request_id, date).

    Partial days show as few hours; a repeated clock hour (the autumn
    daylight-saving change, or re-landed rows) shows as ``repeated > 0``.
    """
    return (df.where(F.col(time_col).isNotNull())
            .groupBy("request_id", day_of(time_col).alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(time_col).alias("hours"))
            .withColumn("repeated", F.col("rows") - F.col("hours")))


def series_extent(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Span, size and missing times of each request's series."""
    t = F.col(time_col)
    return df.groupBy("request_id").agg(
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t.isNull(), 1)).alias("null_times"),
        F.count_distinct(t).alias("distinct_times"),
        F.any_value("latitude").alias("latitude"),
        F.any_value("longitude").alias("longitude"),
    )


def site_daily(df: DataFrame, measure: str = "temperature_2m", prefix: str = "temperature",
               time_col: str = "time") -> DataFrame:
    """Daily statistics per site, each reading counted once across requests.

    Requests that overlap in place and time carry the same readings; the
    distinct (site, time, value) tuples are aggregated so that overlap does
    not weight a site-day twice.  ``requests`` counts the requests that
    contributed a reading that day.
    """
    x = F.col(measure)
    base = df.where(F.col(time_col).isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & x.isNotNull() & ~F.isnan(x))
    site_day = ["latitude", "longitude", "date"]
    tuples = (base.select("latitude", "longitude", time_col, measure).distinct()
              .withColumn("date", day_of(time_col)))
    stats = tuples.groupBy(*site_day).agg(
        F.count_distinct(time_col).alias("hours"),
        exact_total(measure).alias("__s"),
        F.count(x).alias("__c"),
        F.min(x).alias("__lo"),
        F.max(x).alias("__hi"),
    )
    reqs = (base.select("latitude", "longitude", day_of(time_col).alias("date"), "request_id")
            .distinct().groupBy(*site_day).agg(F.count(F.lit(1)).alias("requests")))
    return stats.join(reqs, site_day, "inner").select(
        *site_day, "hours", "requests",
        round_stat(F.col("__s") / F.col("__c").cast("double")).alias(f"{prefix}_mean"),
        round_stat(F.col("__lo")).alias(f"{prefix}_min"),
        round_stat(F.col("__hi")).alias(f"{prefix}_max"),
    )


def site_monthly_total(df: DataFrame, measure: str = "precipitation", prefix: str = "precipitation",
                       time_col: str = "time") -> DataFrame:
    """Monthly total, maximum and wet hours per site, each reading counted once.

    Like ``site_daily``: the distinct (site, time, value) tuples are
    aggregated, so requests that overlap at a site do not add its rain
    twice.  ``hours`` counts distinct times with a reading, ``wet_hours``
    those whose value is above zero, and ``requests`` the requests that
    contributed.  Sum and maximum are rounded as statistics.
    """
    x = F.col(measure)
    base = df.where(F.col(time_col).isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & x.isNotNull() & ~F.isnan(x))
    site_month = ["latitude", "longitude", "month"]
    tuples = (base.select("latitude", "longitude", time_col, measure).distinct()
              .withColumn("month", month_start(time_col)))
    stats = tuples.groupBy(*site_month).agg(
        F.count_distinct(time_col).alias("hours"),
        F.count_distinct(F.when(x > 0, F.col(time_col))).alias("wet_hours"),
        exact_total(measure).alias("__s"),
        F.max(x).alias("__hi"),
    )
    reqs = (base.select("latitude", "longitude", month_start(time_col).alias("month"), "request_id")
            .distinct().groupBy(*site_month).agg(F.count(F.lit(1)).alias("requests")))
    return stats.join(reqs, site_month, "inner").select(
        *site_month, "hours", "wet_hours", "requests",
        round_stat(F.col("__s")).alias(f"{prefix}_sum"),
        round_stat(F.col("__hi")).alias(f"{prefix}_max"),
    )


def hourly_gaps(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Every unbroken run of clock hours that a request's series lacks between its first and last hour.

    (request_id, gap_start, gap_end, hours, latitude, longitude).  An hour whose values are all null is there.
    Repeated hours are brought together before a series is put in order, so its length is that of its time span.
    """
    present = (df.where(F.col(time_col).isNotNull()).groupBy("request_id", clock_hour(time_col).alias("__hour"))
               .agg(F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude")))
    after = F.lead("__hour").over(Window.partitionBy("request_id").orderBy("__hour"))
    hours = F.col("__next") - F.col("__hour") - 1
    return (present.withColumn("__next", after).where(hours > 0)
            .select("request_id", hour_start(F.col("__hour") + 1).alias("gap_start"), hour_start(F.col("__next") - 1).alias("gap_end"),
                    hours.cast("bigint").alias("hours"), "latitude", "longitude"))


def site_month_anomaly(df: DataFrame, measure: str = "temperature_2m", prefix: str = "temperature", time_col: str = "time") -> DataFrame:
    """How far each month's mean at a site lies from that of the same calendar month over all its years.

    Overlapping requests count once, as in ``site_daily``, and every reading of the calendar month weighs the
    same.  The normal comes from the monthly totals, so the readings are aggregated once.
    """
    x = F.col(measure)
    readings = df.where(F.col(time_col).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & x.isNotNull() & ~F.isnan(x)).select("latitude", "longitude", time_col, measure).distinct()
    whole, rest = total_parts_sql(missing_as_null_sql(measure))
    months = readings.groupBy("latitude", "longitude", F.trunc(day_of(time_col), "MM").alias("month")).agg(
        F.count_distinct(time_col).alias("hours"), F.count(x).alias("__n"),
        F.expr(f"sum({whole})").alias("__whole"), F.expr(f"sum({rest})").alias("__rest"))
    years = Window.partitionBy("latitude", "longitude", F.month("month"))
    means = months.select(
        "latitude", "longitude", "month", "hours", F.count("*").over(years).alias("years"),
        (F.expr(total_sql("__whole", "__rest")) / F.col("__n")).alias("__mean"),
        *[F.sum(c).over(years).alias(f"{c}_all") for c in ("__n", "__whole", "__rest")],
    ).withColumn("__normal", F.expr(total_sql("__whole_all", "__rest_all")) / F.col("__n_all"))
    return means.select("latitude", "longitude", "month", "hours", "years", round_stat("__mean").alias(f"{prefix}_mean"),
                        round_stat("__normal").alias("normal"), round_stat(F.col("__mean") - F.col("__normal")).alias("anomaly"))


def value_coverage(hours: DataFrame, wanted: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Hours with a value against the hours asked for, per request, group and variable.

    ``hours`` holds decoded wide rows; ``wanted`` one row for each (request_id, group_name, variable) with the
    request's ``start`` and ``end`` dates.  ``filled`` and ``outside`` count distinct clock hours with a value
    inside and outside these dates; a variable without any row has 0 of both.
    """
    ranges = wanted.select("request_id", "start", "end").distinct()
    has = [(F.max(F.col(v).isNotNull() & ~F.isnan(v))).alias(v) for v in variables]
    by_hour = hours.where(F.col("time").isNotNull()).groupBy("request_id", "group_name", clock_hour("time").alias("__hour")).agg(*has)
    inside = day_of(hour_start("__hour")).between(F.col("start"), F.col("end"))
    counts = by_hour.join(ranges, "request_id").groupBy("request_id", "group_name").agg(*[
        F.struct(F.count_if(F.col(v) & inside).alias("filled"), F.count_if(F.col(v) & ~inside).alias("outside")).alias(v) for v in variables])
    counts = counts.select("request_id", "group_name", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v)["filled"].alias("filled"), F.col(v)["outside"].alias("outside")) for v in variables])))
    days = F.date_diff("end", "start") + 1
    return wanted.join(counts, ["request_id", "group_name", "variable"], "left").select(
        "request_id", "group_name", "variable", (24 * days).cast("bigint").alias("expected"),
        F.coalesce("filled", F.lit(0)).alias("filled"), F.coalesce("outside", F.lit(0)).alias("outside"))
