"""Named jobs over a folder of landed tables.

Each job takes a SparkSession and the folder that holds the tables
(``<name>.parquet``) and returns a DataFrame.  Jobs that must write
(sinks, the extraction, upserts) write below a fresh run folder inside the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourlyframe.functions.columns import day_of, day_start, month_start, round_stat
from hourlyframe.operators import payloads as P
from hourlyframe.operators import requests as R
from hourlyframe.operators.align import align_groups, dedup_rows, sort_by_time
from hourlyframe.operators import profile
from hourlyframe.operators.profile import day_coverage, series_extent, site_daily, site_monthly_total
from hourlyframe.operators.rollups import (
    aligned_rollup,
    rollup,
    rollup_layout,
    rollup_long,
    summary_head,
    summary_of_rollup,
)
from hourlyframe.plans import extract as X
from hourlyframe.plans import changelog
from hourlyframe.plans.workspace import landed, run_folder
from hourlyframe.sources import sinks
from hourlyframe.sources.tables import (
    GROUPS,
    PAYLOADS_SCHEMA,
    load_catalog,
    read_catalog,
    read_hourly,
    read_payloads,
    read_request_docs,
)

REQUESTS_SCHEMA = ("request_id bigint, doc_id bigint, landed_at timestamp, latitude double, longitude double, start_date string, "
                   "end_date string, temporal_resolution string, output_file string, groups_on array<string>, docs array<bigint>")

# --------------------------------------------------------------- hourly tables


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {g: read_hourly(spark, root, g) for g in GROUPS}


def _catalog(spark: SparkSession, root: str):
    return load_catalog(read_catalog(spark, root))


def _all_groups(spark: SparkSession, root: str, grain: str) -> DataFrame:
    cat = _catalog(spark, root)
    tables = {g: t.select("request_id", "time", *cat.variables(g))
              for g, t in _tables(spark, root).items()}
    return aligned_rollup(tables, {g: cat.variables(g) for g in cat.names}, grain)


def daily_all_groups(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean/min/max of all catalog variables per request, over aligned groups."""
    return _all_groups(spark, root, "daily")


def monthly_all_groups(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean/min/max/sum of all catalog variables per request, over aligned groups."""
    return _all_groups(spark, root, "monthly")


def daily_summary_all_groups(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary (with sums, keyed by date) of all variables per request."""
    return _all_groups(spark, root, "daily_summary")


def site_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature per site, each reading once however many requests overlap."""
    return site_daily(read_hourly(spark, root, "basic_weather"))


def site_monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly precipitation per site, each hourly reading once however many requests overlap."""
    return site_monthly_total(read_hourly(spark, root, "basic_weather"))


def site_month_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each month's mean temperature per site against the same calendar month of all years."""
    return profile.site_month_anomaly(read_hourly(spark, root, "basic_weather"))


def hourly_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing hours in every request's series, per group."""
    gaps = [profile.hourly_gaps(t).withColumn("group_name", F.lit(g)) for g, t in _tables(spark, root).items()]
    return reduce(DataFrame.unionByName, gaps).select("request_id", "group_name", "gap_start", "gap_end", "hours", "latitude", "longitude")


def basic_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct hours and repeats per request and day of the basic table."""
    return day_coverage(read_hourly(spark, root, "basic_weather"))


def basic_series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Span, row count and missing times of each request's basic series."""
    return series_extent(read_hourly(spark, root, "basic_weather"))


def layout_of_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Output columns of every rollup grain, in order, from the catalog."""
    return rollup_layout(read_catalog(spark, root))


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    cat = _catalog(spark, root)
    tables = _tables(spark, root)
    return align_groups([tables[g].select("request_id", "time", *cat.variables(g)) for g in cat.names])


def aligned_hours(spark: SparkSession, root: str) -> DataFrame:
    """The three group tables full-outer-aligned on (request_id, time)."""
    return _aligned(spark, root)


def aligned_with_location(spark: SparkSession, root: str) -> DataFrame:
    """Basic and solar aligned; location comes from the basic side only."""
    t = _tables(spark, root)
    return align_groups([t["basic_weather"], t["solar_radiation"]])


def basic_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Basic readings ordered by request and time, null times last."""
    return sort_by_time(read_hourly(spark, root, "basic_weather"))


def basic_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Basic readings with exact repeats removed."""
    return dedup_rows(read_hourly(spark, root, "basic_weather"))


def _basic_measures(spark: SparkSession, root: str) -> list[str]:
    return _catalog(spark, root).variables("basic_weather")


def basic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup of the basic table (wide)."""
    return rollup(read_hourly(spark, root, "basic_weather"), "daily",
                  measures=_basic_measures(spark, root))


def basic_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of the basic table, one row per variable."""
    return rollup_long(read_hourly(spark, root, "basic_weather"), "daily_summary",
                       measures=_basic_measures(spark, root))


def basic_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup of the basic table from hourly rows, one row per variable."""
    return rollup_long(read_hourly(spark, root, "basic_weather"), "monthly",
                       measures=_basic_measures(spark, root))


def soil_monthly_wide(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rollup of the soil table from hourly rows (wide)."""
    return rollup(read_hourly(spark, root, "soil"), "monthly", measures=_catalog(spark, root).variables("soil"))


def solar_summary_of_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of the daily solar rollup (the daily option on daily output)."""
    cat = _catalog(spark, root)
    daily = rollup(read_hourly(spark, root, "solar_radiation"), "daily",
                   measures=cat.variables("solar_radiation"))
    return summary_of_rollup(daily)


def soil_summary_of_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of the monthly soil rollup (the daily option on monthly output)."""
    cat = _catalog(spark, root)
    monthly = rollup(read_hourly(spark, root, "soil"), "monthly", measures=cat.variables("soil"))
    return summary_of_rollup(monthly)


def basic_summary_head(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """The daily summary rows of each request's first ``days`` dates."""
    return summary_head(read_hourly(spark, root, "basic_weather"), days,
                        measures=_basic_measures(spark, root))


def solar_day_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each solar reading's calendar day and that day's midnight."""
    return read_hourly(spark, root, "solar_radiation").select(
        "request_id", "time", day_of("time").alias("day"), day_start("time").alias("day_start"))


def solar_month_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each solar reading's month start."""
    return read_hourly(spark, root, "solar_radiation").select(
        "request_id", "time", month_start("time").alias("month_start"))


def soil_moisture_rounded(spark: SparkSession, root: str) -> DataFrame:
    """Soil moisture readings with the statistic rounding applied."""
    x = F.col("soil_moisture_0_1cm")
    return (read_hourly(spark, root, "soil").where(x.isNotNull() & ~F.isnan(x))
            .select("request_id", "time", x, round_stat(x).alias("rounded")))


# ----------------------------------------------------------------------- sinks


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Aligned hourly rows written as a CSV folder and read back."""
    df = _aligned(spark, root)
    path = f"{run_folder(spark, 'csv_sink')}/aligned_csv"
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, sinks.text_schema(df, "csv"))


def json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The daily basic rollup written as JSON Lines and read back."""
    df = basic_daily(spark, root)
    path = f"{run_folder(spark, 'json_sink')}/daily_json"
    sinks.write_json(df, path)
    return sinks.read_json(spark, path, sinks.text_schema(df, "json"))


def soil_export(spark: SparkSession, root: str, fmt: str = "csv", daily: bool = True) -> DataFrame:
    """Soil readings exported with the daily option, read back."""
    cat = _catalog(spark, root)
    df = read_hourly(spark, root, "soil").select("request_id", "time", *cat.variables("soil"))
    path = f"{run_folder(spark, 'export')}/soil_{fmt}"
    schema = sinks.export(df, path, daily=daily, fmt=fmt)
    if fmt == "csv":
        return sinks.read_csv(spark, path, schema)
    return sinks.read_json(spark, path, schema)


# -------------------------------------------------------------------- payloads


def payloads_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Landed payload rows with exact repeats collapsed."""
    return P.dedup_payloads(read_payloads(spark, root))


def _merge(spark: SparkSession, table: str, schema: str, keys: list[str], merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Record ``merge(current rows)`` as the table's next batch and return its rows after that."""
    last = changelog.last_number(spark, f"{table}/keys")
    rows = merge(changelog.read_current(spark, table, schema, keys))
    changelog.append_batch(table, rows, keys, 0 if last is None else last + 1)
    return changelog.read_current(spark, table, schema, keys)


def payloads_latest(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Latest attempt per (request, group), merged into the landed payload table at ``table`` (default: a new one)."""
    table = table or f"{run_folder(spark, 'payload_latest')}/latest"
    merged = _merge(spark, table, f"{PAYLOADS_SCHEMA}, calls array<bigint>", ["request_id", "group_name"],
                    lambda known: P.merged_attempts(known, read_payloads(spark, root)))
    return merged.select(*P.ATTEMPT, F.size("calls").cast("bigint").alias("attempts"))


def payloads_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct payload with its decode status and time count."""
    cat = _catalog(spark, root)
    return P.decode(P.dedup_payloads(read_payloads(spark, root)), cat).select(
        "call_id", "request_id", "group_name", "status", "n_times")


def _decoded(spark: SparkSession, root: str, out: str, arrays: bool = False) -> DataFrame:
    """The latest attempts decoded and landed, so that what follows parses no body again."""
    return X.land_decoded(read_payloads(spark, root), _catalog(spark, root), f"{out}/decoded", arrays)


def group_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per (request, group): the latest attempt's status and whether it delivered; failed groups go to ``rejects``."""
    out = run_folder(spark, "group_delivery")
    status = X.delivery_status(_decoded(spark, root, out))
    status.where(~F.col("delivered")).select("request_id", "group_name", F.col("status").alias("reason")).write.parquet(f"{out}/rejects")
    return status


def _delivered_hours(spark: SparkSession, root: str) -> DataFrame:
    decoded = _decoded(spark, root, run_folder(spark, "delivered_hours"), arrays=True)
    return P.explode_hours(decoded.where(F.col("status") == "ok"), _catalog(spark, root))


def payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered payloads as long rows, one per hour and variable."""
    return P.explode_long(_delivered_hours(spark, root), _catalog(spark, root))


def readings_in_documented_units(spark: SparkSession, root: str) -> DataFrame:
    """``payload_rows`` with units, those that the archive reports otherwise than documented converted."""
    catalog = _catalog(spark, root)
    decoded = _decoded(spark, root, run_folder(spark, "readings_in_documented_units"), arrays=True)
    hours = P.explode_hours(decoded.where(F.col("status") == "ok"), catalog, carry=("__units",))
    return P.in_documented_units(P.explode_long(hours, catalog, carry=("__units",)))


def payload_times(spark: SparkSession, root: str) -> DataFrame:
    """Time text of delivered payloads and the local timestamps it names."""
    return _delivered_hours(spark, root).select("request_id", "group_name", "idx", "time_text", "time")


# -------------------------------------------------------------------- requests


def _batch(spark: SparkSession, root: str, out: str) -> X.Batch:
    return X.plan_batch(read_request_docs(spark, root), _decoded(spark, root, out), read_catalog(spark, root))


def requests_scanned(spark: SparkSession, root: str) -> DataFrame:
    """Every parseable request document as a typed row; the others go to ``quarantine``."""
    requests_quarantined(spark, root)
    return R.request_scan(read_request_docs(spark, root), _catalog(spark, root))


def requests_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Documents that cannot become a request, with the reason, written aside."""
    q = R.request_quarantine(read_request_docs(spark, root))
    path = f"{run_folder(spark, 'request_quarantine')}/quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def requests_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current request per request_id, merged into the requests table at ``table`` (default: a new one)."""
    table = table or f"{run_folder(spark, 'request_latest')}/requests"
    scanned = R.request_scan(read_request_docs(spark, root), _catalog(spark, root))
    merged = _merge(spark, table, REQUESTS_SCHEMA, ["request_id"], lambda known: R.merged_requests(known, scanned))
    return merged.select(*[c for c in merged.columns if c != "docs"], F.size("docs").cast("bigint").alias("versions"))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return R.request_latest(R.request_scan(read_request_docs(spark, root), _catalog(spark, root)))


def requests_validated(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per current request; valid and rejected requests written apart."""
    v = R.validate(_current(spark, root)).select("request_id", "valid", "reason", "start", "end", "resolution")
    out = run_folder(spark, "validate_requests")
    v.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/verdicts")
    schema = "request_id bigint, reason string, start date, end date, resolution string, valid boolean"
    return spark.read.schema(schema).parquet(f"{out}/verdicts").select(
        "request_id", "valid", "reason", "start", "end", "resolution")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return R.valid_requests(read_request_docs(spark, root), read_catalog(spark, root))


def requests_active_groups(spark: SparkSession, root: str) -> DataFrame:
    """Switched-on catalog groups of every valid current request."""
    return R.active_groups(_valid(spark, root), read_catalog(spark, root))


def requests_variables(spark: SparkSession, root: str) -> DataFrame:
    """Active groups expanded into their variables in catalog order."""
    return R.expand_variables(requests_active_groups(spark, root), read_catalog(spark, root))


def requests_call_params(spark: SparkSession, root: str) -> DataFrame:
    """Archive call parameters per active group of every valid request."""
    return R.planned_calls(read_request_docs(spark, root), read_catalog(spark, root))


def calls_shared(spark: SparkSession, root: str) -> DataFrame:
    """Planned calls for one place and group merged where their dates overlap or touch."""
    valid = _valid(spark, root)
    active = R.active_groups(valid, read_catalog(spark, root))
    return R.shared_calls(active.join(valid.select("request_id", "latitude", "longitude", "start", "end"), "request_id"))


def value_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours with a value of every delivered variable against the request's date range."""
    cat = _catalog(spark, root)
    decoded = _decoded(spark, root, run_folder(spark, "value_coverage"), arrays=True)
    batch = X.plan_batch(read_request_docs(spark, root), decoded, read_catalog(spark, root), cat)
    wanted = R.expand_variables(batch.delivered, batch.catalog_df).join(batch.valid.select("request_id", "start", "end"), "request_id")
    return profile.value_coverage(P.explode_hours(decoded.where("status = 'ok'"), cat), wanted, cat.all_variables)


def requests_unserved(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with no delivered group, written to a rejects table."""
    out = run_folder(spark, "unserved_requests")
    return landed(_batch(spark, root, out).unserved, f"{out}/rejects")


def requests_routing(spark: SparkSession, root: str) -> DataFrame:
    """Requested and effective resolution of every valid request."""
    return R.routing(_valid(spark, root))


def catalog_groups(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's groups with their variables."""
    return read_catalog(spark, root).select(
        "group_pos", "group_name", "variables", F.size("variables").cast("int").alias("n_variables"))


def catalog_variables(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalog variable with group, position in group and overall."""
    cat = read_catalog(spark, root)
    before = F.coalesce(F.sum(F.size("variables")).over(
        Window.orderBy("group_pos").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (cat.withColumn("__before", before)
            .select("group_name", "__before", F.posexplode("variables").alias("__p", "variable"))
            .select("group_name", (F.col("__p") + 1).cast("int").alias("var_pos"), "variable",
                    (F.col("__before") + F.col("__p") + 1).cast("int").alias("position")))


def groups_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """Active groups of valid requests that were not delivered, with the reason."""
    return _batch(spark, root, run_folder(spark, "retry_failed_calls")).retry


def batch_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected documents, requests and groups of a batch, written as one table."""
    out = run_folder(spark, "rejects_report")
    return landed(_batch(spark, root, out).rejects(), f"{out}/rejects")


# --------------------------------------------------------------------- extract


def _run(spark: SparkSession, root: str, job: str, outputs=X.ALL_OUTPUTS) -> str:
    out = run_folder(spark, job)
    X.run_extract(spark, read_request_docs(spark, root), read_payloads(spark, root),
                  read_catalog(spark, root), out, outputs)
    return out


def extraction(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job; one status row per request."""
    return X.read_output(spark, _run(spark, root, "extract"), "status")


def extraction_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dataset of the batch job, read back in series order."""
    return X.read_output(spark, _run(spark, root, "extract_hourly", ("hourly",)), "hourly")


def extraction_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily dataset of the batch job."""
    return X.read_output(spark, _run(spark, root, "extract_daily", ("daily",)), "daily")


def extraction_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly dataset of the batch job."""
    return X.read_output(spark, _run(spark, root, "extract_monthly", ("monthly",)), "monthly")


def extraction_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of the batch job's hourly results (its second output)."""
    return X.read_output(spark, _run(spark, root, "extract_daily_summary", ("hourly", "daily_summary")), "daily_summary")


def extraction_summary_of_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary of the batch job's daily and monthly results."""
    return X.read_output(spark, _run(spark, root, "extract_summary_of_rollups", ("daily", "monthly", "summary_of_rollups")), "summary_of_rollups")


def extraction_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the batch job per served request and delivered group."""
    return X.read_output(spark, _run(spark, root, "run_counts", ("run_counts",)), "run_counts")


def extraction_daily_json(spark: SparkSession, root: str) -> DataFrame:
    """The batch job's daily dataset written as JSON Lines and read back."""
    out = _run(spark, root, "extract_daily_json", ("daily",))
    daily = X.read_output(spark, out, "daily")
    sinks.write_json(daily, f"{out}/daily_json")
    return sinks.read_json(spark, f"{out}/daily_json", sinks.text_schema(daily, "json"))


def extraction_incremental(spark: SparkSession, root: str, out: str | None = None,
                           batches: int = 4) -> DataFrame:
    """The batch job applied batch by batch over landings; the final status rows."""
    from hourlyframe.plans.incremental import run_incremental

    out = out or run_folder(spark, "extract_incremental")
    return run_incremental(spark, read_request_docs(spark, root), read_payloads(spark, root),
                           read_catalog(spark, root), out, batches).select(*X.STATUS_COLUMNS)
