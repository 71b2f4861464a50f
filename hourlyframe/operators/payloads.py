"""Landed archive answers: de-duplication, latest attempt, decoding, explosion.

A landed payload row is one fetch attempt of one (request, group).  The
body is parsed once into a VARIANT; typed arrays are then read out of it
with ``try_variant_get``.  Nothing leaves the JVM.  Write decoded rows before
filtering on their status: a filter moves below the parse and repeats it.

Decode status, first that applies:

* ``fetch_error`` -- the attempt has an error text or no body;
* ``too_large``   -- the body is larger than Spark can hold as one value;
* ``bad_json``    -- the body is not a JSON object;
* ``no_hourly``   -- the object has no member ``hourly`` that is an object;
* ``no_time``     -- ``hourly`` has no ``time`` array;
* ``ragged``      -- one of the group's variables has another length than time;
* ``bad_time``    -- a time element is neither null, empty nor 'YYYY-MM-DDTHH:MM';
* ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlyframe.functions.columns import parse_local_time
from hourlyframe.functions.json_text import with_json
from hourlyframe.sources.tables import Catalog

STATUSES = ("fetch_error", "too_large", "bad_json", "no_hourly", "no_time", "ragged", "bad_time", "ok")

_JSON_OBJECT_START = r"^[ \t\r\n]*\{"


def dedup_payloads(payloads: DataFrame) -> DataFrame:
    """One row per call_id.

    Rows that share a call_id are exact copies of one landing, so keying the
    de-duplication on call_id alone avoids hashing the long bodies.
    """
    return payloads.dropDuplicates(["call_id"])


def latest_calls(payloads: DataFrame) -> DataFrame:
    """(request_id, group_name, call_id, attempts) of each group's latest attempt.

    The latest attempt has the greatest fetched_at, ties to the larger
    call_id.  Only the narrow key columns are shuffled; the aggregation
    combines map-side.
    """
    return (payloads.select("request_id", "group_name", "call_id", "fetched_at")
            .groupBy("request_id", "group_name")
            .agg(F.max_by("call_id", F.struct("fetched_at", "call_id")).alias("call_id"),
                 F.count_distinct("call_id").alias("attempts")))


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` on ``cols`` over every core of the cluster.

    Landed answers are few, fat rows whose decoding is CPU work; adaptive
    execution would pack such a small shuffle into one task, so the
    partition count is fixed instead: the cluster's parallelism, or the
    session's shuffle partition count where that is larger, since a large
    landing is sized for through that setting.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *[F.col(c) for c in cols])


ATTEMPT = ["request_id", "group_name", "call_id", "fetched_at", "error", "body"]


def latest_attempts(payloads: DataFrame) -> DataFrame:
    """The latest attempt of every (request_id, group_name), columns unchanged, with the number of ``attempts``.

    The bodies are joined to the small table of latest call ids, so only the
    winning bodies travel, each once, spread over the cluster by call_id
    (which also makes the de-duplication local).
    """
    latest = latest_calls(payloads).select("call_id", "attempts")
    return (spread(payloads.join(latest, "call_id", "inner"), "call_id")
            .dropDuplicates(["call_id"]).select(*ATTEMPT, "attempts"))


def merged_attempts(known: DataFrame, payloads: DataFrame) -> DataFrame:
    """The latest attempt of every group that ``payloads`` touch, those in ``known`` included.

    ``known`` and the result hold the latest attempts with ``calls``, the ids of all attempts so far, so that an
    attempt that lands again is counted once.
    """
    keys = ["request_id", "group_name"]
    known = known.join(payloads.select(*keys).distinct(), keys, "left_semi")
    rows = payloads.select(*ATTEMPT, F.array("call_id").alias("calls")).unionByName(known.select(*ATTEMPT, "calls"))
    latest = rows.groupBy(*keys).agg(F.max_by("call_id", F.struct("fetched_at", "call_id")).alias("call_id"),
                                     F.array_distinct(F.flatten(F.collect_set("calls"))).alias("calls"))
    return (spread(rows.drop("calls").join(latest.select("call_id", "calls"), "call_id"), "call_id")
            .dropDuplicates(["call_id"]).select(*ATTEMPT, "calls"))


def _var_path(name: str) -> str:
    return f"$.hourly.{name}"


def decode(payloads: DataFrame, catalog: Catalog, keep_arrays: bool = False) -> DataFrame:
    """Classify each payload row and, optionally, keep its typed arrays.

    Adds ``status`` and ``n_times`` (length of hourly.time for ok, ragged and
    bad_time).  With ``keep_arrays``, adds ``__time`` (array<string>) and one
    ``__arr_<variable>`` (array<double>) per catalog variable, null for
    variables outside the row's group; and ``__units``, the texts of the answer's hourly_units by variable.
    """
    df = with_json(payloads, "body", "__v")
    hourly = F.expr("try_variant_get(__v, '$.hourly', 'map<string, variant>')")
    times = F.expr("try_variant_get(__v, '$.hourly.time', 'array<string>')")
    df = df.withColumn("__time", times)
    n = F.size(F.col("__time"))

    ragged_by_group = None
    for g in catalog.names:
        checks = [F.size(F.expr(f"try_variant_get(__v, '{_var_path(x)}', 'array<variant>')")) for x in catalog.variables(g)]
        cond = F.lit(False)
        for c in checks:
            cond = cond | (F.coalesce(c, n) != n)
        ragged_by_group = (F.when(F.col("group_name") == g, cond) if ragged_by_group is None
                           else ragged_by_group.when(F.col("group_name") == g, cond))
    ragged = ragged_by_group.otherwise(F.lit(False))

    bad_time = F.exists(
        "__time",
        lambda t: t.isNotNull() & (t != F.lit("")) & parse_local_time(t).isNull(),
    )
    status = (F.when(F.col("error").isNotNull() | F.col("body").isNull(), "fetch_error")
              .when(F.col("__v").isNull(), F.col("__v_fault"))
              .when(~F.col("body").rlike(_JSON_OBJECT_START), "bad_json")
              .when(hourly.isNull(), "no_hourly")
              .when(F.col("__time").isNull(), "no_time")
              .when(ragged, "ragged")
              .when(bad_time, "bad_time")
              .otherwise("ok"))
    df = df.withColumn("status", status)
    df = df.withColumn(
        "n_times",
        F.when(F.col("status").isin("ok", "ragged", "bad_time"), n.cast("long")),
    )
    if keep_arrays:
        group_of = catalog.group_of()
        for x in catalog.all_variables:
            arr = F.expr(f"try_variant_get(__v, '{_var_path(x)}', 'array<double>')")
            df = df.withColumn(f"__arr_{x}", F.when(F.col("group_name") == group_of[x], arr))
        units = F.expr("try_variant_get(__v, '$.hourly_units', 'map<string, variant>')")
        df = df.withColumn("__units", F.transform_values(units, lambda _, u: F.when(
            F.schema_of_variant(u) == "STRING", F.try_variant_get(u, "$", "string"))))
        return df.drop("__v", "__v_fault")
    return df.drop("__v", "__v_fault", "__time")


def explode_hours(decoded: DataFrame, catalog: Catalog, carry: Sequence[str] = ()) -> DataFrame:
    """Wide hourly rows of decoded payloads: one row per array position.

    Columns: request_id, group_name, idx (0-based), time_text, time, then one
    double per catalog variable (null outside the row's group or when the
    variable is absent).  Expects ``decode(..., keep_arrays=True)`` rows with
    status ok.  Columns named in ``carry`` are passed through after
    group_name.
    """
    names = catalog.all_variables
    empty = F.array().cast("array<double>")
    arrays = decoded.select(
        "request_id", "group_name", *carry,
        F.col("__time").alias("time_text"),
        *[F.coalesce(F.col(f"__arr_{x}"), empty).alias(x) for x in names],
    )
    zipped = arrays.select(
        "request_id", "group_name", *carry,
        F.posexplode(F.arrays_zip("time_text", *names)).alias("idx", "h"),
    )
    return zipped.select(
        "request_id", "group_name", *carry, F.col("idx").cast("int").alias("idx"),
        F.col("h.time_text").alias("time_text"),
        parse_local_time(F.col("h.time_text")).alias("time"),
        *[F.col(f"h.{x}").alias(x) for x in names],
    )


def explode_long(hours: DataFrame, catalog: Catalog, carry: Sequence[str] = ()) -> DataFrame:
    """One row per (request, group, idx, variable of the group) from wide hours; ``carry`` columns come last."""
    branches = None
    for g in catalog.names:
        arr = F.array(*[F.struct(F.lit(x).alias("variable"), F.col(x).alias("value"))
                        for x in catalog.variables(g)])
        branches = (F.when(F.col("group_name") == g, arr) if branches is None
                    else branches.when(F.col("group_name") == g, arr))
    return hours.select("request_id", "group_name", "idx", "time", *carry,
                        F.inline(branches)).select(
        "request_id", "group_name", "idx", "variable", "time", "value", *carry)


#: Variables that the archive may report in another unit than the documented one: reported unit, documented unit, factor, divisor.
CONVERSIONS = {
    "wind_speed_10m": ("km/h", "m/s", 1.0, 3.6),
    "snowfall": ("cm", "mm", 10.0, 1.0),
    "soil_moisture_0_1cm": ("m³/m³", "%", 100.0, 1.0),
}


def in_documented_units(rows: DataFrame) -> DataFrame:
    """Long rows with ``unit`` and ``converted``, their values in the documented unit where another one was reported.

    ``rows`` carry ``__units``.  Only the units named in ``CONVERSIONS`` are converted, and no value is rounded.
    """
    told = F.element_at("__units", F.col("variable"))
    value, unit, converted = F.col("value"), told, F.lit(False)
    for variable, (reported, documented, factor, divisor) in CONVERSIONS.items():
        here = (F.col("variable") == variable) & told.eqNullSafe(F.lit(reported))
        value = F.when(here, F.col("value") * factor / divisor).otherwise(value)
        unit = F.when(here, documented).otherwise(unit)
        converted = converted | here
    return rows.select(*[c for c in rows.columns if c not in ("value", "__units")], value.alias("value"), unit.alias("unit"),
                       converted.alias("converted"))


def group_table(hours: DataFrame, catalog: Catalog, group: str) -> DataFrame:
    """The wide table of one group: request_id, time and its variables."""
    return (hours.where(F.col("group_name") == group)
            .select("request_id", "time", *catalog.variables(group)))

