"""Named streaming jobs over a folder of landed tables.

Each job reads its tables as streams, keeps its output table current under
a fresh run folder in the session's shared checkpoint folder, runs until
the landed files are consumed, and returns the output table.  Rerunning a
query with the same checkpoint and table folder (``out``) resumes where it
stopped and takes only newly landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.functions.columns import day_start, month_start
from hourlyframe.operators import payloads as P
from hourlyframe.operators import requests as R
from hourlyframe.operators.align import align_groups
from hourlyframe.operators.rollups import DAILY_STATS, FULL_STATS, finish, partial_aggregates
from hourlyframe.plans import changelog
from hourlyframe.plans.changelog import read_current
from hourlyframe.plans.workspace import run_folder
from hourlyframe.sources.tables import (
    GROUP_VARIABLES,
    GROUPS,
    HOURLY_TABLES,
    PAYLOADS_SCHEMA,
    REQUEST_DOCS_SCHEMA,
    hourly_schema,
    load_catalog,
    read_catalog,
    table_path,
)
from hourlyframe.streaming.maintained import (
    append_once,
    keep_keys_current,
    read_stream,
    run,
)

REQUEST_LATEST_SCHEMA = (
    "request_id bigint, doc_id bigint, landed_at timestamp, latitude double, longitude double, "
    "start_date string, end_date string, temporal_resolution string, output_file string, "
    "groups_on array<string>, versions bigint")
VERDICT_SCHEMA = "request_id bigint, valid boolean, reason string, start date, end date, resolution string"
STATUS_SCHEMA = "request_id bigint, group_name string, call_id bigint, status string, delivered boolean"
ATTEMPT_SCHEMA = "request_id bigint, group_name string, fetched_at timestamp, call_id bigint"
LONG_HOURS_SCHEMA = ("request_id bigint, group_name string, idx int, variable string, "
                     "time timestamp_ntz, value double")


def _docs_stream(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, table_path(root, "request_docs"), REQUEST_DOCS_SCHEMA, files_per_trigger)


def _current_requests(spark: SparkSession, root: str, out: str, files_per_trigger: int | None):
    cat = load_catalog(read_catalog(spark, root))
    docs = _docs_stream(spark, root, files_per_trigger)
    append_once(R.request_quarantine(docs), f"{out}/quarantine", f"{out}/_checkpoints/quarantine")
    return R.request_latest(R.request_scan(docs, cat))


def request_stream_upsert(spark: SparkSession, root: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Current request per request_id, kept by a streaming upsert.

    Unparseable documents are appended to ``quarantine``; parseable ones are
    aggregated per request_id (latest landed_at, ties to the larger doc_id,
    and the count of documents) and replace that request's row.
    """
    out = out or run_folder(spark, "request_stream_upsert")
    current = _current_requests(spark, root, out, files_per_trigger)
    keep_keys_current(current, f"{out}/requests", ["request_id"], f"{out}/_checkpoints/requests")
    return read_current(spark, f"{out}/requests", REQUEST_LATEST_SCHEMA, ["request_id"]).select(
        *[c.split()[0] for c in REQUEST_LATEST_SCHEMA.split(", ")])


def request_stream_validate(spark: SparkSession, root: str, out: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Verdict of each request's current document, kept current as documents stream in."""
    out = out or run_folder(spark, "request_stream_validate")
    current = _current_requests(spark, root, out, files_per_trigger)
    cols = [c.split()[0] for c in VERDICT_SCHEMA.split(", ")]
    keep_keys_current(current, f"{out}/verdicts", ["request_id"], f"{out}/_checkpoints/verdicts",
                      finish=lambda b: R.validate(b).select(*cols))
    return read_current(spark, f"{out}/verdicts", VERDICT_SCHEMA, ["request_id"]).select(*cols)


def _payload_stream(spark: SparkSession, root: str, files_per_trigger: int | None) -> DataFrame:
    return read_stream(spark, table_path(root, "payloads"), PAYLOADS_SCHEMA, files_per_trigger)


def payload_stream_decode(spark: SparkSession, root: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Delivery status of each (request, group), its latest attempt deciding.

    Each landed attempt is decoded to a status as it arrives; the state
    keeps only the latest (fetched_at, call_id) attempt's id and status per
    group, never the bodies.
    """
    out = out or run_folder(spark, "payload_stream_decode")
    cat = load_catalog(read_catalog(spark, root))
    decoded = P.decode(_payload_stream(spark, root, files_per_trigger), cat)
    latest = (decoded.groupBy("request_id", "group_name")
              .agg(F.max_by(F.struct("call_id", "status"), F.struct("fetched_at", "call_id")).alias("l")))

    def status(b: DataFrame) -> DataFrame:
        return b.select("request_id", "group_name", F.col("l.call_id").alias("call_id"),
                        F.col("l.status").alias("status"), (F.col("l.status") == "ok").alias("delivered"))

    keep_keys_current(latest, f"{out}/status", ["request_id", "group_name"],
                      f"{out}/_checkpoints/status", finish=status)
    return read_current(spark, f"{out}/status", STATUS_SCHEMA, ["request_id", "group_name"])


def payload_stream_explode(spark: SparkSession, root: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Long hourly rows of each group's latest attempt, replaced as newer attempts land.

    Per micro-batch: the batch's latest attempt per group is compared with
    the latest seen so far (a small keyed table of ids and times); groups
    whose attempt is newer get their rows replaced by the new attempt's rows
    -- none when it failed.  Only winning bodies are decoded.
    """
    out = out or run_folder(spark, "payload_stream_explode")
    cat = load_catalog(read_catalog(spark, root))
    keys = ["request_id", "group_name"]
    latest_t, rows_t = f"{out}/latest_attempts", f"{out}/hours"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch = batch.persist()
        mine = (batch.groupBy(*keys)
                .agg(F.max(F.struct("fetched_at", "call_id")).alias("o"))
                .select(*keys, F.col("o.fetched_at").alias("fetched_at"), F.col("o.call_id").alias("call_id")))
        seen = read_current(spark_, latest_t, ATTEMPT_SCHEMA, keys, before=batch_id).select(
            *keys, F.struct("fetched_at", "call_id").alias("so"))
        newer = mine.join(seen, keys, "left").where(F.col("so").isNull() | (F.struct("fetched_at", "call_id") > F.col("so"))).drop("so")
        winners = changelog.append_batch(latest_t, newer, keys, batch_id)
        attempts = batch.join(winners.select("call_id"), "call_id", "left_semi").dropDuplicates(["call_id"])
        ok = P.decode(attempts, cat, keep_arrays=True).where(F.col("status") == "ok")
        rows = P.explode_long(P.explode_hours(ok, cat), cat)
        changelog.append_batch(rows_t, rows, keys, batch_id, touched=winners)
        batch.unpersist()

    run(_payload_stream(spark, root, files_per_trigger).writeStream.foreachBatch(sink),
        f"{out}/_checkpoints/hours")
    return read_current(spark, rows_t, LONG_HOURS_SCHEMA, keys)


def _rollup_stream(spark: SparkSession, root: str, group: str, grain: str, stats, bucket,
                   out: str | None, files_per_trigger: int | None) -> DataFrame:
    cat = load_catalog(read_catalog(spark, root))
    measures = cat.variables(group)
    out = out or run_folder(spark, f"hourly_stream_{grain}")
    hours = read_stream(spark, table_path(root, HOURLY_TABLES[group]),
                        hourly_schema(GROUP_VARIABLES[group]), files_per_trigger)
    parts = (hours.where(F.col("time").isNotNull())
             .groupBy("request_id", bucket("time").alias("time"))
             .agg(*partial_aggregates(measures)))
    keep_keys_current(parts, f"{out}/{grain}", ["request_id", "time"], f"{out}/_checkpoints/{grain}",
                      finish=lambda b: finish(b, ["request_id", "time"], measures, stats, long=False))
    schema = ", ".join(["request_id bigint", "time timestamp_ntz",
                        *[f"{m}_{s} double" for m in measures for s in stats]])
    return read_current(spark, f"{out}/{grain}", schema, ["request_id", "time"])


def hourly_stream_daily(spark: SparkSession, root: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Daily rollup of basic readings, updated by every arriving row, late ones included.

    The state holds mergeable partials per (request, day) with no watermark,
    so a row for any past day updates that day.
    """
    return _rollup_stream(spark, root, "basic_weather", "daily", DAILY_STATS, day_start,
                          out, files_per_trigger)


def hourly_stream_monthly(spark: SparkSession, root: str, out: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Monthly rollup of soil readings, updated by every arriving row, late ones included."""
    return _rollup_stream(spark, root, "soil", "monthly", FULL_STATS, month_start,
                          out, files_per_trigger)


def hourly_stream_align(spark: SparkSession, root: str, out: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """The three group streams aligned on (request_id, time) as rows arrive.

    Each micro-batch lands its rows under its batch id and month, then re-aligns only
    the (request_id, time) keys it touched, reading no other months, and replaces
    them in the aligned table, so late rows and repeats give exactly the
    multiplicities of a batch alignment.  Null times are a key of their own.
    """
    cat = load_catalog(read_catalog(spark, root))
    out = out or run_folder(spark, "hourly_stream_align")
    landed, aligned_t = f"{out}/landed", f"{out}/aligned"
    streams = None
    for g in GROUPS:
        s = (read_stream(spark, table_path(root, HOURLY_TABLES[g]), hourly_schema(GROUP_VARIABLES[g]),
                         files_per_trigger)
             .select("request_id", "time", *cat.variables(g), F.lit(g).alias("group_name")))
        streams = s if streams is None else streams.unionByName(s, allowMissingColumns=True)
    columns = ["request_id", "time", *cat.all_variables]
    keys = ["request_id", "time"]
    row_schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in streams.schema], "month int"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        month = F.coalesce(F.date_format("time", "yyyyMM").cast("int"), F.lit(0)).alias("month")
        batch.select("*", month).write.mode("overwrite").partitionBy("month").parquet(f"{landed}/batch={batch_id}")
        mine = spark_.read.schema(row_schema).parquet(f"{landed}/batch={batch_id}")
        months = [r.month for r in mine.select("month").distinct().collect()]  # as many as the calendar has
        touched = mine.select(*keys).distinct()
        rows = spark_.read.schema(f"{row_schema}, batch int").parquet(landed).where(
            (F.col("batch") <= batch_id) & F.col("month").isin(months))
        cond = rows["request_id"].eqNullSafe(touched["request_id"]) & rows["time"].eqNullSafe(touched["time"])
        rows = rows.join(touched, cond, "left_semi")
        tables = [rows.where(F.col("group_name") == g).select(*keys, *cat.variables(g)) for g in cat.names]
        changelog.append_batch(aligned_t, align_groups(tables, columns=columns), keys, batch_id, touched)

    run(streams.writeStream.foreachBatch(sink), f"{out}/_checkpoints/aligned")
    schema = ", ".join(["request_id bigint", "time timestamp_ntz", *[f"{v} double" for v in cat.all_variables]])
    return read_current(spark, aligned_t, schema, keys)


def overdue_calls_stream(spark: SparkSession, root: str, out: str | None = None, files_per_trigger: int | None = None, days: int = 30) -> DataFrame:
    """Planned calls without an answer for so many days after their request landed, late answers noted.

    The streams keep three small tables: current requests, each group's earliest answer, and the latest landing,
    which is the clock.  Rows can arrive in any order.  A call is judged when the report is read, so it
    becomes overdue as soon as anything lands after its time, and gets its ``answered_at`` with a late answer.
    """
    out = out or run_folder(spark, "overdue_calls_stream")
    catalog = read_catalog(spark, root)
    requests = request_stream_upsert(spark, root, out, files_per_trigger)
    landings = _docs_stream(spark, root, files_per_trigger).groupBy(F.lit("request_docs").alias("source")).agg(F.max("landed_at").alias("latest"))
    keep_keys_current(landings, f"{out}/clock", ["source"], f"{out}/_checkpoints/clock")
    calls, key = _payload_stream(spark, root, files_per_trigger), ["request_id", "group_name"]
    answers = calls.groupBy(*key).agg(F.min(F.when(F.col("error").isNull(), F.col("fetched_at"))).alias("answered_at"), F.max("fetched_at").alias("latest"))
    keep_keys_current(answers, f"{out}/answers", key, f"{out}/_checkpoints/answers")

    answered = read_current(spark, f"{out}/answers", "request_id bigint, group_name string, answered_at timestamp, latest timestamp", key)
    clock = read_current(spark, f"{out}/clock", "source string, latest timestamp", ["source"])
    now = clock.select("latest").union(answered.select("latest")).agg(F.max("latest")).first()[0]
    valid = R.validate(requests).where("valid")
    due = valid.select("request_id", (F.col("landed_at") + F.make_dt_interval(hours=F.lit(24 * days))).alias("due_at"))
    planned = R.active_groups(valid, catalog).select(*key).distinct().join(due, "request_id").join(answered.drop("latest"), key, "left")
    late = F.col("answered_at").isNull() | (F.col("answered_at") > F.col("due_at"))
    return planned.where(late & (F.col("due_at") < F.lit(now).cast("timestamp"))).select(*key, "due_at", "answered_at")
