"""Request documents: parsing, quarantine, current version, validation, groups.

A request document is one JSON object (surrounding white space allowed; a
byte-order mark, truncated text or junk before or after it makes it
unreadable).  Each member is read with its JSON type checked, so that a
latitude written as a string, or a switch written as "no", is judged by
what it is rather than coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlyframe.functions.json_text import with_json
from hourlyframe.sources.tables import Catalog, load_catalog

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_OBJECT_START = r"^[ \t\r\n]*\{"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

RESOLUTIONS = ("hourly", "daily", "monthly")

REQUEST_COLUMNS = ["request_id", "latitude", "longitude", "start_date", "end_date",
                   "temporal_resolution", "output_file", "groups_on"]


def _member(path: str) -> Column:
    return F.try_variant_get(F.col("__v"), path, "variant")


def _json_type(member: Column) -> Column:
    return F.schema_of_variant(member)


def _is_number(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _number(path: str) -> Column:
    t = _json_type(_member(path))
    return F.when(_is_number(t), F.try_variant_get(F.col("__v"), path, "double"))


def _string(path: str) -> Column:
    t = _json_type(_member(path))
    return F.when(t == "STRING", F.try_variant_get(F.col("__v"), path, "string"))


def switch_on(member: Column) -> Column:
    """JSON truthiness of a group switch.

    true, a non-zero number, a non-empty string (so "no" and "false" are on)
    and a non-empty list or object are on; false, 0, "", null and absence
    are off.
    """
    t = _json_type(member)
    return (F.when(t == "BOOLEAN", F.try_variant_get(member, "$", "boolean"))
            .when(_is_number(t), F.try_variant_get(member, "$", "double") != 0)
            .when(t == "STRING", F.length(F.try_variant_get(member, "$", "string")) > 0)
            .when(t.startswith("ARRAY"), F.size(F.try_variant_get(member, "$", "array<variant>")) > 0)
            .when(t.startswith("OBJECT"), t != "OBJECT<>")
            .otherwise(F.lit(False)))


def _parsed(docs: DataFrame) -> DataFrame:
    df = with_json(docs, "body", "__v")
    is_object = F.col("body").rlike(_JSON_OBJECT_START)
    rid_type = _json_type(_member("$.request_id"))
    reason = (F.when(F.col("__v").isNull(), F.coalesce("__v_fault", F.lit("bad_json")))
              .when(~is_object, "not_object")
              .when(~F.coalesce(rid_type.isin(*_INTEGER_TYPES), F.lit(False)), "no_id"))
    return df.withColumn("__reason", reason)


def request_quarantine(docs: DataFrame) -> DataFrame:
    """Documents that cannot become a request, with bad_json, too_large, not_object or no_id."""
    return (_parsed(docs).where(F.col("__reason").isNotNull())
            .select("doc_id", "file_path", "landed_at", F.col("__reason").alias("reason")))


def request_scan(docs: DataFrame, catalog: Catalog) -> DataFrame:
    """One typed request row per parseable request document."""
    df = _parsed(docs).where(F.col("__reason").isNull())
    on = [F.when(switch_on(_member(f"$.variable_groups['{g}']")), F.lit(g)) for g in catalog.names]
    groups_on = F.filter(F.array(*on), lambda x: x.isNotNull()) if on else F.array().cast("array<string>")
    return df.select(
        "doc_id", "file_path", "landed_at",
        F.try_variant_get(F.col("__v"), "$.request_id", "bigint").alias("request_id"),
        _number("$.latitude").alias("latitude"),
        _number("$.longitude").alias("longitude"),
        _string("$.start_date").alias("start_date"),
        _string("$.end_date").alias("end_date"),
        _string("$.temporal_resolution").alias("temporal_resolution"),
        _string("$.output_file").alias("output_file"),
        groups_on.alias("groups_on"),
    )


def request_latest(scanned: DataFrame) -> DataFrame:
    """Current document per request_id: latest landed_at, ties to the larger doc_id.

    ``versions`` counts the parseable documents of the request, re-landings
    included.  One partial-aggregating shuffle keyed by request_id.
    """
    cols = ["doc_id", "landed_at", "latitude", "longitude", "start_date", "end_date",
            "temporal_resolution", "output_file", "groups_on"]
    agg = (scanned.groupBy("request_id")
           .agg(F.max_by(F.struct(*cols), F.struct("landed_at", "doc_id")).alias("__cur"),
                F.count(F.lit(1)).alias("versions")))
    return agg.select("request_id", *[F.col(f"__cur.{c}").alias(c) for c in cols], "versions")


def merged_requests(known: DataFrame, scanned: DataFrame) -> DataFrame:
    """Current document of every request that ``scanned`` touches, those in ``known`` included.

    ``known`` and the result hold current documents with ``docs``, the ids of all parseable documents so far.
    """
    cols = [c for c in known.columns if c not in ("request_id", "docs")]
    known = known.join(scanned.select("request_id").distinct(), "request_id", "left_semi")
    rows = scanned.select("request_id", *cols, F.array("doc_id").alias("docs")).unionByName(known)
    latest = rows.groupBy("request_id").agg(F.max_by(F.struct(*cols), F.struct("landed_at", "doc_id")).alias("__cur"),
                                            F.array_distinct(F.flatten(F.collect_set("docs"))).alias("docs"))
    return latest.select("request_id", "__cur.*", "docs")


def effective_resolution(requested: Column) -> Column:
    """daily or monthly only for exactly that text; anything else is hourly."""
    return (F.when(requested == "daily", "daily")
            .when(requested == "monthly", "monthly")
            .otherwise("hourly"))


def _parse_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-M-d"))


def validate(current: DataFrame) -> DataFrame:
    """Tag each current request valid or with the first failing reason.

    Adds ``valid``, ``reason`` (missing_field, bad_date, reversed_range),
    parsed ``start`` and ``end`` (when both parse) and the effective
    ``resolution``.  Coordinates are not range-checked; equal dates are valid.
    """
    s, e = _parse_date(F.col("start_date")), _parse_date(F.col("end_date"))
    missing = (F.col("latitude").isNull() | F.col("longitude").isNull()
               | F.col("start_date").isNull() | F.col("end_date").isNull())
    df = current.withColumn("__s", s).withColumn("__e", e)
    both = F.col("__s").isNotNull() & F.col("__e").isNotNull()
    reason = (F.when(missing, "missing_field")
              .when(~both, "bad_date")
              .when(F.col("__s") > F.col("__e"), "reversed_range"))
    return (df.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("start", F.when(both, F.col("__s")))
            .withColumn("end", F.when(both, F.col("__e")))
            .withColumn("resolution", effective_resolution(F.col("temporal_resolution")))
            .drop("__s", "__e"))


def active_groups(valid: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """(request_id, group_name, group_pos) for each switched-on group of a valid request."""
    on = valid.select("request_id", F.explode("groups_on").alias("group_name"))
    return on.join(catalog_df.select("group_name", "group_pos"), "group_name", "inner") \
             .select("request_id", "group_name", "group_pos")


def expand_variables(active: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """One row per (request, active group, variable), var_pos 1-based."""
    return (active.join(catalog_df.select("group_name", "variables"), "group_name", "inner")
            .select("request_id", "group_name",
                    F.posexplode("variables").alias("__p", "variable"))
            .select("request_id", "group_name", (F.col("__p") + 1).cast("int").alias("var_pos"), "variable"))


def request_params(active: DataFrame, current: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Archive call parameters for every active group of every valid request."""
    req = current.select("request_id", "latitude", "longitude", "start_date", "end_date")
    return (active.join(catalog_df.select("group_name", "variables"), "group_name", "inner")
            .join(req, "request_id", "inner")
            .select("request_id", "group_name", "latitude", "longitude", "start_date", "end_date",
                    F.array_join("variables", ",").alias("hourly"),
                    F.lit("auto").alias("timezone")))


def routing(valid: DataFrame) -> DataFrame:
    """Requested and effective resolution of each valid request."""
    return valid.select("request_id", F.col("temporal_resolution").alias("requested"), "resolution")


def valid_requests(docs: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """The valid current requests of landed documents."""
    return validate(request_latest(request_scan(docs, load_catalog(catalog_df)))).where("valid")


def planned_calls(docs: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Archive call parameters per active group of every valid request in landed documents."""
    valid = valid_requests(docs, catalog_df)
    return request_params(active_groups(valid, catalog_df), valid, catalog_df)


def shared_calls(calls: DataFrame) -> DataFrame:
    """Calls for one place and group merged where their dates overlap or touch.

    ``calls`` has latitude, longitude, group_name and the first and last day, ``start`` and ``end``.  Calls that
    start on one day are brought together first, so that a place has no more rows to put in order than days.
    """
    place = ["latitude", "longitude", "group_name"]
    days = F.date_diff("end", "start") + 1
    by_start = calls.groupBy(*place, "start").agg(F.max("end").alias("end"), F.count("*").alias("requests"), F.sum(days).alias("asked"))
    before = Window.partitionBy(*place).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*place).orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.date_diff("start", F.max("end").over(before)) > 1, F.lit(True))
    return (by_start.withColumn("__apart", apart.cast("int")).withColumn("__set", F.sum("__apart").over(upto))
            .groupBy(*place, "__set").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.sum("requests").alias("requests"), F.sum("asked").alias("asked"))
            .select(*place, "start", "end", days.cast("bigint").alias("days"), "requests", (F.col("asked") - days).alias("saved_days")))
