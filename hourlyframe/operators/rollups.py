"""Time-bucket rollups of hourly series.

One generic operator covers the daily rollup (mean, min, max keyed by the
day's midnight), the monthly rollup (mean, min, max, sum keyed by the
month's first midnight) and the daily summary (mean, min, max, sum keyed by
the date).  Every measure is aggregated as an exact total in two parts, a
count of non-missing values, a minimum and a maximum; these combine
map-side, so each rollup is one partial aggregation plus one shuffle of
already-reduced rows.

Semantics shared by all grains:

* rows with a null time are dropped; NaN counts as missing;
* mean is the exact total over the count, null when nothing is present;
* sum is the exact total, 0 when the bucket has rows but no values;
* every statistic is rounded to two decimals, ties to even (``round_stat``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hourlyframe.functions.columns import (
    day_of,
    day_start,
    missing_as_null_sql,
    month_start,
    quote,
    round_stat_sql,
    total_parts_sql,
    total_sql,
)
from hourlyframe.plans.workspace import landed, run_folder

DAILY_STATS = ("mean", "min", "max")
FULL_STATS = ("mean", "min", "max", "sum")

# grain -> (output key column, bucket expression builder)
GRAINS = {
    "daily": ("time", day_start),
    "monthly": ("time", month_start),
    "daily_summary": ("date", day_of),
}

# The statistics each resolution produces.
GRAIN_STATS = {
    "daily": DAILY_STATS,
    "monthly": FULL_STATS,
    "daily_summary": FULL_STATS,
}

# Wide rollups build their many aggregate and output expressions as SQL
# text, handed to Spark in one call per step: each expression is then one
# round trip to the JVM instead of a dozen.


def default_measures(df: DataFrame, keys: Sequence[str], time_col: str,
                     exclude: Sequence[str] = ("latitude", "longitude")) -> list[str]:
    """Numeric columns other than the keys, time and location."""
    skip = set(keys) | {time_col} | set(exclude)
    return [f.name for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, NumericType)]


def _p(m: str, part: str) -> str:
    return quote(f"{m}__{part}")


def partial_aggregates(measures: Sequence[str], weight: str = "1L") -> list:
    """Mergeable per-measure partial aggregates: both parts of the total, count, min, max.

    A row counts ``weight`` times towards total and count.
    """
    out = []
    for m in measures:
        x = missing_as_null_sql(m)
        whole, rest = total_parts_sql(x)
        out += [F.expr(f"sum({whole} * {weight}) AS {_p(m, 's')}"),
                F.expr(f"sum({rest} * {weight}) AS {_p(m, 'f')}"),
                F.expr(f"sum(CASE WHEN {x} IS NOT NULL THEN {weight} ELSE 0L END) AS {_p(m, 'c')}"),
                F.expr(f"min({x}) AS {_p(m, 'lo')}"),
                F.expr(f"max({x}) AS {_p(m, 'hi')}")]
    return out


def merged_aggregates(measures: Sequence[str]) -> list:
    """Partial aggregates of ``partial_aggregates`` brought together."""
    merge = {"s": "sum", "f": "sum", "c": "sum", "lo": "min", "hi": "max"}
    return [F.expr(f"{f}({_p(m, part)}) AS {_p(m, part)}") for m in measures for part, f in merge.items()]


def _finish(m: str, stat: str, present: str | None = None) -> str:
    """SQL text of a rounded statistic from the partial aggregates of ``m``.

    ``present`` is a boolean SQL expression; where it is false every
    statistic is null, the sum included, so that a group that was never
    delivered does not read as zero.
    """
    total, c = total_sql(_p(m, "s"), _p(m, "f")), _p(m, "c")
    if stat == "mean":
        v = f"CASE WHEN {c} > 0 THEN {total} / CAST({c} AS DOUBLE) END"
    elif stat == "min":
        v = _p(m, "lo")
    elif stat == "max":
        v = _p(m, "hi")
    elif stat == "sum":
        v = f"coalesce({total}, 0D)"
    else:
        raise ValueError(f"unknown statistic {stat!r}")
    r = round_stat_sql(v)
    return r if present is None else f"CASE WHEN {present} THEN {r} END"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finish(parts: DataFrame, ids: Sequence[str], measures: Sequence[str], stats: Sequence[str],
          long: bool, present_of: Callable[[str], str | None] = lambda m: None) -> DataFrame:
    """Finish the partials: wide ``{measure}_{stat}`` columns, or long rows.

    Long output has one row per id and measure: ``variable`` then one
    column per statistic, produced by one ``inline`` generator in the same
    projection.
    """
    head = [quote(k) for k in ids]
    if not long:
        return parts.selectExpr(*head, *[f"{_finish(m, s, present_of(m))} AS {quote(f'{m}_{s}')}"
                                         for m in measures for s in stats])
    structs = ", ".join(
        "named_struct('variable', " + _literal(m) + ", "
        + ", ".join(f"{_literal(s)}, {_finish(m, s, present_of(m))}" for s in stats) + ")"
        for m in measures)
    return parts.selectExpr(*head, f"inline(array({structs}))")


def _bucketed(df: DataFrame, grain: str, keys: Sequence[str], time_col: str):
    if time_col not in df.columns:
        raise ValueError(f"the series has no '{time_col}' column")
    key_name, bucket = GRAINS[grain]
    return df.where(F.col(time_col).isNotNull()), [*keys, bucket(time_col).alias(key_name)], key_name


def rollup(df: DataFrame, grain: str, measures: Sequence[str] | None = None,
           keys: Sequence[str] = ("request_id",), time_col: str = "time",
           stats: Sequence[str] | None = None, long: bool = False) -> DataFrame:
    """Rollup of a series to ``grain``: 'daily', 'monthly' or 'daily_summary'.

    Wide output (the default): keys, the bucket key, then
    ``{measure}_{stat}`` per measure in order.  ``long=True`` gives one row
    per bucket and measure instead.  ``measures`` defaults to the numeric
    non-key columns, so a rollup can itself be rolled up again (its columns
    become ``{column}_{stat}``).  One partial aggregation and one shuffle of
    reduced rows.
    """
    stats = tuple(stats or GRAIN_STATS[grain])
    measures = list(measures or default_measures(df, keys, time_col))
    rows, group_cols, key_name = _bucketed(df, grain, keys, time_col)
    parts = rows.groupBy(*group_cols).agg(*partial_aggregates(measures))
    return finish(parts, [*keys, key_name], measures, stats, long)


def rollup_long(df: DataFrame, grain: str, measures: Sequence[str] | None = None,
                keys: Sequence[str] = ("request_id",), time_col: str = "time",
                stats: Sequence[str] | None = None) -> DataFrame:
    """Long rollup: one row per bucket and measure, a column per statistic."""
    return rollup(df, grain, measures, keys, time_col, stats, long=True)


def summary_of_rollup(rolled: DataFrame, measures: Sequence[str] | None = None,
                      keys: Sequence[str] = ("request_id",), time_col: str = "time",
                      long: bool = False) -> DataFrame:
    """Daily summary of a daily or monthly rollup, without a shuffle.

    A rollup has one row per series and bucket, and a day or month bucket
    starts on one date, so every (series, date) group of the summary holds
    exactly that one row.  Its mean, min and max are the value itself and
    its sum the value or 0, each rounded again: a per-row projection equal
    to ``rollup(rolled, 'daily_summary')`` on such input.
    """
    if time_col not in rolled.columns:
        raise ValueError(f"the series has no '{time_col}' column")
    measures = list(measures or default_measures(rolled, keys, time_col))
    rows = rolled.where(F.col(time_col).isNotNull())
    parts = rows.selectExpr(
        *[quote(k) for k in keys], f"CAST({quote(time_col)} AS DATE) AS date",
        *[e for m in measures for e in (
            f"{total_parts_sql(missing_as_null_sql(m))[0]} AS {_p(m, 's')}",
            f"{total_parts_sql(missing_as_null_sql(m))[1]} AS {_p(m, 'f')}",
            f"CAST({missing_as_null_sql(m)} IS NOT NULL AS BIGINT) AS {_p(m, 'c')}",
            f"{missing_as_null_sql(m)} AS {_p(m, 'lo')}",
            f"{missing_as_null_sql(m)} AS {_p(m, 'hi')}")])
    return finish(parts, [*keys, "date"], measures, FULL_STATS, long)


def _repeated_times(tables: dict[str, DataFrame], keys: Sequence[str], time_col: str) -> DataFrame:
    """(keys..., time, __w0, __w1, ...) of the times that some table holds more than once for a series.

    ``__w<i>`` is how often aligning repeats a row of table i: the product of the other tables' row counts.
    """
    rows = None
    for i, t in enumerate(tables.values()):
        r = t.where(F.col(time_col).isNotNull()).select(*keys, time_col, F.lit(i).alias("__g"))
        rows = r if rows is None else rows.unionByName(r)
    n = range(len(tables))
    counts = rows.groupBy(*keys, time_col).agg(*[F.expr(f"count_if(__g = {i}) AS __n{i}") for i in n])
    weights = [" * ".join(["1L", *[f"greatest(__n{j}, 1L)" for j in n if j != i]]) for i in n]
    return (counts.where(" OR ".join(f"__n{i} > 1" for i in n))
            .selectExpr(*map(quote, keys), quote(time_col), *[f"{w} AS __w{i}" for i, w in enumerate(weights)]))


def aligned_rollup(tables: dict[str, DataFrame], variables: dict[str, Sequence[str]],
                   grain: str, delivered: DataFrame | None = None,
                   keys: Sequence[str] = ("request_id",), time_col: str = "time",
                   stats: Sequence[str] | None = None, long: bool = True) -> DataFrame:
    """Rollup of the time-aligned rows of several group tables, without the join.

    Aligning group tables with a full outer join on (keys, time) repeats each
    row of one table once per matching row of every other table (a missing
    table counts once).  The rollup of those aligned rows therefore equals a
    rollup of each table's own rows weighted by the product of the other
    tables' row counts at the same (keys, time).  That weight is 1 but for the
    few times that a table holds twice.  These are found from the keys alone,
    and only the readings at these times are joined and added once more, with
    what their weight has above 1.  Each table is reduced to its buckets where
    it is read, and only reduced rows are brought together.

    ``delivered`` lists (keys..., group_name) pairs whose group counts as
    present for that series; statistics of other groups, sums included, are
    null.  By default a group is present for a series when its table has any
    row with those keys.
    """
    key_name, bucket = GRAINS[grain]
    stats = tuple(stats or GRAIN_STATS[grain])
    groups = list(tables)
    measures = [v for g in groups for v in variables[g]]
    spark = tables[groups[0]].sparkSession
    repeated = landed(_repeated_times(tables, keys, time_col), run_folder(spark, "repeated_times"))

    parts = None
    for i, g in enumerate(groups):
        rows = tables[g].where(F.col(time_col).isNotNull()).select(*keys, time_col, *variables[g])
        again = repeated.where(F.col(f"__w{i}") > 1).select(*keys, time_col, (F.col(f"__w{i}") - 1).alias("__w"))
        reduced = (rows.withColumn("__w", F.lit(1).cast("bigint")).unionByName(rows.join(again, [*keys, time_col]))
                   .groupBy(*keys, bucket(time_col).alias(key_name)).agg(*partial_aggregates(variables[g], "__w")))
        parts = reduced if parts is None else parts.unionByName(reduced, allowMissingColumns=True)
    per_bucket = parts.groupBy(*keys, key_name).agg(*merged_aggregates(measures))

    if delivered is None:
        delivered = group_presence(tables, keys)
    flags = (delivered.groupBy(*keys)
             .agg(*[F.expr(f"max(group_name = {_literal(g)}) AS __p{i}") for i, g in enumerate(groups)]))
    joined = per_bucket.join(flags, list(keys), "left")
    group_index = {m: i for i, g in enumerate(groups) for m in variables[g]}
    return finish(joined, [*keys, key_name], measures, stats, long,
                 present_of=lambda m: f"coalesce(__p{group_index[m]}, false)")


def group_presence(tables: dict[str, DataFrame], keys: Sequence[str] = ("request_id",)) -> DataFrame:
    """(keys..., group_name) for every series that has a row in a group's table."""
    out = None
    for g, t in tables.items():
        d = t.select(*keys).distinct().withColumn("group_name", F.lit(g))
        out = d if out is None else out.unionByName(d)
    return out


def first_buckets(buckets: DataFrame, n: int, keys: Sequence[str] = ("request_id",),
                  key_col: str = "date") -> DataFrame:
    """The first ``n`` distinct buckets of each series: (keys..., key_col).

    Ranking distinct buckets keeps the window small, and the filter on the
    rank lets Spark keep only ``n`` candidates per series in each task
    before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col(key_col).asc())
    return (buckets.select(*keys, key_col).distinct()
            .withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") <= n).drop("__rank"))


def summary_head(df: DataFrame, n: int = 5, measures: Sequence[str] | None = None,
                 keys: Sequence[str] = ("request_id",), time_col: str = "time") -> DataFrame:
    """The daily summary rows of each series' first ``n`` dates, long.

    The first dates are found from the hourly rows, and only those days'
    rows are summarised.
    """
    rows = df.where(F.col(time_col).isNotNull()).withColumn("__date", day_of(time_col))
    first = first_buckets(rows.select(*keys, F.col("__date").alias("date")), n, keys, "date")
    picked = rows.join(first.withColumnRenamed("date", "__date"), [*keys, "__date"], "left_semi")
    return rollup(picked.drop("__date"), "daily_summary", measures, keys, time_col, long=True)


def rollup_layout(catalog_rows: DataFrame) -> DataFrame:
    """Output columns of every rollup grain, derived from the catalog table.

    One row per (grain, ordinal): hourly lists the variables themselves;
    daily adds _mean, _min, _max; monthly and daily_summary add _sum too.
    Computed from the catalog with explode, so it needs no driver round trip.
    """
    grains = [("hourly", [None], "time"), ("daily", list(DAILY_STATS), "time"),
              ("monthly", list(FULL_STATS), "time"), ("daily_summary", list(FULL_STATS), "date")]
    vars_ = (catalog_rows.select("group_pos", F.posexplode("variables").alias("var_pos", "variable")))
    out = None
    for grain, stats, key in grains:
        st = F.array(*[F.lit(s).cast("string") for s in stats])
        g = (vars_.select("group_pos", "var_pos", "variable",
                          F.posexplode(st).alias("stat_pos", "stat"))
             .withColumn("grain", F.lit(grain)).withColumn("key_column", F.lit(key)))
        out = g if out is None else out.unionByName(g)
    from pyspark.sql import Window
    w = Window.partitionBy("grain").orderBy("group_pos", "var_pos", "stat_pos")
    return out.select(
        "grain",
        F.row_number().over(w).cast("int").alias("ordinal"),
        F.when(F.col("stat").isNull(), F.col("variable"))
         .otherwise(F.concat_ws("_", "variable", "stat")).alias("column"),
        "variable", "stat", "key_column",
    )
