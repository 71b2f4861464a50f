"""Scalar column expressions: time buckets, time parsing and rounding.

All of them are plain Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact totals come in two parts, both sums of whole numbers in doubles: the readings rounded to whole
# numbers, and what that leaves of each in billionths.  Such sums don't depend on the order of rows while
# they stay below 2^53, and larger ones lose digits instead of failing.
FRACTION = 1e9

# The archive's local time text: 'YYYY-MM-DDTHH:MM', nothing else.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(t: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone conversion."""
    return _col(t).cast("date")


def day_start(t: Column | str) -> Column:
    """Midnight of the wall-clock day of ``t`` as ``timestamp_ntz``.

    ``date_trunc`` would go through the session zone, which shifts days
    that start at a daylight-saving change; the date cast does not.
    """
    return day_of(t).cast("timestamp_ntz")


def month_start(t: Column | str) -> Column:
    """First instant of the wall-clock month of ``t`` as ``timestamp_ntz``."""
    return F.trunc(day_of(t), "MM").cast("timestamp_ntz")


def clock_hour(t: Column | str) -> Column:
    """The number of the wall-clock hour of ``t``, counted from 1970-01-01 00:00."""
    return F.floor(epoch_millis(t) / 3_600_000).cast("int")


def hour_start(hour: Column | str) -> Column:
    """First instant of a clock hour given by its number."""
    return F.timestamp_add("HOUR", _col(hour), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_local_time(text: Column | str) -> Column:
    """Archive time text to a local wall-clock timestamp.

    Null or empty text, and text not of the form 'YYYY-MM-DDTHH:MM' naming a
    real instant, give null.
    """
    t = _col(text)
    return F.when(
        t.rlike(LOCAL_TIME_PATTERN), t.try_cast("timestamp_ntz")
    )


def missing_as_null(x: Column | str) -> Column:
    """NaN counts as a missing reading, like a null."""
    return F.nanvl(_col(x), F.lit(None).cast("double"))


def total_parts_sql(x: str) -> tuple[str, str]:
    """SQL texts of the two parts that ``x`` adds to an exact total: its whole number and the rest in billionths."""
    return f"rint({x})", f"rint(({x} - rint({x})) * {FRACTION:.0f}D)"


def total_sql(whole: str, rest: str) -> str:
    """SQL text of the total of both parts.

    They meet as millionths, so that totals of readings with six decimals or fewer are rounded once only.
    """
    return f"(({whole} * 1000000D + {rest} / 1000D) / 1000000D)"


def exact_total(name: str) -> Column:
    """Exact total of the column ``name``; it does not depend on row order."""
    whole, rest = total_parts_sql(missing_as_null_sql(name))
    return F.expr(total_sql(f"sum({whole})", f"sum({rest})"))


def round_stat_sql(v: str) -> str:
    """SQL text of ``round_stat`` over the SQL expression ``v``."""
    return f"(rint(CAST({v} AS DOUBLE) * 100D) / 100D + 0D)"


def missing_as_null_sql(name: str) -> str:
    """SQL text of ``missing_as_null`` over the column ``name``."""
    return f"nanvl({quote(name)}, CAST(NULL AS DOUBLE))"


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def round_stat(v: Column | str) -> Column:
    """Round a statistic to two decimals, ties to even, on 100·v in double.

    Adding 0.0 turns -0.0 into 0.0 so that equal values hash equally.
    """
    return F.rint(_col(v).cast("double") * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def epoch_millis(t: Column | str) -> Column:
    """Milliseconds from 1970-01-01 00:00 to a wall-clock timestamp read as UTC."""
    return F.timestamp_diff(
        "MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(t)
    )
