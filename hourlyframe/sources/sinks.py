"""Dataset writers: CSV and JSON Lines folders, and the export option.

Each writer replaces earlier output at its path (``mode("overwrite")``) and
goes through Spark's commit protocol, so a rerun after a failure leaves one
complete copy, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StructType, TimestampNTZType

from hourlyframe.functions.columns import epoch_millis
from hourlyframe.operators.rollups import rollup

FORMATS = ("csv", "json")
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_DATE_FORMAT = "yyyy-MM-dd"


def _nan_as_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV folder with a header line; null and NaN become empty fields.

    Hourly times are written 'yyyy-MM-dd HH:mm:ss', dates 'yyyy-MM-dd'.
    """
    (_nan_as_null(df).write.mode("overwrite")
     .option("header", True)
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .option("dateFormat", CSV_DATE_FORMAT)
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def json_ready(df: DataFrame) -> DataFrame:
    """Wall-clock timestamps as epoch milliseconds read as UTC."""
    cols = [epoch_millis(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampNTZType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines folder: one object per row, every column present, nulls explicit; NaN becomes null."""
    (json_ready(_nan_as_null(df)).write.mode("overwrite")
     .option("ignoreNullFields", False)
     .option("dateFormat", CSV_DATE_FORMAT)
     .json(path))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def text_schema(df: DataFrame, fmt: str) -> StructType:
    """The schema a written dataset reads back with.

    CSV keeps times and dates as their text; JSON has times as epoch
    milliseconds and dates as text.
    """
    fields = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, TimestampNTZType):
            t = "string" if fmt == "csv" else "bigint"
        elif isinstance(t, DateType):
            t = "string"
        else:
            t = t.simpleString()
        fields.append(f"`{f.name}` {t}")
    return StructType.fromDDL(", ".join(fields))


def export(df: DataFrame, path: str, daily: bool = False, fmt: str = "csv",
           keys=("request_id",), time_col: str = "time") -> StructType:
    """Optionally replace a series by its daily summary, then write it.

    An unknown format fails before anything is computed or written.  Returns
    the schema to read the written dataset back with.
    """
    if fmt not in FORMATS:
        raise ValueError(f"no writer for {fmt!r}; choose one of {', '.join(FORMATS)}")
    if daily:
        df = rollup(df, "daily_summary", keys=keys, time_col=time_col)
    if fmt == "csv":
        write_csv(df, path)
    else:
        write_json(df, path)
    return text_schema(df, fmt)
