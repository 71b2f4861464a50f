"""Where jobs put what they write: under the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """A folder that the driver and all executors share.

    Jobs that land intermediate tables, stream checkpoints or datasets write below it, so that every
    executor sees them and a lost executor loses nothing.  It is the one that ``spark.checkpoint.dir``
    names; a session without the setting uses its warehouse, which is shared as well.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    d = d or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/hourlyframe/{job}/{uuid.uuid4().hex}"


def landed(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, replacing what is there, and read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def last_number(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The greatest n, below ``before`` if given, whose subfolder ``<name>=<n>`` was written in full."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    p = path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = [(st.getPath(), st.getPath().getName()) for st in fs.listStatus(p)]
    done = [int(name.split("=")[1]) for at, name in names if "=" in name and fs.exists(path(at, "_SUCCESS"))]
    return max((n for n in done if before is None or n < before), default=None)
