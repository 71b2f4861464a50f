"""Tables kept current by streaming queries.

Two shapes cover every stream here:

* **Stateful aggregation, update mode.**  The stream is aggregated per key
  (latest document per request, latest attempt per group, partial
  statistics per day or month) with no watermark, so rows that arrive late
  for any past key still count.  Spark keeps the per-key aggregate in its
  checkpointed state store and emits, each micro-batch, the full current
  aggregate of every key the batch touched; the sink appends those rows to
  the table's change log (``changelog.py``), which supersedes the key's
  earlier rows.  A replayed batch rewrites its own log entry.
* **Landed rows, recomputed keys.**  Where a key's result depends on rows
  of several streams (alignment) or on a superseding attempt (exploded
  payloads), each micro-batch lands its raw rows under its batch id and
  recomputes only the keys it touched, appending them to the change log.

Every write costs the size of its micro-batch, never of the whole table.

Every query starts with ``trigger(availableNow=True)`` by default: it takes
what has landed, in as many micro-batches as the source limits allow, and
stops; rerunning it with the same checkpoint picks up only new files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlyframe.plans import changelog


def read_stream(spark: SparkSession, path: str, schema: str,
                files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder of files, or a single file, as a stream with a declared schema.

    A file source watches a folder; a single file is streamed by watching
    its folder with a filter on its name.
    """
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return r.parquet(path)


def run(query_writer, checkpoint: str, available_now: bool = True) -> None:
    """Start a configured ``writeStream`` and wait for it when it is bounded."""
    w = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def keep_keys_current(stream: DataFrame, table: str, keys: Sequence[str], checkpoint: str,
                      finish: Callable[[DataFrame], DataFrame] = lambda df: df,
                      available_now: bool = True) -> None:
    """Sink an updating aggregation: each emitted key supersedes its earlier rows.

    ``stream`` must be an aggregation keyed by ``keys``; ``finish`` turns the
    emitted aggregate rows into table rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        changelog.append_batch(table, finish(batch), keys, batch_id)

    run(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


def append_once(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> None:
    """Append a stream to a Parquet folder with the file sink (exactly once)."""
    run(stream.writeStream.outputMode("append").format("parquet").option("path", path),
        checkpoint, available_now)
