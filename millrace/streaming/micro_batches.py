"""Streaming sources over stored tables and idempotent micro-batch sinks.

A continuous job reads a table as it grows (new Parquet files arriving in its folder),
keeps its progress in a checkpoint folder, and writes each micro-batch so that a replay
of the same batch after a failure replaces what the first attempt wrote instead of
adding to it. Together with the checkpoint this gives exactly-once results across stops,
restarts and lost executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    return _status(spark, path) is not None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The Parquet table ``name`` under ``folder`` read as a stream of arriving files.

    A table stored as a folder (``<folder>/<name>.parquet/``) streams every file that
    lands in it; a table stored as one file is picked out of ``folder`` by name. The
    schema is taken from the stored table, so the stream needs no inference.
    """
    location = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(location).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output below ``root``; a replay overwrites it."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    query_name: str | None = None,
) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    With ``handler`` each micro-batch goes to ``foreachBatch``; otherwise the rows are
    appended to the Parquet folder ``path`` through Spark's file sink, whose commit log
    makes the append exactly-once. Running again with the same checkpoint resumes where
    the last run stopped.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    if handler is not None:
        query: StreamingQuery = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").outputMode("append").option("path", path).start()
    query.awaitTermination()
