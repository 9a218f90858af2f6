"""Reading the project's tables and file trees.

A *file table* has one row per file or directory: ``path`` (relative, ``/``-separated),
``kind`` (``file`` or ``dir``), ``content`` (bytes, NULL for directories),
``modified_at``, ``permissions`` and ``owner``. Every file job in this package works on
such a table, so a tree can come from an object-store listing, a walk of a folder or a
table that was stored earlier, and the jobs stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def regular_files(files: DataFrame) -> DataFrame:
    """The ``file`` rows of a file table (directories dropped)."""
    return files.filter(F.col("kind") == F.lit("file"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    A file table stored in few row groups arrives in few partitions, and per-file work
    (parsing, hashing, archive expansion) would then run in few tasks. Such input is
    redistributed round-robin; input that already has enough partitions is returned as
    it is, so a large table is never shuffled for this.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
