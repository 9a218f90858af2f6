"""Landing a source tree in a store, and repairing an earlier copy.

``ingest_folder`` routes each file by extension: zip archives are expanded (one object
per member, unsafe names refused), Parquet files are rendered as aligned text under a
``.txt`` name, everything else is copied byte for byte. Objects keep their relative paths,
so namesakes in different folders never collide, and nothing is written into the source.
Every object is read back and its digest compared with what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.files import resume_copy
from ..session import scratch_path
from ..sinks.landing import land_files, planned_targets
from ..sinks.objects import read_back, read_objects, write_objects
from ..sources.folders import walk_folder
from ..sources.tables import regular_files, spread

MANIFEST_COLUMNS = [
    "source_path",
    "member",
    "action",
    "target_path",
    "source_bytes",
    "source_sha256",
    "verified",
]


def duplicate_targets(targets: DataFrame) -> DataFrame:
    """Target paths that two items would share."""
    return targets.groupBy("target_path").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def land_tree(
    spark: SparkSession,
    files: DataFrame,
    output: str,
    mode: str = "overwrite",
    manifest_path: str | None = None,
    taken: DataFrame | None = None,
    root: str | None = None,
) -> DataFrame:
    """Land ``files`` below ``output``, read every object back, and return the manifest.

    ``files`` are rows of a file table or, with ``root``, paths below that folder. Fails
    before writing anything if two items share a target, or if a target is among ``taken``
    (``target_path`` of objects landed earlier). What was written is recorded as a table
    before it is read back, so every object is written once. The manifest is stored at
    ``manifest_path``, replacing it, else below the checkpoint folder.
    """
    files = spread(files)
    targets = planned_targets(files, root)
    clash = duplicate_targets(targets).limit(1).collect()
    if clash:
        raise ValueError(f"two items share the target {clash[0]['target_path']!r}")
    if taken is not None:
        again = targets.join(taken, "target_path", "left_semi").limit(1).collect()
        if again:
            raise ValueError(f"target {again[0]['target_path']!r} was landed by an earlier item")
    record = scratch_path(spark, "landed")
    land_files(files, output, mode, root).write.parquet(record)
    landed = spark.read.parquet(record)
    stored = read_back(spread(landed.filter("written_sha256 IS NOT NULL").select("target_path")), output)
    equal = (F.col("written_sha256") == F.col("stored_sha256")) & (F.col("written_bytes") == F.col("stored_bytes"))
    manifest = landed.join(stored, "target_path", "left").withColumn("verified", F.coalesce(equal, F.lit(False)))
    location = manifest_path or scratch_path(spark, "manifest")
    manifest.select(*MANIFEST_COLUMNS).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def ingest_folder(spark: SparkSession, files: DataFrame | str, output: str, mode: str = "overwrite") -> DataFrame:
    """Land a whole tree under ``output`` and return the checked manifest.

    ``files`` is a file table or the URI of a real folder, whose files are read where they
    lie. One manifest row per copied file, rendered Parquet file and zip member (a refused
    member has action ``rejected`` and no target). Fails when the tree is empty.
    """
    root = files if isinstance(files, str) else None
    entries = walk_folder(spark, root) if root else files
    if entries.isEmpty():
        raise FileNotFoundError("the source tree has no entries")
    return land_tree(spark, regular_files(entries), output, mode, root=root)


def repair_copy(spark: SparkSession, files: DataFrame, output: str, target: DataFrame | None = None) -> DataFrame:
    """Rewrite the source files that the store at ``output`` lacks or holds with other
    bytes, and return the list that was rewritten (as :func:`resume_copy` gives it).

    ``target`` is the store's current objects (``path``, ``content``); by default they
    are read from ``output``. Objects only the store holds are left alone.
    """
    if target is None:
        paths = regular_files(files).select("path")
        present = read_back(paths.withColumnRenamed("path", "target_path"), output).filter(
            F.col("stored_sha256").isNotNull()
        )
        target = read_objects(present.select(F.col("target_path").alias("path")), output)
    todo = resume_copy(files, target)
    location = scratch_path(spark, "resume")
    todo.write.parquet(location)
    todo = spark.read.parquet(location)
    items = todo.join(regular_files(files).select("path", "content"), "path").select(
        F.col("path").alias("target_path"), "content"
    )
    written = write_objects(items, output, "overwrite")
    written.write.parquet(location + "-written")
    return todo
