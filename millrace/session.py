"""Session helpers: configuration the jobs rely on and a shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE coalesces small shuffles, splits skewed join
#: partitions and turns joins into broadcasts when a side proves small at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "millrace", **conf) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs write their persistent tables and lineage cuts below it, so it must be storage
    that every executor sees. When neither is set, a folder below the SQL warehouse is
    used and registered as the checkpoint folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory:
            # Unset: fall back to a folder in the warehouse, which a cluster keeps on
            # shared storage as well.
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            directory = f"{warehouse}/_millrace_checkpoints"
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"
