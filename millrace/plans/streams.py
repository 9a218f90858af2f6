"""Continuous versions of the price and ingestion jobs.

Each job reads its source table as a stream of arriving files, processes what is there,
and stops; calling it again with the same ``output`` resumes from the saved progress in
``output/_checkpoint`` and picks up only what arrived since. Micro-batches are written so
that a replay after a failure overwrites its own earlier attempt, and every job's final
result equals its one-off counterpart over the whole table, whatever the arrival order
or batch sizes.

Every job returns its output table read back, with the columns of the one-off job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import pricefiles as PF
from ..operators import quotes as Q
from ..operators.relational import lookup_enrich
from ..session import scratch_path
from ..sources.tables import read_table, regular_files
from ..streaming.micro_batches import batch_folder, path_exists, run_until_caught_up, stream_table
from . import ingest as IG
from .prices import MERGED_SCHEMA

QUOTE_COLUMNS = ["company_name", "Date", "Open", "Close", "loaded_at", "file_path", "line_no"]

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_path", T.StringType()),
        T.StructField("source_bytes", T.LongType()),
        T.StructField("source_sha256", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output.rstrip("/") if output else scratch_path(spark, name)


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every micro-batch written below ``root`` as one table of ``schema``'s columns;
    empty before the first batch."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*[f.name for f in schema.fields])


def stream_enrich_quotes(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Quote rows with their ticker, appended to ``output/rows`` as they arrive.

    A stream-static left join against the company lookup (broadcast when proven
    small); Spark's file sink commits each batch once, so a restart neither loses nor
    repeats rows.
    """
    out = _out(spark, output, "stream_enrich_quotes")
    quotes = stream_table(spark, tables, "quotes", max_files_per_trigger)
    companies = read_table(spark, tables, "companies")
    enriched = lookup_enrich(quotes, "company_name", companies, "stock_name")
    run_until_caught_up(enriched, f"{out}/_checkpoint", path=f"{out}/rows")
    schema = read_table(spark, tables, "quotes").schema.add("stock_name", "string")
    return _read_batches(spark, f"{out}/rows", schema)


def stream_current_quotes(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Current row per (company_name, Date), upserted from each micro-batch of quotes.

    Each batch is reduced to its latest row per key and merged into the bucketed table
    ``output/current``; only buckets the batch touches are rewritten. Keeping the
    greatest (loaded_at, file_path, line_no) is order-free and idempotent, so late rows
    of any delay land correctly and a replayed batch changes nothing. Rows with a NULL
    key part go to ``output/quarantine`` with their reason.
    """
    out = _out(spark, output, "stream_current_quotes")
    quotes = stream_table(spark, tables, "quotes", max_files_per_trigger).select(*QUOTE_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _, rejected = Q.split_valid_keys(batch)
        rejected.write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
        Q.upsert_latest(spark, batch, f"{out}/current")

    run_until_caught_up(quotes, f"{out}/_checkpoint", handler=upsert)
    schema = read_table(spark, tables, "quotes").select(*QUOTE_COLUMNS).schema
    return _read_batches(spark, f"{out}/current", schema)


def stream_merge_price_files(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merged price rows of each selected CSV, appended per micro-batch as files arrive.

    A file row is merged once: the stream drops repeated paths against its saved state
    (only paths are kept there, never contents). Each batch's rows go to
    ``output/merged/batch_id=N`` and its rejected files (no ``company_name`` column) to
    ``output/rejected/batch_id=N``; a replayed batch overwrites its own folders.
    """
    out = _out(spark, output, "stream_merge_price_files")
    files = stream_table(spark, tables, "files", max_files_per_trigger).dropDuplicates(["path"])
    companies = read_table(spark, tables, "companies")

    def merge(batch: DataFrame, batch_id: int) -> None:
        candidates = PF.candidate_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merged, rejected = PF.merge_price_rows(candidates, companies)
            rejected.write.mode("overwrite").parquet(batch_folder(f"{out}/rejected", batch_id))
            merged.write.mode("overwrite").parquet(batch_folder(f"{out}/merged", batch_id))
        finally:
            candidates.unpersist()

    run_until_caught_up(files, f"{out}/_checkpoint", handler=merge)
    return _read_batches(spark, f"{out}/merged", MERGED_SCHEMA)


def stream_ingest_folder(
    spark: SparkSession, tables: str, output: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land files below ``output/objects`` as their rows arrive, with the one-off manifest.

    Each source path is landed once (repeated rows are dropped against the stream's
    state). A batch fails before writing if one of its targets is already taken by an
    earlier batch or by another item of the batch. Manifest rows go to
    ``output/manifest/batch_id=N``; a replayed batch rewrites the same objects and
    replaces its manifest folder.
    """
    out = _out(spark, output, "stream_ingest_folder")
    files = stream_table(spark, tables, "files", max_files_per_trigger).dropDuplicates(["path"])
    manifest_root = f"{out}/manifest"

    def land(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several jobs; keep it rather than re-running the stream's plan.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            taken = None
            if path_exists(spark, manifest_root):
                # A first batch that broke off may have left a folder without any file.
                schema = T.StructType([*MANIFEST_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
                earlier = spark.read.schema(schema).parquet(manifest_root).filter(F.col("batch_id") != batch_id)
                taken = earlier.filter(F.col("target_path").isNotNull()).select("target_path")
            IG.land_tree(
                spark,
                regular_files(batch),
                f"{out}/objects",
                manifest_path=batch_folder(manifest_root, batch_id),
                taken=taken,
            )
        finally:
            batch.unpersist()

    run_until_caught_up(files, f"{out}/_checkpoint", handler=land)
    return _read_batches(spark, manifest_root, MANIFEST_SCHEMA)
