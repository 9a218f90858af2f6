"""File-tree jobs: inventories, audits, parsing of landed files, and landing a tree.

Each job takes a session and the folder holding the project's Parquet tables and reads
the source tree from its ``files`` table (one row per file or directory, bytes included)
and, for copy checks, the store's objects from ``landed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import first_segment
from ..functions.text import is_valid_utf8
from ..operators import archives as A
from ..operators import devices as DV
from ..operators import files as FL
from ..operators.delimited import infer_columns
from ..operators.parquettext import render_contents, render_stored
from ..operators.quotes import latest_per_key
from ..operators.render import report_line_no
from ..session import scratch_path
from ..sources.folders import walk_folder
from ..sources.tables import read_table, regular_files, spread
from ..streaming.micro_batches import path_exists
from . import ingest as IG


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "files")


def list_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every regular file with its byte length and modification time."""
    return FL.list_files(_files(spark, tables))


def list_directories(spark: SparkSession, tables: str) -> DataFrame:
    """Every descendant directory of the tree with its depth."""
    return FL.list_directories(_files(spark, tables))


def folder_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Storage use of every directory with everything below it."""
    return FL.folder_usage(_files(spark, tables))


def csv_schema(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The columns of each top-level folder's CSV files and a type that fits their values.

    Files without content or that aren't UTF-8 are left out and listed in
    ``output/left_out``.
    """
    out = output.rstrip("/") if output else scratch_path(spark, "csv_schema")
    files = regular_files(_files(spark, tables)).filter(F.col("path").endswith(".csv"))
    files = files.select(first_segment("path").alias("container"), "path", "content")
    valid = F.coalesce(is_valid_utf8("content"), F.lit(False))
    files.filter(~valid).select("path").write.mode("overwrite").parquet(f"{out}/left_out")
    return infer_columns(spread(files.filter(valid)))


def path_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Parent folder, base name and extension of every path."""
    return FL.path_parts(_files(spark, tables))


def route_by_extension(spark: SparkSession, tables: str) -> DataFrame:
    """Whether ingestion copies, expands or renders each file."""
    return FL.route_by_extension(_files(spark, tables))


def permission_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Paths whose permissions differ from those of their directory."""
    return FL.permission_drift(_files(spark, tables))


def landing_paths(spark: SparkSession, tables: str, root: str = "store:", folder: str = "data") -> DataFrame:
    """Destination path of every file below ``root/folder``."""
    return FL.landing_paths(_files(spark, tables), root, folder)


def unique_object_names(spark: SparkSession, tables: str, prefix: str = "upload-") -> DataFrame:
    """A rerun-stable, collision-resistant object name per file."""
    return FL.unique_object_names(_files(spark, tables), prefix)


def fixed_width_listing(spark: SparkSession, tables: str) -> DataFrame:
    """The tree inventory as fixed-width text lines."""
    return FL.fixed_width_listing(_files(spark, tables))


def decode_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-archive, non-Parquet file as UTF-8 text, invalid bytes flagged."""
    return FL.decode_text_files(_files(spark, tables))


def expand_zip_members(spark: SparkSession, tables: str) -> DataFrame:
    """Every member of every zip archive with its size and digest."""
    return A.expand_zip(_files(spark, tables))


def read_parquet_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every Parquet file of the tree as one price table, columns matched by name."""
    return A.read_parquet_files(_files(spark, tables))


def parquet_to_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each Parquet file rendered as an aligned text table under a ``.txt`` name.

    One row per text line: ``source_path``, ``target_path`` (the path plus ``.txt``),
    ``line_no`` (0 for the header, then the file's row order) and ``line``. Every column
    that a file has is shown, at full precision.
    """
    picked = regular_files(_files(spark, tables)).filter(F.col("path").endswith(".parquet"))
    lines = render_contents(spread(picked.select("path", "content")))
    return lines.select(
        F.col("path").alias("source_path"), F.concat(F.col("path"), F.lit(".txt")).alias("target_path"), (F.col("line_no") - 1).alias("line_no"), "line"
    )


def render_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write a text report of every Parquet file below ``folder`` and read the reports back.

    A report is the folder ``output/reports/report=<path>.txt``, whose part files in name order
    hold its lines; earlier reports are replaced. Files that can't be read are listed in
    ``output/unreadable``. Returns ``file`` (the Parquet file's path), ``line_no`` (1 for the
    header) and ``line``, as the reports hold them.
    """
    out = output.rstrip("/") if output else scratch_path(spark, "render_folder")
    entries = walk_folder(spark, folder).filter("kind = 'file'").filter(F.col("path").endswith(".parquet"))
    lines, unreadable = render_stored(entries, folder)
    unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")
    reports = lines.select(F.concat("path", F.lit(".txt")).alias("report"), "line_no", "line").sortWithinPartitions("report", "line_no")
    writer = reports.select("report", "line").write.mode("overwrite").option("lineSep", "\n")
    writer.option("partitionOverwriteMode", "static").partitionBy("report").text(f"{out}/reports")
    back = spark.read.schema("line string, report string").option("lineSep", "\n").text(f"{out}/reports")
    return back.select(F.regexp_replace("report", r"\.txt$", "").alias("file"), report_line_no().alias("line_no"), "line")


def read_device_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Device records landed as JSON Lines, typed."""
    return DV.read_device_jsonl(_files(spark, tables))


def read_device_tsv(spark: SparkSession, tables: str) -> DataFrame:
    """Device records landed as tab-separated text, typed."""
    return DV.read_device_tsv(_files(spark, tables))


def device_record_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the JSON Lines and tab-separated copies of each device file agree."""
    return DV.device_record_diff(_files(spark, tables))


def verify_copy(spark: SparkSession, tables: str) -> DataFrame:
    """Source tree against the store it was copied to, path by path, by bytes."""
    return FL.verify_copy(_files(spark, tables), read_table(spark, tables, "landed"))


def resume_copy(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """List the source files the store lacks or holds with other bytes, and rewrite them.

    The list is written to ``output/todo`` and the rewritten objects (source bytes and
    permissions) are added to ``output/rewritten``; only listed objects are written, never
    the whole store, and nothing is deleted. What earlier runs with the same ``output``
    rewrote counts as stored, so a second run lists nothing. Returns the list.
    """
    out = output.rstrip("/") if output else scratch_path(spark, "resume_copy")
    files, store = _files(spark, tables), read_table(spark, tables, "landed")
    if path_exists(spark, f"{out}/rewritten"):
        rewritten = latest_per_key(spark.read.parquet(f"{out}/rewritten"), keys=["path"], priority=["modified_at"])
        store = FL.patched_store(store, rewritten)
    FL.resume_copy(files, store).write.mode("overwrite").parquet(f"{out}/todo")
    todo = spark.read.parquet(f"{out}/todo")
    FL.rewrite_listed(files, todo).write.mode("append").parquet(f"{out}/rewritten")
    return todo


def ingest_folder(spark: SparkSession, tables: str, output: str | None = None, folder: str | None = None) -> DataFrame:
    """Land the whole tree in a store below ``output`` and return the checked manifest.

    The source is the ``files`` table or, when given, the real ``folder``.
    """
    store = output.rstrip("/") if output else scratch_path(spark, "ingest_folder")
    return IG.ingest_folder(spark, folder or _files(spark, tables), f"{store}/objects")


# --- the same results stated in SQL (DuckDB dialect, tables as views by name) -------

#: Every regular file with its byte length and modification time.
LIST_FILES_SQL = """
SELECT path, CAST(octet_length(content) AS BIGINT) AS n_bytes, modified_at
FROM files WHERE kind = 'file'
"""

#: Files below each directory.
FOLDER_USAGE_SQL = """
WITH sized AS (SELECT path, coalesce(octet_length(content), 0) AS size, modified_at FROM files WHERE kind = 'file'),
dirs AS (SELECT path FROM (__DIRS__))
SELECT d.path, count(f.path) AS n_files, CAST(coalesce(sum(f.size), 0) AS BIGINT) AS n_bytes, max(f.modified_at) AS last_modified,
       (array_agg(f.path ORDER BY f.size DESC, f.path) FILTER (f.path IS NOT NULL))[1] AS largest_path
FROM dirs d LEFT JOIN sized f ON starts_with(f.path, d.path || '/') GROUP BY d.path
"""

#: Directory rows and every proper prefix of a path, with their depth.
LIST_DIRECTORIES_SQL = """
WITH parts AS (SELECT path, kind, string_split(path, '/') AS seg FROM files)
SELECT DISTINCT path, CAST(len(string_split(path, '/')) AS INTEGER) AS depth
FROM (
  SELECT regexp_replace(path, '/+$', '') AS path FROM parts WHERE kind = 'dir'
  UNION ALL
  SELECT array_to_string(list_slice(seg, 1, i), '/') AS path
  FROM parts, LATERAL (SELECT unnest(range(1, len(seg))) AS i)
) WHERE path <> ''
"""

FOLDER_USAGE_SQL = FOLDER_USAGE_SQL.replace("__DIRS__", LIST_DIRECTORIES_SQL)

_BASE = "regexp_extract(path, '[^/]*$')"
_EXT = f"regexp_extract({_BASE}, '^\\.*[^.].*?(\\.[^.]*)$', 1)"

#: Parent folder, base name and extension of every path.
PATH_PARTS_SQL = f"""
SELECT path,
       CASE WHEN contains(path, '/') THEN regexp_extract(path, '^(.*)/[^/]*$', 1) ELSE '' END AS parent,
       {_BASE} AS name,
       {_EXT} AS extension
FROM files
"""

#: Ingestion's action per file, from its extension.
ROUTE_BY_EXTENSION_SQL = f"""
SELECT path, {_EXT} AS extension,
       CASE {_EXT} WHEN '.parquet' THEN 'render' WHEN '.zip' THEN 'expand' ELSE 'copy' END AS action
FROM files WHERE kind = 'file'
"""

#: Rows whose permissions differ, NULL-safe, from those of their directory.
PERMISSION_DRIFT_SQL = """
SELECT f.path, f.permissions, d.permissions AS expected
FROM files f
JOIN files d
  ON d.kind = 'dir'
 AND d.path = CASE WHEN contains(f.path, '/') THEN regexp_extract(f.path, '^(.*)/[^/]*$', 1) ELSE '' END
WHERE f.permissions IS DISTINCT FROM d.permissions
"""

#: Destination path of every file below store:/data.
LANDING_PATHS_SQL = "SELECT path, 'store:/data/' || path AS target FROM files WHERE kind = 'file'"

#: Prefix, 16 hex digits of SHA-256 of the path, and the extension.
UNIQUE_OBJECT_NAMES_SQL = f"""
SELECT path, 'upload-' || substr(sha256(path), 1, 16) || {_EXT} AS object_name
FROM files WHERE kind = 'file'
"""

#: Path, kind, owner and UTC time, each padded with spaces to 60, 6, 14 and 19 characters.
FIXED_WIDTH_LISTING_SQL = """
WITH v AS (
  SELECT path, kind, owner,
         strftime(timezone('UTC', modified_at), '%Y-%m-%d %H:%M:%S') AS ts
  FROM files
)
SELECT path,
       coalesce(path, '') || repeat(' ', greatest(0, 60 - length(coalesce(path, ''))))
    || coalesce(kind, '') || repeat(' ', greatest(0, 6 - length(coalesce(kind, ''))))
    || coalesce(owner, '') || repeat(' ', greatest(0, 14 - length(coalesce(owner, ''))))
    || coalesce(ts, '') || repeat(' ', greatest(0, 19 - length(coalesce(ts, '')))) AS line
FROM v
"""

#: Source files against stored objects, path by path.
VERIFY_COPY_SQL = """
SELECT coalesce(s.path, t.path) AS path,
       CASE WHEN t.path IS NULL THEN 'missing'
            WHEN s.path IS NULL THEN 'extra'
            WHEN s.content IS NOT DISTINCT FROM t.content THEN 'equal'
            ELSE 'different' END AS status,
       CAST(octet_length(s.content) AS BIGINT) AS source_bytes,
       CAST(octet_length(t.content) AS BIGINT) AS target_bytes
FROM (SELECT path, content FROM files WHERE kind = 'file') s
FULL OUTER JOIN (SELECT path, content FROM landed) t ON s.path = t.path
"""

#: Source files the store lacks or holds with other bytes.
RESUME_COPY_SQL = """
SELECT s.path,
       CASE WHEN t.path IS NULL THEN 'missing' ELSE 'different' END AS reason,
       CAST(octet_length(s.content) AS BIGINT) AS n_bytes
FROM (SELECT path, content FROM files WHERE kind = 'file') s
LEFT JOIN landed t ON s.path = t.path
WHERE t.path IS NULL OR s.content IS DISTINCT FROM t.content
"""
