"""One price history from every price file of a tree, whatever its format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import delimited as D
from ..operators import pricefiles as PF
from ..operators.archives import member_lines, read_or_report
from ..operators.quotes import latest_per_key
from ..operators.relational import is_small, lookup_enrich
from ..session import scratch_path
from ..sources.folders import read_folder
from ..sources.tables import read_table, regular_files, spread

_PRICES = {"Date": "date", "Open": "double", "Close": "double", "company_name": "string"}
_COLUMNS = ["path", "member", "position", *_PRICES]


def _unread(rows: DataFrame, missing: str, reason: str) -> DataFrame:
    return rows.filter(F.col(missing).isNull()).select("path", F.lit(reason).alias("reason"))


def price_rows(spark: SparkSession, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(price rows of loose CSVs, CSVs in zip archives and Parquet files; unreadable files).

    Archives and Parquet files are opened once and what they hold is stored, for it feeds both.
    """
    loose, _ = PF.split_mergeable(PF.candidate_files(files))
    loose = PF.parse_price_files(loose).withColumn("member", F.lit(None).cast("string")).withColumn("position", F.col("line_no").cast("long"))

    path = scratch_path(spark, "history-members")
    member_lines(files).write.parquet(path)
    members = spark.read.parquet(path)
    lines = members.select(
        "path", "member", F.col("line_no").cast("long").alias("position"), D.header_names("first_line").alias("header"),
        F.regexp_replace(F.col("line").cast("string"), r"\r?\n$|\r$", "").alias("line"),
    ).filter(F.array_contains("header", F.lit("company_name")) & (F.col("line") != ""))
    zipped = D.typed_records(lines, "header", _PRICES, keep=("path", "member", "position"))

    path = scratch_path(spark, "history-parquet")
    parquet = regular_files(files).filter(F.col("path").endswith(".parquet"))
    read_or_report(spread(parquet.select("path", "content"))).write.parquet(path)
    stored = spark.read.parquet(path)
    columnar = stored.filter("row_index IS NOT NULL").select(
        "path", F.lit(None).cast("string").alias("member"), F.col("row_index").alias("position"), *_PRICES
    )
    missing = _unread(PF.selected_paths(files), "content", "no content")
    unreadable = _unread(members, "member", "unreadable archive").unionByName(_unread(stored, "row_index", "unreadable Parquet file"))
    rows = loose.select(*_COLUMNS).unionByName(zipped.select(*_COLUMNS)).unionByName(columnar)
    return rows, unreadable.unionByName(missing)


def price_history(spark: SparkSession, tables: str, output: str | None = None, folder: str | None = None) -> DataFrame:
    """One row per company and day from all price files, the newest file winning.

    Of several rows the one from the file with the latest ``modified_at`` counts, then the
    greatest path, member and position. Rows without a date or company are left out. The
    history replaces ``output/history``; files and archives that can't be read are listed in
    ``output/unreadable``. The source is the ``files`` table or, when given, the real
    ``folder``.
    """
    out = output.rstrip("/") if output else scratch_path(spark, "price_history")
    files = read_folder(spark, folder) if folder else read_table(spark, tables, "files")
    rows, unreadable = price_rows(spark, files)
    unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")

    times = regular_files(files).select("path", "modified_at")
    if is_small(times):
        times = F.broadcast(times)
    dated = rows.filter("Date IS NOT NULL AND company_name IS NOT NULL").join(times, "path")
    current = latest_per_key(dated, priority=("modified_at", "path", "member", "position"))
    found = lookup_enrich(current, "company_name", read_table(spark, tables, "companies"), "stock_name")
    found.select("company_name", "Date", "Open", "Close", "stock_name", "path", "member").write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
