"""Price jobs: consolidating delivered CSVs, keeping landed quotes current, and the
per-ticker analytics and reports read from the stocks table.

Every job takes a session and the folder holding the project's Parquet tables
(``<tables>/<name>.parquet``) and returns a DataFrame. Jobs that write (CSV outputs,
persistent tables, reports) write below ``output`` when given, else below a fresh folder
in the session's checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.prices import percent_change
from ..operators import pricefiles as PF
from ..operators import quotes as Q
from ..operators import timeseries as TS
from ..operators.relational import filter_series, lookup_enrich
from ..operators.render import render_table, report_line_no
from ..session import scratch_path
from ..sinks.tables import write_csv, write_text_report
from ..sources.folders import read_folder
from ..sources.readers import scan_csv
from ..sources.tables import read_table

#: Date range and ticker of the analytics' standard run, both ends included.
REPORT_START = _dt.date(2017, 1, 3)
REPORT_END = _dt.date(2017, 8, 5)
REPORT_TICKER = "HCY"
WINDOW_SIZE = 5

MERGED_SCHEMA = T.StructType(
    [
        T.StructField("container", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("stock_name", T.StringType()),
    ]
)


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output.rstrip("/") if output else scratch_path(spark, name)


# --- consolidation of delivered price CSVs ------------------------------------------


def merge_input_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every file of the tree with its container, name and whether a merge reads it."""
    return PF.merge_input_files(read_table(spark, tables, "files"))


def price_file_headers(spark: SparkSession, tables: str) -> DataFrame:
    """Header check of every candidate price CSV before a merge."""
    return PF.price_file_headers(read_table(spark, tables, "files"))


def merge_price_files(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    containers: list[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Consolidate the price CSVs of each container into one CSV with a ticker column.

    Writes ``output/merged`` partitioned by container (one CSV dataset per container,
    replacing the previous one) and ``output/rejected`` (selected files whose header
    lacks ``company_name``). ``containers`` names the containers that must be merged;
    one without a selected file is an error. By default every container holding a
    selected file is merged, and a tree with none is an error. The source is the ``files``
    table or, when given, the real ``folder``. Returns the merged rows read back from the
    CSV output.
    """
    files = read_folder(spark, folder, suffix=".csv") if folder else read_table(spark, tables, "files")
    out = _out(spark, output, "merge_price_files")
    # Parsed once and kept (spilling to disk when large) for the check and both outputs.
    candidates = PF.candidate_files(files)
    if containers is not None:
        candidates = candidates.filter(F.col("container").isin(sorted(set(containers))))
    candidates = candidates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if containers is None:
            if not candidates.limit(1).collect():
                raise ValueError("no selected price file to merge")
        else:
            # At most one row per container the caller named.
            present = {r["container"] for r in candidates.select("container").distinct().collect()}
            if not containers:
                raise ValueError("no selected price file to merge")
            lacking = sorted(set(containers) - present)
            if lacking:
                raise ValueError(f"containers with no selected price file: {lacking}")
        merged, rejected = PF.merge_price_rows(candidates, read_table(spark, tables, "companies"))
        rejected.write.mode("overwrite").parquet(f"{out}/rejected")
        # Containers that are gone leave a full merge; those not named stay as they are.
        replace = "static" if containers is None else "dynamic"
        write_csv(merged, f"{out}/merged", partition_by=["container"], replace=replace)
    finally:
        candidates.unpersist()
    back = scan_csv(spark, f"{out}/merged", schema=MERGED_SCHEMA)
    return back.select(*[f.name for f in MERGED_SCHEMA.fields])


# --- landed quotes ------------------------------------------------------------------


def enrich_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Every landed quote row with its ticker by exact company-name lookup."""
    quotes = read_table(spark, tables, "quotes")
    return lookup_enrich(quotes, "company_name", read_table(spark, tables, "companies"), "stock_name")


def unmapped_companies(spark: SparkSession, tables: str) -> DataFrame:
    """Company names the exact lookup misses, with counts and a likely ticker."""
    return Q.unmapped_names(read_table(spark, tables, "quotes"), read_table(spark, tables, "companies"))


def dedupe_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """One copy of each distinct landed quote row."""
    return Q.dedupe_rows(read_table(spark, tables, "quotes"))


def current_quotes(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Upsert the landed quotes into a persistent current-row table and return it.

    The table lives at ``output/current`` and rows with a NULL key go to
    ``output/quarantine``. Running again with new landings rewrites only the hash
    buckets holding changed keys.
    """
    out = _out(spark, output, "current_quotes")
    batch = read_table(spark, tables, "quotes").select(
        "company_name", "Date", "Open", "Close", "loaded_at", "file_path", "line_no"
    )
    _, rejected = Q.split_valid_keys(batch)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    table = Q.upsert_latest(spark, batch, f"{out}/current")
    return table.select("company_name", "Date", "Open", "Close", "loaded_at", "file_path", "line_no")


def current_stock_rows(quotes: DataFrame, companies: DataFrame) -> DataFrame:
    """Current quote per (company_name, Date) with its ticker (NULL on a miss)."""
    current = Q.current_quotes(quotes)
    enriched = lookup_enrich(current, "company_name", companies, "stock_name")
    return enriched.select("Date", "Open", "Close", "company_name", "stock_name")


def build_stocks_table(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the stocks table from the current landed quotes and return it.

    ``output/stocks`` is replaced on every run, so a rerun gives the same table; rows
    left out for a NULL Date or company_name are written with their reason to
    ``output/quarantine``.
    """
    out = _out(spark, output, "build_stocks_table")
    quotes = read_table(spark, tables, "quotes")
    _, rejected = Q.split_valid_keys(quotes)
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = current_stock_rows(quotes, read_table(spark, tables, "companies"))
    rows.write.mode("overwrite").parquet(f"{out}/stocks")
    return spark.read.parquet(f"{out}/stocks")


def quote_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Company days whose closing price was revised between landings, with the first and
    the current value: what a re-send changed, before the current table is trusted."""
    return Q.price_revisions(read_table(spark, tables, "quotes"))


def late_quote_files(spark: SparkSession, tables: str, max_lag_days: int = 30) -> DataFrame:
    """Deliveries landed more than ``max_lag_days`` after their last trading day."""
    return Q.late_deliveries(read_table(spark, tables, "quotes"), max_lag_days)


# --- analytics on the stocks table ---------------------------------------------------


def daily_return(spark: SparkSession, tables: str) -> DataFrame:
    """Open-to-close return in percent per row, every ticker, standard date range."""
    stocks = read_table(spark, tables, "stocks")
    return TS.daily_return(stocks, None, REPORT_START, REPORT_END)


def ticker_daily_return(spark: SparkSession, tables: str, ticker: str = REPORT_TICKER) -> DataFrame:
    """Open-to-close return in percent per row of one ticker: ``Date, daily_return_rate``."""
    stocks = read_table(spark, tables, "stocks")
    return TS.daily_return(stocks, ticker, REPORT_START, REPORT_END)


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Six-row moving average of Open per ticker over the standard date range."""
    stocks = read_table(spark, tables, "stocks")
    return TS.moving_average(stocks, None, REPORT_START, REPORT_END, WINDOW_SIZE)


def ticker_moving_average(spark: SparkSession, tables: str, ticker: str = REPORT_TICKER) -> DataFrame:
    """Six-row moving average of Open for one ticker: ``Date, Open, moving_average``."""
    stocks = read_table(spark, tables, "stocks")
    return TS.moving_average(stocks, ticker, REPORT_START, REPORT_END, WINDOW_SIZE)


def stock_report(
    spark: SparkSession, tables: str, output: str | None = None, ticker: str = REPORT_TICKER
) -> DataFrame:
    """Daily returns and moving averages of one ticker, published as two text reports.

    The ticker's rows are filtered once and both measures are computed over the same
    rows and order; the result is written once as a table and both reports are rendered
    from it: ``output/result1`` (Date, daily_return_rate) and ``output/result2`` (Date,
    Open, moving_average), each replacing an earlier report. Returns the rows the
    reports hold.
    """
    out = _out(spark, output, "stock_report")
    stocks = read_table(spark, tables, "stocks")
    rows = filter_series(stocks, "stock_name", ticker, "Date", REPORT_START, REPORT_END)
    rows = rows.withColumn("daily_return_rate", percent_change("Open", "Close"))
    order = ["Date", "Open", "Close"]
    both = TS.rolling_mean(rows, "stock_name", order, "Open", WINDOW_SIZE)
    both.select("Date", "Open", "Close", "daily_return_rate", "moving_average").write.mode(
        "overwrite"
    ).parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_text_report(stored, f"{out}/result1", ["Date", "daily_return_rate"], order_by=order)
    write_text_report(stored, f"{out}/result2", ["Date", "Open", "moving_average"], order_by=order)
    return stored.select("Date", "Open", "daily_return_rate", "moving_average")


def stock_report_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Publish the two reports of :func:`stock_report` and read them back line by line."""
    out = _out(spark, output, "stock_report")
    stock_report(spark, tables, out)
    reports = [spark.read.text(f"{out}/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line")) for name in ("result1", "result2")]
    return reports[0].unionByName(reports[1]).select("report", report_line_no().cast("int").alias("line_no"), "line")


def current_quote_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Six-row moving average of Open per mapped company on the current quotes."""
    quotes = read_table(spark, tables, "quotes")
    companies = read_table(spark, tables, "companies")
    current = Q.current_quotes(quotes)
    mapped = lookup_enrich(current, "company_name", companies, "stock_name").filter(
        F.col("stock_name").isNotNull()
    )
    rows = filter_series(mapped, "company_name", None, "Date", REPORT_START, REPORT_END)
    avg = TS.rolling_mean(rows, "company_name", ["Date"], "Open", WINDOW_SIZE)
    return avg.select("company_name", "stock_name", "Date", "Open", "moving_average")


def render_text_table(spark: SparkSession, tables: str) -> DataFrame:
    """The stocks table as one aligned text report, one row per line.

    Columns: ``is_header``, the sort keys (stock_name, Date, Open, Close, company_name)
    and ``line``; ordering by ``sort_keys`` prints the report, header first. Widths come
    from one aggregate pass and are joined back, so no row is gathered anywhere.
    """
    stocks = read_table(spark, tables, "stocks")
    lines = render_table(stocks, ["Date", "Open", "Close", "company_name", "stock_name"], order_by=RENDER_ORDER)
    return lines.select((F.col("__rank") == 0).alias("is_header"), *RENDER_ORDER, "line")


#: Sort keys of the rendered stocks report.
RENDER_ORDER = ["stock_name", "Date", "Open", "Close", "company_name"]


# --- the same results stated in SQL (DuckDB dialect, tables as views by name) -------

#: Every quote row with the ticker of its exact company-name match, NULL on a miss.
ENRICH_QUOTES_SQL = """
SELECT q.file_path, q.line_no, q."Date", q."Open", q."Close", q.company_name, q.loaded_at,
       c.stock_name
FROM quotes q LEFT JOIN companies c ON q.company_name = c.company_name
"""

#: Distinct quote rows.
DEDUPE_QUOTES_SQL = "SELECT DISTINCT * FROM quotes"

#: Latest landing per (company_name, Date).
CURRENT_QUOTES_SQL = """
SELECT company_name, "Date", "Open", "Close", loaded_at, file_path, line_no
FROM (
  SELECT *, row_number() OVER (PARTITION BY company_name, "Date"
                               ORDER BY loaded_at DESC, file_path DESC, line_no DESC) AS rn
  FROM quotes WHERE company_name IS NOT NULL AND "Date" IS NOT NULL
) WHERE rn = 1
"""

#: The stocks table built from the current quotes.
BUILD_STOCKS_TABLE_SQL = f"""
SELECT cq."Date", cq."Open", cq."Close", cq.company_name, c.stock_name
FROM ({CURRENT_QUOTES_SQL}) cq LEFT JOIN companies c ON cq.company_name = c.company_name
"""

#: Company names the exact lookup misses, with the ticker a trimmed, upper-cased
#: spelling would find.
UNMAPPED_COMPANIES_SQL = r"""
SELECT u.company_name, u.n_rows, u.n_files, c.stock_name AS candidate
FROM (
  SELECT company_name, count(*) AS n_rows, count(DISTINCT file_path) AS n_files
  FROM quotes q
  WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_name = q.company_name)
  GROUP BY company_name
) u
LEFT JOIN companies c
  ON upper(regexp_replace(u.company_name, '^\s+|\s+$', '', 'g')) = c.company_name
"""

#: Deliveries landed more than 30 days after their last trading day.
LATE_QUOTE_FILES_SQL = """
SELECT file_path, loaded_at, n_rows, last_date,
       CAST(date_diff('day', last_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days
FROM (
  SELECT file_path, loaded_at, count(*) AS n_rows, max("Date") AS last_date
  FROM quotes GROUP BY file_path, loaded_at
)
WHERE last_date IS NOT NULL
  AND date_diff('day', last_date, CAST(timezone('UTC', loaded_at) AS DATE)) > 30
"""

_RETURN = """CASE WHEN "Open" <> 0 THEN ("Close" - "Open") / "Open" * 100 END"""
_RANGE = """"Date" BETWEEN DATE '2017-01-03' AND DATE '2017-08-05'"""
_SIX_ROWS = """avg("Open") OVER (PARTITION BY stock_name
                   ORDER BY "Date", "Open" NULLS FIRST, "Close" NULLS FIRST
                   ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"""

#: Open-to-close return in percent, every ticker, standard range.
DAILY_RETURN_SQL = f"""
SELECT stock_name, "Date", "Open", "Close", {_RETURN} AS daily_return_rate
FROM stocks WHERE stock_name IS NOT NULL AND {_RANGE}
"""

#: Open-to-close return in percent of HCY, standard range.
TICKER_DAILY_RETURN_SQL = f"""
SELECT "Date", {_RETURN} AS daily_return_rate
FROM stocks WHERE stock_name = 'HCY' AND {_RANGE}
"""

#: Six-row moving average of Open per ticker, standard range.
MOVING_AVERAGE_SQL = f"""
SELECT stock_name, "Date", "Open", {_SIX_ROWS} AS moving_average
FROM stocks WHERE stock_name IS NOT NULL AND {_RANGE}
"""

#: Six-row moving average of Open of HCY, standard range.
TICKER_MOVING_AVERAGE_SQL = f"""
SELECT "Date", "Open", {_SIX_ROWS} AS moving_average
FROM stocks WHERE stock_name = 'HCY' AND {_RANGE}
"""

#: Both measures of HCY over the same rows: what the two reports hold.
STOCK_REPORT_SQL = f"""
SELECT "Date", "Open", {_RETURN} AS daily_return_rate, {_SIX_ROWS} AS moving_average
FROM stocks WHERE stock_name = 'HCY' AND {_RANGE}
"""

#: Six-row moving average of Open per mapped company over its current quotes.
CURRENT_QUOTE_MOVING_AVERAGE_SQL = f"""
SELECT cq.company_name, c.stock_name, cq."Date", cq."Open",
       avg(cq."Open") OVER (PARTITION BY cq.company_name ORDER BY cq."Date"
                            ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_average
FROM ({CURRENT_QUOTES_SQL}) cq JOIN companies c ON cq.company_name = c.company_name
WHERE cq."Date" BETWEEN DATE '2017-01-03' AND DATE '2017-08-05'
"""

#: Every file with its container, name and whether a merge reads it.
MERGE_INPUT_FILES_SQL = """
SELECT path, split_part(path, '/', 1) AS container,
       substr(path, length(split_part(path, '/', 1)) + 2) AS name,
       (substr(path, length(split_part(path, '/', 1)) + 2) LIKE '%.csv'
        AND NOT starts_with(substr(path, length(split_part(path, '/', 1)) + 2), 'merged_data')) AS selected
FROM files WHERE kind = 'file'
"""

#: Company days whose Close differs between landings, first and current value.
QUOTE_REVISIONS_SQL = """
WITH landings AS (
  SELECT DISTINCT company_name, "Date", "Close", loaded_at, file_path, line_no
  FROM quotes WHERE company_name IS NOT NULL AND "Date" IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY company_name, "Date" ORDER BY loaded_at, file_path, line_no) AS first_rank,
    row_number() OVER (PARTITION BY company_name, "Date"
                       ORDER BY loaded_at DESC, file_path DESC, line_no DESC) AS last_rank
  FROM landings
)
SELECT company_name, "Date", count(DISTINCT row(loaded_at, file_path)) AS n_landings,
       count(DISTINCT "Close") AS n_closes,
       max(CASE WHEN first_rank = 1 THEN "Close" END) AS first_close,
       max(CASE WHEN last_rank = 1 THEN "Close" END) AS current_close
FROM ranked GROUP BY company_name, "Date" HAVING count(DISTINCT "Close") + max(CASE WHEN "Close" IS NULL THEN 1 ELSE 0 END) > 1
"""
