"""Catalog jobs: CSV round trips, loading catalog exports, and querying the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as C
from ..operators.relational import preview
from ..session import scratch_path
from ..sinks.tables import save_table, write_csv
from ..sources.readers import scan_csv
from ..sources.tables import read_table

#: The category the standard catalog query selects.
DEFAULT_CATEGORY = "Gravel Bikes"


def products_csv_round_trip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the catalog as CSV with a header (replacing earlier output) and read it back
    with the same column types. Names may hold line breaks."""
    products = read_table(spark, tables, "products")
    out = output.rstrip("/") if output else scratch_path(spark, "products_csv")
    write_csv(products, out)
    return scan_csv(spark, out, schema=products.schema, multiLine="true")


def load_catalog_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Every data line of the tree's catalog CSVs, all values text."""
    return C.load_catalog_csv(read_table(spark, tables, "files"))


def explore_catalog(
    spark: SparkSession, tables: str, category: str = DEFAULT_CATEGORY, database: str | None = None
) -> DataFrame:
    """Save the loaded catalog rows as table ``products`` and select one category in SQL.

    The table is created in ``database`` (by default a fresh database stored below the
    checkpoint folder); saving fails if ``products`` already exists there. The category
    is a bound parameter of the query, never spliced into its text.
    """
    rows = C.load_catalog_csv(read_table(spark, tables, "files"))
    if database is None:
        database = f"catalog_{uuid.uuid4().hex[:12]}"
        location = scratch_path(spark, "catalog")
        spark.sql("CREATE DATABASE IDENTIFIER(:db) LOCATION :loc", args={"db": database, "loc": location})
    table = f"{database}.products"
    save_table(rows.select("ProductID", "ProductName", "Category", "ListPrice"), table, mode="error")
    return C.category_products(spark, table, category)


def catalog_category_query(spark: SparkSession, tables: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Name and list price of the products in one category."""
    return C.filter_category(read_table(spark, tables, "products"), category)


def catalog_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n`` products with the smallest ids: a repeatable preview (a top-n sort)."""
    return preview(read_table(spark, tables, "products"), n, order_by=[F.col("ProductID")])


# --- the same results stated in SQL (DuckDB dialect, tables as views by name) -------

#: The catalog read back after the CSV round trip is the catalog itself.
PRODUCTS_CSV_ROUND_TRIP_SQL = "SELECT ProductID, ProductName, Category, ListPrice FROM products"

#: Name and price of the products in the standard category.
CATALOG_CATEGORY_QUERY_SQL = "SELECT ProductName, ListPrice FROM products WHERE Category = 'Gravel Bikes'"

#: The twenty products with the smallest ids.
CATALOG_PREVIEW_SQL = "SELECT * FROM products ORDER BY ProductID LIMIT 20"
