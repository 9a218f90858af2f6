"""The product catalog: loading its CSV exports and querying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import regular_files
from . import delimited as D

#: Columns of a catalog export, all read as text.
CATALOG_COLUMNS = {"ProductID": "string", "ProductName": "string", "Category": "string", "ListPrice": "string"}


def catalog_files(files: DataFrame, folder: str = "catalog") -> DataFrame:
    """The ``.csv`` files below a ``catalog`` folder."""
    return regular_files(files).filter(D.under_folder("path", folder) & F.col("path").endswith(".csv"))


def load_catalog_csv(files: DataFrame, folder: str = "catalog") -> DataFrame:
    """Every data line of the catalog CSVs, every value text as written (quotes removed)."""
    return D.parse_records(catalog_files(files, folder), CATALOG_COLUMNS)


#: Name and price of the products in one category; the category is a bound parameter.
CATEGORY_SQL = "SELECT ProductName, ListPrice FROM IDENTIFIER(:table) WHERE Category = :category"


def category_products(spark: SparkSession, table: str, category: str) -> DataFrame:
    """Run :data:`CATEGORY_SQL` against catalog table ``table``."""
    return spark.sql(CATEGORY_SQL, args={"table": table, "category": category})


def filter_category(products: DataFrame, category: str) -> DataFrame:
    """Name and list price of the products whose Category equals ``category`` exactly."""
    return products.filter(F.col("Category") == F.lit(category)).select("ProductName", "ListPrice")
