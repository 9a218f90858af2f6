"""Zip archives and Parquet files held as bytes in a file table.

Spark has no reader for a zip archive or for Parquet bytes in a column, so these two
steps run Python on the executors (``mapInPandas``): each task opens the archives or
Parquet files of its own rows with the standard library or pyarrow. Work is spread by
Spark's partitioning of the file rows; nothing passes through the driver, and the memory
a task needs is bounded by the largest file it holds.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import regular_files, spread

# Functions run on executors are shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("is_dir", T.BooleanType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("safe", T.BooleanType()),
    ]
)

#: What reading a damaged or unsupported archive may raise.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    ValueError,
    NotImplementedError,
    RuntimeError,
)


def member_is_safe(name: str) -> bool:
    """False for an absolute member name or one with a ``..`` segment."""
    return not name.startswith("/") and ".." not in name.split("/")


def _digest_member(zf, info) -> tuple[int, str]:
    digest, size = hashlib.sha256(), 0
    with zf.open(info) as stream:
        while chunk := stream.read(1 << 20):
            digest.update(chunk)
            size += len(chunk)
    return size, digest.hexdigest()


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in MEMBER_SCHEMA.fields]
    for batch in batches:
        out = []
        for archive, content in zip(batch["path"], batch["content"]):
            if content is None:
                out.append((archive, None, None, None, None, None))
                continue
            try:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                    rows = []
                    for info in zf.infolist():
                        is_dir = info.filename.endswith("/")
                        safe = member_is_safe(info.filename)
                        size, sha = _digest_member(zf, info)
                        rows.append((archive, info.filename, is_dir, size, sha, safe))
                out.extend(rows)
            except UNREADABLE:
                out.append((archive, None, None, None, None, None))
        yield pd.DataFrame(out, columns=cols)


def zip_archives(files: DataFrame) -> DataFrame:
    """The ``.zip`` files of a file table (case-sensitive)."""
    return spread(regular_files(files).filter(F.col("path").endswith(".zip")).select("path", "content"))


def expand_zip(files: DataFrame) -> DataFrame:
    """One row per central-directory entry of every archive, one level deep.

    ``n_bytes`` and ``sha256`` describe the uncompressed bytes; ``safe`` is false for an
    absolute name or a ``..`` segment. An archive that cannot be read gives one row with
    NULL member and measures. Members are streamed, whatever their size.
    """
    return zip_archives(files).mapInPandas(_expand, MEMBER_SCHEMA)


#: Lines given at once when archives are read line by line.
LINES = 20_000
MEMBER_LINE_SCHEMA = "path string, member string, first_line binary, line_no int, line binary"


def _member_lines(batches: Iterator[pd.DataFrame], suffix: str, skip_prefix: str) -> Iterator[pd.DataFrame]:
    cols = ["path", "member", "first_line", "line_no", "line"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content or b""))
                # A damaged archive gives no lines at all, so all of it is read before.
                for info in archive.infolist():
                    _digest_member(archive, info)
            except UNREADABLE:
                yield pd.DataFrame([(path, None, None, None, None)], columns=cols)
                continue
            for info in archive.infolist():
                name = info.filename
                if not (name.endswith(suffix) and member_is_safe(name)) or name.startswith(skip_prefix):
                    continue
                with archive.open(info) as stream:
                    first = stream.readline()
                    rows = []
                    for number, line in enumerate(stream, start=2):
                        rows.append((path, name, first, number, line))
                        if len(rows) == LINES:
                            yield pd.DataFrame(rows, columns=cols)
                            rows = []
                    yield pd.DataFrame(rows, columns=cols)


def member_lines(files: DataFrame, suffix: str = ".csv", skip_prefix: str = "merged_data") -> DataFrame:
    """Lines after the first of every safe archive member with such a name, and that first line.

    Lines keep their line ends. An archive that cannot be read gives one row with NULL member.
    Members are streamed, so they may be of any size.
    """
    return zip_archives(files).mapInPandas(lambda it: _member_lines(it, suffix, skip_prefix), MEMBER_LINE_SCHEMA)


#: The price columns that Parquet deliveries hold, matched by name.
PARQUET_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("Volume", T.LongType()),
    ]
)


def _arrow_type(dtype: T.DataType):
    import pyarrow as pa

    return {
        "date": pa.date32(),
        "double": pa.float64(),
        "string": pa.string(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "timestamp": pa.timestamp("us", tz="UTC"),
        "boolean": pa.bool_(),
    }[dtype.simpleString()]


def _read_parquet(batches, schema: T.StructType):
    import pyarrow as pa
    import pyarrow.parquet as pq

    targets = [(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    names = ["path", "row_index", *[n for n, _ in targets]]
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                if content is None:
                    raise OSError("no content")
                table = pq.read_table(pa.BufferReader(content))
                n = table.num_rows
                arrays = [pa.array([path] * n, pa.string()), pa.array(range(n), pa.int64())]
                for name, atype in targets:
                    if name in table.column_names:
                        arrays.append(pa.concat_arrays(table.column(name).cast(atype).chunks or [pa.nulls(0, atype)]))
                    else:
                        arrays.append(pa.nulls(n, atype))
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                # Not a readable Parquet file of these types: one row without an index says so.
                arrays = [pa.array([path]), pa.nulls(1, pa.int64()), *(pa.nulls(1, atype) for _, atype in targets)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)


def read_or_report(parquet_files: DataFrame, schema: T.StructType = PARQUET_PRICE_SCHEMA) -> DataFrame:
    """As :func:`read_parquet_contents`, with one row of NULL ``row_index`` per unreadable file."""
    out = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("row_index", T.LongType()), *schema.fields]
    )
    return parquet_files.select("path", "content").mapInArrow(lambda it: _read_parquet(it, schema), out)


def read_parquet_contents(parquet_files: DataFrame, schema: T.StructType = PARQUET_PRICE_SCHEMA) -> DataFrame:
    """Rows of Parquet files held as bytes (``path``, ``content``), columns matched by name.

    ``row_index`` is the 0-based position in its file; a column a file lacks is NULL.
    """
    return read_or_report(parquet_files, schema).filter("row_index IS NOT NULL")


def read_parquet_files(files: DataFrame, schema: T.StructType = PARQUET_PRICE_SCHEMA) -> DataFrame:
    """Every ``.parquet`` file of a file table as one table of ``schema`` columns."""
    picked = regular_files(files).filter(F.col("path").endswith(".parquet")).select("path", "content")
    return read_parquet_contents(spread(picked), schema)
