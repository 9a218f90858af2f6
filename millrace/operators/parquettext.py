"""Parquet files of any schema as aligned text, a batch of rows at a time.

Columns come from each file alone. Cells are written at full precision, padded and joined with
Arrow's own string functions, so a task holds one batch of rows, whatever the file's size.

A line starts with the row's number, from 0, left-aligned and blank in the header; each column
follows, right-aligned behind two spaces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.objects import filesystem
from ..sources.tables import spread

# Functions run on executors are shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 1 << 16
#: What opening or reading a broken Parquet file may raise.
BROKEN = (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError)


def _one_line(texts: pa.Array) -> pa.Array:
    for raw, shown in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        texts = pc.replace_substring(texts, raw, shown)
    return texts


def _number(value: float | None) -> str:
    """The fewest digits that read back equal, without an exponent."""
    if value is None or value != value:
        return "NaN"
    text = repr(value)
    if "e" in text:
        text = format(Decimal(text), "f")
        text = text if "." in text else text + ".0"
    return text


def cells(column: pa.Array) -> pa.Array:
    """A column's values as text; a missing double reads NaN, another missing value None."""
    kind = column.type
    if pa.types.is_floating(kind):
        values = column.to_pylist() if pa.types.is_float64(kind) else [float(str(v)) for v in column.to_numpy(zero_copy_only=False)]
        return pa.array([_number(v) for v in values], pa.string())
    if pa.types.is_dictionary(kind):
        return cells(column.dictionary_decode())
    if pa.types.is_string(kind) or pa.types.is_large_string(kind):
        texts = _one_line(column)
    elif pa.types.is_binary(kind) or pa.types.is_large_binary(kind):
        texts = pa.array([None if v is None else v.hex() for v in column.to_pylist()], pa.string())
    elif pa.types.is_nested(kind) or pa.types.is_decimal(kind) or pa.types.is_time(kind) or pa.types.is_duration(kind):
        show = (lambda v: format(v, "f")) if pa.types.is_decimal(kind) else str
        texts = _one_line(pa.array([None if v is None else show(v) for v in column.to_pylist()], pa.string()))
    else:
        texts = pc.cast(column, pa.string())
    return pc.fill_null(pc.cast(texts, pa.string()), "None")


def _batches(file: pq.ParquetFile, group: int | None) -> Iterator[pa.RecordBatch]:
    return file.iter_batches(BATCH_ROWS, row_groups=None if group is None else [group])


def column_widths(file: pq.ParquetFile, group: int | None = None) -> list[int]:
    """The widest cell of each column, in code points; headers don't count yet."""
    widths = [0] * len(file.schema_arrow)
    for batch in _batches(file, group):
        widths = [max(w, pc.max(pc.utf8_length(cells(c))).as_py() or 0) for w, c in zip(widths, batch.columns, strict=True)]
    return widths


def file_lines(
    file: pq.ParquetFile, widths: list[int], n_rows: int, group: int | None = None, first_row: int = 0
) -> Iterator[tuple[int, pa.Array]]:
    """(number of the first line, lines) piece by piece; line 1 is the header, given with row 0."""
    names = _one_line(pa.array([f.name for f in file.schema_arrow], pa.string()))
    widths = [max(w, n) for w, n in zip(widths, pc.utf8_length(names).to_pylist(), strict=True)]
    front = len(str(n_rows - 1)) if n_rows else 0
    if first_row == 0 and not group:
        header = [name.rjust(w) for name, w in zip(names.to_pylist(), widths, strict=True)]
        yield 1, pa.array(["  ".join([" " * front, *header])], pa.string())
    for batch in _batches(file, group):
        if not batch.num_rows:
            continue
        numbers = pc.utf8_rpad(pa.array(range(first_row, first_row + batch.num_rows)).cast(pa.string()), front)
        shown = [pc.utf8_lpad(cells(c), w) for c, w in zip(batch.columns, widths, strict=True)]
        yield first_row + 2, pc.binary_join_element_wise(numbers, *shown, "  ")
        first_row += batch.num_rows


def whole_file_lines(handle) -> Iterator[tuple[int, pa.Array]]:
    """All lines of one open Parquet file, read twice: for the widths, then for the text."""
    file = pq.ParquetFile(handle)
    yield from file_lines(file, column_widths(file), file.metadata.num_rows)


LINE_SCHEMA = "path string, line_no long, line string"


def _lines_of(path: str, pieces: Iterator[tuple[int, pa.Array]]) -> Iterator[pa.RecordBatch]:
    for number, lines in pieces:
        n = len(lines)
        yield pa.RecordBatch.from_arrays(
            [pa.array([path] * n, pa.string()), pa.array(range(number, number + n), pa.int64()), lines], ["path", "line_no", "line"]
        )


def _render_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            content = batch.column("content")[i]
            if not content.is_valid:
                continue
            try:
                yield from _lines_of(batch.column("path")[i].as_py(), whole_file_lines(pa.BufferReader(content.as_buffer())))
            except BROKEN:
                # Not a readable Parquet file: it has no text.
                continue


def render_contents(parquet_files: DataFrame) -> DataFrame:
    """Text lines (path, line_no, line) of Parquet files held as bytes (path, content)."""
    return parquet_files.select("path", "content").mapInArrow(_render_contents, LINE_SCHEMA)


def _row_groups(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    fs, base = filesystem(root)
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            try:
                with fs.open_input_file(f"{base.rstrip('/')}/{path}") as handle:
                    found = pq.ParquetFile(handle).metadata
                    sizes = [found.row_group(i).num_rows for i in range(found.num_row_groups)] or [0]
            except BROKEN:
                rows.append((path, None, None, None))
                continue
            rows += [(path, i if found.num_row_groups else None, sum(sizes[:i]), found.num_rows) for i in range(len(sizes))]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["path", "group", "first_row", "n_rows"])


def _measure(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    fs, base = filesystem(root)
    for batch in batches:
        for path, group in zip(batch.column("path").to_pylist(), batch.column("group").to_pylist(), strict=True):
            with fs.open_input_file(f"{base.rstrip('/')}/{path}") as handle:
                widths = column_widths(pq.ParquetFile(handle), group)
            n = len(widths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * n, pa.string()), pa.array(range(n), pa.int32()), pa.array(widths, pa.int32())], ["path", "at", "width"]
            )


def _render_groups(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    fs, base = filesystem(root)
    for batch in batches:
        for row in batch.to_pylist():
            with fs.open_input_file(f"{base.rstrip('/')}/{row['path']}") as handle:
                pieces = file_lines(pq.ParquetFile(handle), row["widths"] or [], row["n_rows"], row["group"], row["first_row"])
                yield from _lines_of(row["path"], pieces)


def render_stored(paths: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Text lines (path, line_no, line) of the Parquet files ``root/path``, and unreadable files.

    Every row group is a task of its own, first to measure its columns, then to write its
    lines, so one large file is spread over the cluster.
    """
    groups = spread(paths.select("path")).mapInArrow(
        lambda it: _row_groups(it, root), "path string, group int, first_row long, n_rows long"
    )
    readable = groups.filter("n_rows IS NOT NULL")
    tasks = max(paths.sparkSession.sparkContext.defaultParallelism, int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = readable.repartition(tasks, "path", "group")
    widths = dealt.mapInArrow(lambda it: _measure(it, root), "path string, at int, width int")
    widest = widths.groupBy("path", "at").agg(F.max("width").alias("width")).groupBy("path").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "width"))), lambda x: x["width"]).alias("widths")
    )
    ready = readable.join(widest, "path", "left").select("path", "group", "first_row", "n_rows", "widths")
    # Tasks take the groups in order, so part files written from them follow one another.
    lines = ready.repartitionByRange(tasks, "path", "first_row").sortWithinPartitions("path", "first_row").mapInArrow(lambda it: _render_groups(it, root), LINE_SCHEMA)
    return lines, groups.filter("n_rows IS NULL").select("path")
