"""Continuous jobs fed in several arrivals, with a stop between them, against the one-off
jobs over the whole table."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.plans import prices, streams, tree

from .conftest import assert_same_rows, data_dir, rows_of


def _arrivals(source: str, name: str, target: Path, n_parts: int, seed: int = 7, repeat: int = 0):
    """Split table ``name`` into shuffled parts; optionally re-send ``repeat`` rows."""
    rows = pq.read_table(str(Path(source) / f"{name}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = rows.take(pa.array(order))
    size = -(-rows.num_rows // n_parts)
    parts = [shuffled.slice(i * size, size) for i in range(n_parts)]
    if repeat:
        parts.append(shuffled.slice(0, repeat))
    return parts


def _land(folder: Path, name: str, part: pa.Table, index: int) -> None:
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(part, str(table_dir / f"part-{index:05d}.parquet"))


def _tables(scratch: str, source: str, static: list[str]) -> Path:
    folder = Path(scratch) / "tables"
    folder.mkdir()
    for name in static:
        shutil.copy(Path(source) / f"{name}.parquet", folder / f"{name}.parquet")
    return folder


def test_enrich_quotes_resumes_without_loss_or_repeat(spark, scratch_dir):
    source = data_dir("odd")
    folder = _tables(scratch_dir, source, ["companies"])
    parts = _arrivals(source, "quotes", folder, 3)
    out = f"{scratch_dir}/out"
    _land(folder, "quotes", parts[0], 0)
    streams.stream_enrich_quotes(spark, str(folder), output=out).count()
    for i, part in enumerate(parts[1:], start=1):
        _land(folder, "quotes", part, i)
    got = streams.stream_enrich_quotes(spark, str(folder), output=out)
    assert_same_rows(rows_of(got), rows_of(prices.enrich_quotes(spark, source)))


def test_current_quotes_any_order_and_late_rows(spark, scratch_dir):
    source = data_dir("odd")
    folder = _tables(scratch_dir, source, [])
    parts = _arrivals(source, "quotes", folder, 4, seed=11, repeat=50)
    out = f"{scratch_dir}/out"
    for i, part in enumerate(parts):
        _land(folder, "quotes", part, i)
        got = streams.stream_current_quotes(spark, str(folder), output=out, max_files_per_trigger=1)
    expected = rows_of(prices.current_quotes(spark, source, output=f"{scratch_dir}/batch"))
    assert_same_rows(rows_of(got), expected)


def test_merge_price_files_merges_each_file_once(spark, scratch_dir):
    source = data_dir("odd")
    folder = _tables(scratch_dir, source, ["companies"])
    parts = _arrivals(source, "files", folder, 3, seed=3, repeat=20)
    out = f"{scratch_dir}/out"
    for i, part in enumerate(parts):
        _land(folder, "files", part, i)
        got = streams.stream_merge_price_files(spark, str(folder), output=out)
    expected = rows_of(prices.merge_price_files(spark, source, output=f"{scratch_dir}/batch"))
    assert_same_rows(rows_of(got), expected)


def test_ingest_folder_lands_each_item_once(spark, scratch_dir):
    source = data_dir("odd")
    folder = _tables(scratch_dir, source, [])
    parts = _arrivals(source, "files", folder, 2, seed=5, repeat=10)
    out = f"{scratch_dir}/out"
    for i, part in enumerate(parts):
        _land(folder, "files", part, i)
        got = streams.stream_ingest_folder(spark, str(folder), output=out, max_files_per_trigger=1)
    expected = rows_of(tree.ingest_folder(spark, source, output=f"{scratch_dir}/batch"))
    assert_same_rows(rows_of(got), expected)
