"""File-tree and price-file jobs against plain-Python versions of the same work."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest

from millrace.plans import catalog, prices, tree

from . import brute
from .conftest import _norm, assert_same_rows, data_dir, rows_of

SCALES = ["odd", "sf0.001"]


def counted(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_price_file_headers(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(prices.price_file_headers(spark, folder)), counted(brute.headers(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_merge_price_files(spark, scale, scratch_dir):
    folder = data_dir(scale)
    first = rows_of(prices.merge_price_files(spark, folder, output=scratch_dir))
    assert_same_rows(first, counted(brute.merged_prices(folder)))
    # Files whose header lacks company_name are listed, not merged.
    rejected = {r["path"] for r in spark.read.parquet(f"{scratch_dir}/rejected").collect()}
    expected = {p for p, _, _, ok, _ in brute.headers(folder) if not ok}
    assert rejected == expected
    # One CSV folder per container, and a rerun gives the same rows.
    assert rows_of(prices.merge_price_files(spark, folder, output=scratch_dir)) == first


def test_merge_fails_for_a_container_without_files(spark, scratch_dir):
    with pytest.raises(ValueError):
        prices.merge_price_files(spark, data_dir("odd"), output=scratch_dir, containers=["no-such-folder"])


@pytest.mark.parametrize("scale", SCALES)
def test_expand_zip_members(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.expand_zip_members(spark, folder)), counted(brute.zip_members(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_decode_text_files(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.decode_text_files(spark, folder)), counted(brute.decoded_texts(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_read_parquet_files(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.read_parquet_files(spark, folder)), counted(brute.parquet_rows(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_read_device_jsonl(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.read_device_jsonl(spark, folder)), counted(brute.device_json(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_read_device_tsv(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.read_device_tsv(spark, folder)), counted(brute.device_tsv(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_load_catalog_csv(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(catalog.load_catalog_csv(spark, folder)), counted(brute.catalog_rows(folder)))


def test_explore_catalog(spark):
    folder = data_dir("sf0.001")
    expected = counted(
        (name, price) for _, _, _, name, category, price in brute.catalog_rows(folder) if category == "Gravel Bikes"
    )
    assert_same_rows(rows_of(catalog.explore_catalog(spark, folder)), expected)


def test_explore_catalog_refuses_an_existing_table(spark):
    folder = data_dir("odd")
    catalog.explore_catalog(spark, folder, database="default")
    with pytest.raises(Exception):
        catalog.explore_catalog(spark, folder, database="default")


@pytest.mark.parametrize("scale", SCALES)
def test_parquet_to_text(spark, scale):
    folder = data_dir(scale)
    lines = tree.parquet_to_text(spark, folder).collect()
    per_file = Counter(r["source_path"] for r in lines)
    expected = Counter(p for p, *_ in brute.parquet_rows(folder))
    for path in {p for p, *_ in brute.parquet_rows(folder)}:
        assert per_file[path] == expected[path] + 1
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r["source_path"], []).append(r)
    for path, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        assert rows[0]["line_no"] == 0 and "Date" in rows[0]["line"] and "Open" in rows[0]["line"]
        assert rows[0]["target_path"] == path + ".txt"
        assert len({len(r["line"]) for r in rows}) == 1, "columns are aligned"


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_folder_lands_every_item(spark, scale, scratch_dir):
    folder = data_dir(scale)
    manifest = tree.ingest_folder(spark, folder, output=scratch_dir).collect()
    store = Path(scratch_dir) / "objects"
    sources = brute.regular(folder)
    # One row per plain file or Parquet file, one per non-directory zip member.
    members = [m for m in brute.zip_members(folder) if m[2] is not True]
    plain = [r for r in sources if not r["path"].endswith(".zip")]
    assert len(manifest) == len(plain) + len(members)
    for row in manifest:
        if row["action"] in ("copy", "render") and row["source_sha256"] is None:
            # A file whose bytes are unknown is listed but cannot be landed.
            assert not row["verified"] and not (store / row["target_path"]).exists()
        elif row["action"] == "copy":
            data = (store / row["target_path"]).read_bytes()
            assert hashlib.sha256(data).hexdigest() == row["source_sha256"]
            assert row["verified"]
        elif row["action"] == "expand":
            data = (store / row["target_path"]).read_bytes()
            assert hashlib.sha256(data).hexdigest() == row["source_sha256"]
        elif row["action"] == "render":
            assert row["target_path"] == row["source_path"] + ".txt"
            assert "Open" in (store / row["target_path"]).read_text(encoding="utf-8").splitlines()[0]
        else:
            assert row["action"] == "rejected" and row["target_path"] is None
    assert not any(str(p).startswith(folder) for p in store.rglob("*"))


def test_csv_keeps_line_breaks_and_texts_like_the_null_marker(spark, scratch_dir):
    # Made up for this test: names that CSV readers tend to change.
    names = ["a\nb", "a\r\nb", "a\rb", "\\N", "\\\\N", "", " x ", None, '"', "a,\"b\"\n", "\n", "\\", "é\u2028"]
    rows = [(i, name, name, None) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, "ProductID long, ProductName string, Category string, ListPrice decimal(19,4)")
    table.write.parquet(f"{scratch_dir}/products.parquet")
    assert sorted(map(tuple, catalog.products_csv_round_trip(spark, scratch_dir).collect())) == rows


def _plain_csv_schema(folder):
    columns = {}
    for row in brute.regular(folder):
        try:
            lines = brute.physical_lines(row["content"]) if row["path"].endswith(".csv") and row["content"] is not None else []
        except UnicodeDecodeError:
            continue
        header = brute.fields(lines[0]) if lines else []
        container = row["path"].split("/")[0]
        for name in set(header):
            columns.setdefault((container, name), [0, []])[0] += 1
        for line in filter(None, lines[1:]):
            found = brute.fields(line)
            for i, name in enumerate(header):
                columns[container, name][1].append(found[i] if i < len(found) else "")

    def whole(v):
        return bool(re.fullmatch("-?[0-9]+", v)) and -(2**63) <= int(v) < 2**63

    def number(v):
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v))

    def day(v):
        return brute.as_date(v) is not None

    for (container, name), (n_files, values) in columns.items():
        given = [v for v in values if v]
        kinds = [k for k, fits in (("bigint", whole), ("double", number), ("date", day), ("string", lambda v: True)) if all(map(fits, given))]
        n_text = sum(not (whole(v) or number(v) or day(v)) for v in given)
        yield container, name, kinds[0] if given else None, n_files, len(given), len(values) - len(given), n_text


@pytest.mark.parametrize("scale", SCALES)
def test_csv_schema(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.csv_schema(spark, folder)), counted(_plain_csv_schema(folder)))
