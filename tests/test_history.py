"""The price history against a plain version over the same files."""

from __future__ import annotations

import io
import zipfile

import pytest

from millrace.plans import history

from . import brute
from .conftest import data_dir


def plain_rows(folder):
    """(path, member, position, Date, Open, Close, company_name) of every price line."""
    for _, path, number, date, open_, _, _, close, _, company, _ in brute.merged_prices(folder):
        yield path, "", number, date, open_, close, company
    for path, index, date, open_, close, company, _ in brute.parquet_rows(folder):
        yield path, "", index, date, open_, close, company
    content = {r["path"]: r["content"] for r in brute.regular(folder)}
    for path, member, _, _, _, safe in brute.zip_members(folder):
        if not safe or not member.endswith(".csv") or member.startswith("merged_data"):
            continue
        with zipfile.ZipFile(io.BytesIO(content[path])) as archive:
            lines = brute.physical_lines(archive.read(member))
        header = brute.fields(lines[0]) if lines else []
        if "company_name" not in header:
            continue
        for number, line in enumerate(lines[1:], start=2):
            row = dict(zip(header, brute.fields(line))) if line else {}
            yield (path, member, number, brute.as_date(row.get("Date")), brute.as_double(row.get("Open")),
                   brute.as_double(row.get("Close")), row.get("company_name") or None)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_price_history(spark, scale, scratch_dir):
    folder = data_dir(scale)
    times = {r["path"]: r["modified_at"] for r in brute.regular(folder)}
    tickers = {c["company_name"]: c["stock_name"] for c in brute.table(folder, "companies")}
    best = {}
    for path, member, position, date, open_, close, company in plain_rows(folder):
        if date is None or company is None:
            continue
        rank = (times[path], path, member, position)
        if (company, date) not in best or rank > best[company, date][0]:
            best[company, date] = rank, (open_, close, tickers.get(company), path, member or None)
    for _ in range(2):
        got = history.price_history(spark, folder, output=scratch_dir).collect()
        assert len(got) == len(best)
        assert {(r.company_name, r.Date): tuple(r[2:]) for r in got} == {k: v for k, (_, v) in best.items()}
    assert {r.member is None for r in got} == {True, False}


def test_unreadable_files_are_listed(spark, scratch_dir):
    # Made up for this test: a broken archive and Parquet file beside one good line.
    files = [("a/x.zip", b"PK"), ("a/x.parquet", b"no"), ("a/x.csv", None), ("a/y.csv", b"Date,company_name,Open\r\n2020-01-02,Me,1.5")]
    rows = spark.createDataFrame([(p, "file", c) for p, c in files], "path string, kind string, content binary")
    found, unreadable = history.price_rows(spark, rows)
    assert [(r.path, r.Open, r.Close) for r in found.collect()] == [("a/y.csv", 1.5, None)]
    assert {r.path for r in unreadable.collect()} == {"a/x.zip", "a/x.parquet", "a/x.csv"}
