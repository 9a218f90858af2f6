"""Operators on small hand-built inputs, odd rows included."""

from __future__ import annotations

import datetime as _dt
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import types as T

from millrace.functions import paths as P
from millrace.operators.relational import lookup_enrich, union_by_name

from .conftest import _norm

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("stock_name", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
    ]
)


def _random_series(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for ticker in ["AAA", "BBB", "CCC"]:
        day = _dt.date(2016, 11, 20) + _dt.timedelta(days=rng.randint(0, 40))
        for _ in range(rng.randint(0, 120)):
            day += _dt.timedelta(days=rng.choice([0, 1, 1, 1, 3, 20]))
            price = rng.choice([None, 0.0, round(rng.uniform(1, 100), 2), 5.0])
            close = rng.choice([None, round(rng.uniform(1, 100), 2)])
            rows.append((ticker, day, price, close))
            if rng.random() < 0.05:
                rows.append((ticker, day, price, close))  # a repeated row
    rows.append((None, _dt.date(2017, 2, 1), 1.0, 2.0))
    return rows


def _brute_moving_average(rows, start, end, window):
    df = pd.DataFrame(rows, columns=["stock_name", "Date", "Open", "Close"])
    df = df[df.stock_name.notna() & (df.Date >= start) & (df.Date <= end)]
    out = []
    for ticker, group in df.groupby("stock_name"):
        group = group.sort_values(["Date", "Open", "Close"], na_position="first", kind="stable")
        values = group.Open.tolist()
        for i, (date, value) in enumerate(zip(group.Date, values)):
            frame = [v for v in values[max(0, i - window): i + 1] if v is not None and not pd.isna(v)]
            avg = sum(frame) / len(frame) if frame else None
            out.append((ticker, date, None if pd.isna(value) else value, avg))
    return Counter(tuple(_norm(v) for v in r) for r in out)


@pytest.mark.parametrize(
    "path,parent,name,ext",
    [
        ("a/b/c.txt", "a/b", "c.txt", ".txt"),
        ("top.csv", "", "top.csv", ".csv"),
        ("d/.hidden_3", "d", ".hidden_3", ""),
        ("d/a.tar.gz", "d", "a.tar.gz", ".gz"),
        ("d/..x.y", "d", "..x.y", ".y"),
        ("d/noext", "d", "noext", ""),
        ("d/A.CSV", "d", "A.CSV", ".CSV"),
        ("d/trailing.", "d", "trailing.", "."),
        ("d/sp ace é.txt", "d", "sp ace é.txt", ".txt"),
    ],
)
def test_path_parts(spark, path, parent, name, ext):
    row = spark.createDataFrame([(path,)], "path string").select(
        P.parent("path"), P.base_name("path"), P.extension("path")
    ).first()
    assert tuple(row) == (parent, name, ext)


def test_lookup_is_exact_and_keeps_misses(spark):
    quotes = spark.createDataFrame(
        [("HALCYRA",), ("halcyra",), ("HALCYRA ",), (None,), ("HALCYRA",)], "company_name string"
    )
    companies = spark.createDataFrame([("HALCYRA", "HCY")], "company_name string, stock_name string")
    got = [r["stock_name"] for r in lookup_enrich(quotes, "company_name", companies, "stock_name").collect()]
    assert sorted(got, key=str) == sorted(["HCY", None, None, None, "HCY"], key=str)
    as_dict = lookup_enrich(quotes, "company_name", {"HALCYRA": "HCY"}, "stock_name")
    assert sorted([r["stock_name"] for r in as_dict.collect()], key=str) == sorted(got, key=str)


def test_union_by_name_widens_and_fills(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([(2.5, 7)], "v double, extra bigint")
    c = spark.createDataFrame([("text",)], "v string")
    out = union_by_name(a, b, c)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "bigint"]
    assert out.count() == 3
