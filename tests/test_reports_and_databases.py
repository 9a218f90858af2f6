"""Reports, device-copy comparison and database round trips."""

from __future__ import annotations

import datetime as _dt
import json
from collections import Counter
from pathlib import Path

import pytest

from millrace.plans import prices, tree

from . import brute
from .conftest import _norm, assert_same_rows, data_dir, duck, rows_of


def _stem(path: str) -> str:
    return path.rsplit(".", 1)[0]


def _brute_device_diff(folder: str) -> Counter:
    json_side, offsets, tsv_side = {}, {}, {}
    for r in brute.regular(folder):
        if not brute.under_devices(r["path"]):
            continue
        if r["path"].endswith(".json"):
            for line in brute.physical_lines(r["content"]):
                if not line.strip():
                    continue
                rec = json.loads(line)
                stamp = _dt.datetime.fromisoformat(rec["release_dt"])
                key = (_stem(r["path"]), rec["devnum"])
                json_side.setdefault(key, set()).add(
                    (stamp.replace(tzinfo=None), rec.get("make"), rec.get("model"), rec.get("dev_type"))
                )
                minutes = int(stamp.utcoffset().total_seconds() // 60)
                offsets[key] = min(offsets.get(key, minutes), minutes)
    for path, _, devnum, stamp, make, model, dev_type in brute.device_tsv(folder):
        tsv_side.setdefault((_stem(path), devnum), set()).add((stamp, make, model, dev_type))
    out = []
    for key in set(json_side) | set(tsv_side):
        a, b = json_side.get(key), tsv_side.get(key)
        out.append((*key, a is not None, b is not None, a is not None and b is not None and a == b, offsets.get(key)))
    return Counter(tuple(_norm(v) for v in row) for row in out)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_device_record_diff(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(rows_of(tree.device_record_diff(spark, folder)), _brute_device_diff(folder))


def _report_lines(folder: Path) -> list[str]:
    lines = []
    for part in sorted(folder.glob("part-*")):
        lines.extend(part.read_text(encoding="utf-8").splitlines())
    return lines


def test_stock_report_publishes_both_reports(spark, scratch_dir):
    folder = data_dir("sf0.01")
    rows = prices.stock_report(spark, folder, output=scratch_dir).collect()
    for name, columns in [("result1", ["Date", "daily_return_rate"]), ("result2", ["Date", "Open", "moving_average"])]:
        lines = _report_lines(Path(scratch_dir) / name)
        assert len(lines) == len(rows) + 1
        assert lines[0].split() == columns
        assert len({len(line) for line in lines}) == 1, "columns are aligned"
        dates = [line.split()[1] for line in lines[1:]]
        assert dates == sorted(dates)
    # A second run replaces the reports rather than adding to them.
    prices.stock_report(spark, folder, output=scratch_dir).collect()
    assert len(_report_lines(Path(scratch_dir) / "result1")) == len(rows) + 1


def test_render_text_table_aligns_every_line(spark):
    folder = data_dir("odd")
    lines = prices.render_text_table(spark, folder).collect()
    stocks = brute.table(folder, "stocks")
    assert len(lines) == len(stocks) + 1
    assert sum(r["is_header"] for r in lines) == 1
    assert len({len(r["line"]) for r in lines}) == 1


def _report(rows, columns):
    """The exact lines of a report of (Date, number, ...) rows."""
    grid = []
    for column in zip(*rows, strict=True):
        if isinstance(column[0], _dt.date):
            grid.append([d.isoformat() for d in column])
            continue
        texts = [None if v is None else f"{v:.6f}" for v in column]
        while all(t is None or t.endswith("0") and t[-2] != "." for t in texts) and any(texts):
            texts = [t and t[:-1] for t in texts]
        grid.append([t or "NaN" for t in texts])
    grid = [["", *map(str, range(len(rows)))], *([name, *cells] for name, cells in zip(columns, grid, strict=True))]
    widths = [max(map(len, column)) for column in grid]
    return ["  ".join([first.ljust(widths[0]), *(c.rjust(w) for c, w in zip(rest, widths[1:], strict=True))]) for first, *rest in zip(*grid, strict=True)]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stock_report_lines_are_exact(spark, scale):
    rows = duck(data_dir(scale)).execute(prices.STOCK_REPORT_SQL + ' ORDER BY "Date", "Open" NULLS FIRST, "Close" NULLS FIRST').fetchall()
    lines = {}
    for row in prices.stock_report_lines(spark, data_dir(scale)).collect():
        lines.setdefault(row.report, {})[row.line_no] = row.line
    assert lines["result1"] == dict(enumerate(_report([(r[0], r[2]) for r in rows], ["Date", "daily_return_rate"]), 1))
    assert lines["result2"] == dict(enumerate(_report([(r[0], r[1], r[3]) for r in rows], ["Date", "Open", "moving_average"]), 1))
