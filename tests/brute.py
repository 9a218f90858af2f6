"""Plain-Python statements of what the file jobs compute, over the stored tables.

Each function reads the table with pyarrow and computes its answer row by row with the
standard library, so the Spark jobs can be checked against an independent version.
"""

from __future__ import annotations

import csv
import datetime as _dt
import hashlib
import io
import json
import math
import posixpath
import re
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(str(Path(folder) / f"{name}.parquet")).to_pylist()


def regular(folder: str) -> list[dict]:
    return [r for r in table(folder, "files") if r["kind"] == "file"]


def split_container(path: str) -> tuple[str, str]:
    head, _, rest = path.partition("/")
    return head, rest


def physical_lines(content: bytes) -> list[str]:
    text = content.decode("utf-8")
    if text.startswith("﻿"):
        text = text[1:]
    if text == "":
        return []
    if text.endswith("\n"):
        text = text[:-1]
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def fields(line: str, sep: str = ",") -> list[str]:
    return next(csv.reader([line], delimiter=sep, quotechar='"'))


def as_double(text):
    if text is None:
        return None
    try:
        value = float(text)
    except ValueError:
        return None
    if not math.isfinite(value) or re.search(r"[^0-9eE.+\-\s]", text):
        return None
    return value


def as_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return _dt.date.fromisoformat(text)
    except ValueError:
        return None


def candidates(folder: str) -> list[dict]:
    out = []
    for r in regular(folder):
        container, name = split_container(r["path"])
        if name.endswith(".csv") and not name.startswith("merged_data"):
            out.append({**r, "container": container})
    return out


def headers(folder: str) -> list[tuple]:
    rows = []
    for r in candidates(folder):
        lines = physical_lines(r["content"])
        header = fields(lines[0]) if lines else []
        ok = "company_name" in header
        rows.append((r["path"], tuple(header), len(header), ok, ok))
    return rows


def merged_prices(folder: str) -> list[tuple]:
    lookup = {c["company_name"]: c["stock_name"] for c in table(folder, "companies")}
    out = []
    for r in candidates(folder):
        lines = physical_lines(r["content"])
        if not lines:
            continue
        header = fields(lines[0])
        if "company_name" not in header:
            continue
        for n, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            values = dict(zip(header, fields(line)))

            def get(name):
                value = values.get(name)
                return None if value == "" else value

            company = get("company_name")
            out.append(
                (
                    r["container"], r["path"], n, as_date(get("Date")),
                    as_double(get("Open")), as_double(get("High")), as_double(get("Low")),
                    as_double(get("Close")), get("Volume"), company, lookup.get(company),
                )
            )
    return out


def zip_members(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if not r["path"].endswith(".zip"):
            continue
        if r["content"] is None:
            out.append((r["path"], None, None, None, None, None))
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as archive:
                for info in archive.infolist():
                    data = archive.read(info)
                    name = info.filename
                    safe = not name.startswith("/") and ".." not in name.split("/")
                    out.append(
                        (r["path"], name, name.endswith("/"), len(data), hashlib.sha256(data).hexdigest(), safe)
                    )
        except (zipfile.BadZipFile, OSError):
            out.append((r["path"], None, None, None, None, None))
    return out


def decoded_texts(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if r["path"].endswith(".zip") or r["path"].endswith(".parquet"):
            continue
        data = r["content"]
        if data is None:
            out.append((r["path"], None, None, None, None))
            continue
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            text = None
        out.append((r["path"], len(data), text is not None, None if text is None else len(text), text))
    return out


def parquet_rows(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if not r["path"].endswith(".parquet") or r["content"] is None:
            continue
        try:
            rows = pq.read_table(pa.BufferReader(r["content"])).to_pylist()
        except (pa.ArrowInvalid, OSError):
            continue
        for i, row in enumerate(rows):
            out.append((r["path"], i, row.get("Date"), row.get("Open"), row.get("Close"),
                        row.get("company_name"), row.get("Volume")))
    return out


def under_devices(path: str) -> bool:
    return "devices" in path.split("/")[:-1]


def device_json(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if not (under_devices(r["path"]) and r["path"].endswith(".json")):
            continue
        for n, line in enumerate(physical_lines(r["content"]), start=1):
            if not line.strip():
                continue
            rec = json.loads(line)
            stamp = rec.get("release_dt")
            instant = None
            if stamp is not None:
                instant = _dt.datetime.fromisoformat(stamp).astimezone(_dt.timezone.utc).replace(tzinfo=None)
            out.append((r["path"], n, rec.get("devnum"), instant, rec.get("make"),
                        None if rec.get("model") is None else str(rec.get("model")), rec.get("dev_type")))
    return out


def device_tsv(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if not (under_devices(r["path"]) and r["path"].endswith(".csv")):
            continue
        lines = physical_lines(r["content"])
        if not lines:
            continue
        header = lines[0].split("\t")
        for n, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            values = dict(zip(header, line.split("\t")))
            def get(k):
                return values.get(k) or None

            stamp = get("release_dt")
            out.append((r["path"], n, None if get("devnum") is None else int(get("devnum")),
                        None if stamp is None else _dt.datetime.strptime(stamp, "%Y-%m-%d %H:%M:%S.%f"),
                        get("make"), get("model"), get("dev_type")))
    return out


def catalog_rows(folder: str) -> list[tuple]:
    out = []
    for r in regular(folder):
        if not ("catalog" in r["path"].split("/")[:-1] and r["path"].endswith(".csv")):
            continue
        lines = physical_lines(r["content"])
        if not lines:
            continue
        header = fields(lines[0])
        for n, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            values = dict(zip(header, fields(line)))
            def get(k):
                return values.get(k) if values.get(k) != "" else None

            out.append((r["path"], n, get("ProductID"), get("ProductName"), get("Category"), get("ListPrice")))
    return out


def parent_of(path: str) -> str:
    return posixpath.dirname(path)
