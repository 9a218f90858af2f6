"""Jobs on real folders: complete listings, streamed landing, reports of any Parquet file."""

from __future__ import annotations

import datetime as dt
import hashlib
import zipfile
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace.plans import ingest, tree
from millrace.sinks import landing


@pytest.fixture()
def folder(scratch_dir):
    # Made up for these tests: hidden, empty and oddly named entries.
    root = Path(scratch_dir) / "in"
    for name in ("empty", "_hidden/.deep", "a b/100%25"):
        (root / name).mkdir(parents=True)
    for name, data in {".dot": b"x", "_SUCCESS": b"", "a b/100%25/é\n.csv": b"\xff\x00", "é.txt": b"y" * 5000}.items():
        (root / name).write_bytes(data)
    return root


def test_large_members_are_landed_in_chunks(spark, folder, scratch_dir, monkeypatch):
    monkeypatch.setattr(landing, "CHUNK", 1000)
    big = b"0123456789" * 50_000
    with zipfile.ZipFile(folder / "a b/more.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in {"./big.bin": big, "in/x.txt": b"", "../out.txt": b"no", "sub/": b""}.items():
            archive.writestr(name, data)
    (folder / "bad.zip").write_bytes((folder / "a b/more.zip").read_bytes()[:-300])
    rows = ingest.ingest_folder(spark, str(folder), f"{scratch_dir}/out").collect()
    got = {(r.source_path, r.member): (r.action, r.target_path, r.source_bytes, r.verified) for r in rows}
    assert len(rows) == len(got) == 8
    assert got["a b/more.zip", "./big.bin"] == ("expand", "a b/more/big.bin", len(big), True)
    assert got["a b/more.zip", "in/x.txt"] == ("expand", "a b/more/in/x.txt", 0, True)
    assert got["a b/more.zip", "../out.txt"] == ("rejected", None, 2, False)
    assert got["bad.zip", None] == ("rejected", None, None, False)
    assert (Path(scratch_dir) / "out/a b/more/big.bin").read_bytes() == big
    assert not [p for p in Path(scratch_dir, "out").rglob("*") if p.name.endswith(".tmp")]


def test_items_sharing_a_target_are_refused(spark, folder, scratch_dir):
    with zipfile.ZipFile(folder / "empty.zip", "w") as archive:
        archive.writestr("x", "1")
        archive.writestr("./x", "2")
    with pytest.raises(ValueError, match="empty/x"):
        ingest.ingest_folder(spark, str(folder), f"{scratch_dir}/out")
    assert not Path(scratch_dir, "out").exists()


def test_parquet_reports_show_every_column(spark, folder, scratch_dir):
    table = pa.table({
        "n": pa.array([1, None, 300], pa.int64()), "x": [1e22, 0.1, None], "f": pa.array([0.1, None, 2], pa.float32()),
        "s": ["a\nb", None, "é"], "d": pa.array([Decimal("1.50"), None, Decimal("-20.00")]), "t": [dt.date(2020, 1, 2), None, None],
        "many": [[1, 2], [], None], "b": [b"\x01", b"", None],
    })
    pq.write_table(table, folder / "empty/any.parquet", row_group_size=1)
    pq.write_table(table.slice(0, 0).select(["n"]), folder / "none.parquet")
    (folder / "broken.parquet").write_bytes(b"PAR1")
    for _ in range(2):
        lines = {(r.file, r.line_no): r.line for r in tree.render_folder(spark, str(folder), f"{scratch_dir}/out").collect()}
        assert lines == {
            ("empty/any.parquet", 1): "      n                          x    f     s       d           t    many     b",
            ("empty/any.parquet", 2): "0     1  10000000000000000000000.0  0.1  a\\nb    1.50  2020-01-02  [1, 2]    01",
            ("empty/any.parquet", 3): "1  None                        0.1  NaN  None    None        None      []      ",
            ("empty/any.parquet", 4): "2   300                        NaN  2.0     é  -20.00        None    None  None",
            ("none.parquet", 1): "  n",
        }
    assert [r.path for r in spark.read.parquet(f"{scratch_dir}/out/unreadable").collect()] == ["broken.parquet"]
