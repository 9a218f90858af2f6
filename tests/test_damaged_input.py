"""File jobs on names with line breaks, damaged archives and missing numbers."""

from __future__ import annotations

import io
import zipfile

from millrace.functions import paths
from millrace.operators.archives import expand_zip


def test_names_with_line_breaks(spark):
    df = spark.createDataFrame([("a\nb/c\nd.csv",)], "path string")
    row = df.select(paths.parent("path"), paths.extension("path"), paths.after_first_segment("path")).first()
    assert tuple(row) == ("a\nb", ".csv", "c\nd.csv")


def test_damaged_archive_gives_one_empty_row(spark):
    # Made up for the test: an archive whose compressed bytes are overwritten.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("x.txt", "word " * 1000)
    good = buffer.getvalue()
    bad = good[:40] + b"\xff" * 10 + good[50:]
    files = spark.createDataFrame([("good.zip", "file", good), ("bad.zip", "file", bad)], "path string, kind string, content binary")
    found = {r.archive: r.member for r in expand_zip(files).collect()}
    assert found == {"good.zip": "x.txt", "bad.zip": None}
