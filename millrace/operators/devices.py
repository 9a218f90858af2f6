"""Device records delivered twice: as JSON Lines and as tab-separated text.

The two copies of a file differ in how they write the release time: JSON carries an
instant with a UTC offset, the tab-separated copy a local wall-clock time. Both parse to
typed tables, and a full outer join on (file stem, devnum) checks that they agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import regular_files
from . import delimited as D

_JSON_SCHEMA = "devnum string, release_dt string, make string, model string, dev_type string"
_OFFSET = r"([+-])(\d\d):?(\d\d)$"


def device_files(files: DataFrame, extension: str, folder: str = "devices") -> DataFrame:
    """Files below a ``devices`` folder whose path ends in ``extension``."""
    return regular_files(files).filter(D.under_folder("path", folder) & F.col("path").endswith(extension))


def _as_int(value):
    return F.when(value.rlike(r"^\s*[+-]?\d+\s*$"), value.try_cast("int"))


def _json_records(json_files: DataFrame) -> DataFrame:
    lines = D.file_lines(json_files)
    lines = lines.filter(F.trim("line") != "")
    rec = F.from_json("line", _JSON_SCHEMA, {"mode": "PERMISSIVE"})
    return lines.select("path", "line_no", rec.alias("r"))


def read_device_jsonl(files: DataFrame, folder: str = "devices") -> DataFrame:
    """One typed row per non-empty JSON line; ``release_dt`` becomes the instant it denotes."""
    recs = _json_records(device_files(files, ".json", folder))
    return recs.select(
        "path",
        "line_no",
        _as_int(F.col("r.devnum")).alias("devnum"),
        F.col("r.release_dt").try_cast("timestamp").alias("release_dt"),
        F.col("r.make").alias("make"),
        F.col("r.model").alias("model"),
        F.col("r.dev_type").alias("dev_type"),
    )


#: Columns of the tab-separated copy, all parsed from text.
TSV_COLUMNS = {"devnum": "string", "release_dt": "string", "make": "string", "model": "string", "dev_type": "string"}


def read_device_tsv(files: DataFrame, folder: str = "devices") -> DataFrame:
    """One typed row per data line of the tab-separated copies (named ``.csv``)."""
    rows = D.parse_records(device_files(files, ".csv", folder), TSV_COLUMNS, sep="\t")
    return rows.select(
        "path",
        "line_no",
        _as_int(F.col("devnum")).alias("devnum"),
        F.col("release_dt").try_cast("timestamp_ntz").alias("release_dt"),
        "make",
        "model",
        "dev_type",
    )


def _stem(path: str = "path"):
    return F.regexp_replace(F.col(path), r"\.[^./]*$", "")


def device_record_diff(files: DataFrame, folder: str = "devices") -> DataFrame:
    """Per (stem, devnum) in either copy: where it occurs and whether both copies agree on
    the wall-clock release time, make, model and type; plus the JSON offset in minutes.

    Each side is reduced to one row per key before the join (the set of its records), so
    a devnum repeated inside a file still gives one row.
    """
    recs = _json_records(device_files(files, ".json", folder))
    raw_ts = F.col("r.release_dt")
    sign = F.when(F.regexp_extract(raw_ts, _OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    has_offset = raw_ts.rlike(_OFFSET)
    offset = F.when(
        has_offset,
        sign
        * (
            F.regexp_extract(raw_ts, _OFFSET, 2).cast("int") * 60
            + F.regexp_extract(raw_ts, _OFFSET, 3).cast("int")
        ),
    ).when(raw_ts.rlike("[Zz]$"), F.lit(0))
    wall = F.regexp_replace(raw_ts, r"([+-]\d\d:?\d\d|[Zz])$", "").try_cast("timestamp_ntz")
    json_side = (
        recs.select(
            _stem().alias("stem"),
            _as_int(F.col("r.devnum")).alias("devnum"),
            F.struct(wall.alias("t"), F.col("r.make").alias("make"), F.col("r.model").alias("model"),
                     F.col("r.dev_type").alias("dev_type")).alias("rec"),
            offset.alias("offset"),
        )
        .filter(F.col("devnum").isNotNull())
        .groupBy("stem", "devnum")
        .agg(F.array_sort(F.collect_set("rec")).alias("json_recs"), F.min("offset").alias("offset_minutes"))
    )
    tsv = read_device_tsv(files, folder)
    tsv_side = (
        tsv.select(
            _stem().alias("stem"),
            "devnum",
            F.struct(F.col("release_dt").alias("t"), "make", "model", "dev_type").alias("rec"),
        )
        .filter(F.col("devnum").isNotNull())
        .groupBy("stem", "devnum")
        .agg(F.array_sort(F.collect_set("rec")).alias("tsv_recs"))
    )
    both = json_side.join(tsv_side, ["stem", "devnum"], "full")
    in_json = F.col("json_recs").isNotNull()
    in_tsv = F.col("tsv_recs").isNotNull()
    same = in_json & in_tsv & F.coalesce(F.col("json_recs") == F.col("tsv_recs"), F.lit(False))
    return both.select(
        "stem",
        "devnum",
        in_json.alias("in_json"),
        in_tsv.alias("in_tsv"),
        same.alias("same_wall_clock"),
        F.col("offset_minutes").cast("int").alias("offset_minutes"),
    )
