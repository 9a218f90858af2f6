"""Path arithmetic on ``/``-separated relative paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parent(path: Column | str) -> Column:
    """Everything before the last ``/``; ``''`` when there is none."""
    path = _col(path)
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)).otherwise(
        F.lit("")
    )


def base_name(path: Column | str) -> Column:
    """The part after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def extension(path: Column | str) -> Column:
    """Last ``.`` of the base name and what follows, case kept.

    ``''`` when the base name has no dot after its leading dots, so ``.hidden`` has no
    extension and ``a.tar.gz`` has ``.gz``.
    """
    return F.regexp_extract(base_name(path), r"(?s)^\.*[^.].*?(\.[^.]*)\z", 1)


def first_segment(path: Column | str) -> Column:
    """The top-level folder (container) of a path."""
    return F.substring_index(_col(path), "/", 1)


def after_first_segment(path: Column | str) -> Column:
    """The path below its top-level folder; ``''`` for a top-level name."""
    path = _col(path)
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"(?s)^[^/]*/(.*)\z", 1)).otherwise(
        F.lit("")
    )


def template_path(root: str, folder: str, path: Column | str) -> Column:
    """Destination ``root/folder/path`` with no change of case, spaces or Unicode."""
    return F.concat(F.lit(f"{root}/{folder}/"), _col(path))


def unique_name(prefix: str, path: Column | str, n_hex: int = 16) -> Column:
    """``prefix`` + first ``n_hex`` hex digits of SHA-256(path) + the path's extension.

    A hash rather than random digits, so a rerun gives every file the same name.
    """
    path = _col(path)
    return F.concat(
        F.lit(prefix), F.substring(F.sha2(F.encode(path, "UTF-8"), 256), 1, n_hex), extension(path)
    )


def ancestors(path: Column | str) -> Column:
    """Array of the proper prefixes of ``path`` that end before a ``/``."""
    path = _col(path)
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(parts, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))
