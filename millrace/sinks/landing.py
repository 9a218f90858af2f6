"""Landing source files in a store straight from where they lie.

A task opens a source file, or the bytes of its cell, and writes what it holds to the store in
chunks: the file itself, every member of a zip archive, or a Parquet file's rows as text. No
member, file or text is ever held whole, so its size is bounded only by the store.

Objects are written under a temporary name and moved into place. An archive's members move once
all of them were read, so a damaged archive lands nothing.
"""

from __future__ import annotations

import hashlib
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import paths as P
from ..operators.archives import UNREADABLE, member_is_safe
from ..operators.parquettext import BROKEN, whole_file_lines
from .objects import check_relative, filesystem, temporary_name

# Functions run on executors are shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 4 << 20
RECORD_COLUMNS = ["source_path", "member", "action", "target_path", "source_bytes", "source_sha256", "written_bytes", "written_sha256"]
RECORD_SCHEMA = (
    "source_path string, member string, action string, target_path string, source_bytes long, source_sha256 string,"
    " written_bytes long, written_sha256 string"
)
TARGET_SCHEMA = "source_path string, target_path string"


def archive_target(archive: str, member: str) -> str:
    """Where a member lands: below the archive's name without ``.zip``, ``.`` segments dropped."""
    parts = [p for p in member.split("/") if p not in ("", ".")]
    return "/".join([archive.removesuffix(".zip"), *parts])


def _chunks(stream) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK):
        yield bytes(chunk)


class _Store:
    """One store folder, written to in chunks."""

    def __init__(self, root: str, mode: str) -> None:
        self.fs, base = filesystem(root)
        self.base, self.mode = base.rstrip("/"), mode

    def write(self, target: str, chunks: Iterator[bytes]) -> tuple[str, int, str]:
        """Write under a temporary name; returns it with the length and digest."""
        import pyarrow.fs as pafs

        dest = f"{self.base}/{check_relative(target)}"
        if self.mode == "error" and self.fs.get_file_info(dest).type != pafs.FileType.NotFound:
            raise FileExistsError(dest)
        name, digest, size = temporary_name(self.fs, dest), hashlib.sha256(), 0
        try:
            with self.fs.open_output_stream(name) as out:
                for chunk in chunks:
                    out.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
        except BaseException:
            self.drop(name)
            raise
        return name, size, digest.hexdigest()

    def drop(self, name: str) -> None:
        self.fs.delete_file(name)

    def publish(self, name: str, target: str) -> None:
        self.fs.move(name, f"{self.base}/{target}")


def _digest(chunks: Iterator[bytes]) -> tuple[int, str]:
    digest, size = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
    return size, digest.hexdigest()


def _land_archive(path: str, handle, store: _Store) -> list[tuple]:
    import zipfile

    rows, waiting = [], []
    try:
        with zipfile.ZipFile(handle) as archive:
            for info in archive.infolist():
                if info.filename.endswith("/"):
                    continue
                with archive.open(info) as stream:
                    if not member_is_safe(info.filename):
                        rows.append((path, info.filename, "rejected", None, *_digest(_chunks(stream)), None, None))
                        continue
                    target = archive_target(path, info.filename)
                    name, size, sha = store.write(target, _chunks(stream))
                    waiting.append((name, target))
                    rows.append((path, info.filename, "expand", target, size, sha, size, sha))
    except FileExistsError:
        raise
    except UNREADABLE:
        for name, _ in waiting:
            store.drop(name)
        return [(path, None, "rejected", None, None, None, None, None)]
    for name, target in waiting:
        store.publish(name, target)
    return rows


def _land_file(path: str, action: str, opened, store: _Store) -> list[tuple]:
    if action == "expand":
        with opened() as handle:
            return _land_archive(path, handle, store)
    if action == "copy":
        with opened() as handle:
            name, size, sha = store.write(path, _chunks(handle))
        store.publish(name, path)
        return [(path, None, action, path, size, sha, size, sha)]
    with opened() as handle:
        source = _digest(_chunks(handle))
    target = path + ".txt"
    try:
        with opened() as handle:
            lines = ("\n".join(piece.to_pylist()).encode() + b"\n" for _, piece in whole_file_lines(handle))
            name, size, sha = store.write(target, lines)
    except FileExistsError:
        raise
    except BROKEN:
        # Not a readable Parquet file: it has no text to land.
        return [(path, None, action, target, *source, None, None)]
    store.publish(name, target)
    return [(path, None, action, target, *source, size, sha)]


def _opener(path: str, content, source: tuple | None):
    if source is None:
        return lambda: io.BytesIO(content)
    fs, base = source
    return lambda: fs.open_input_file(f"{base.rstrip('/')}/{path}")


def _unknown(path: str, action: str) -> tuple:
    target = {"copy": path, "render": path + ".txt"}.get(action)
    return path, None, action, target, None, None, None, None


def _land(batches: Iterator[pd.DataFrame], output: str, mode: str, root: str | None) -> Iterator[pd.DataFrame]:
    store, source = _Store(output, mode), filesystem(root) if root else None
    for batch in batches:
        for row in batch.itertuples(index=False):
            content = None if root else row.content
            if content is None and not root:
                found = [_unknown(row.path, row.action)]
            else:
                found = _land_file(row.path, row.action, _opener(row.path, content, source), store)
            frame = pd.DataFrame(found, columns=RECORD_COLUMNS)
            yield frame.astype({c: "Int64" for c in ("source_bytes", "written_bytes")})


def _routed(files: DataFrame, root: str | None) -> DataFrame:
    extension = P.extension("path")
    action = F.when(extension == ".parquet", "render").when(extension == ".zip", "expand").otherwise("copy")
    return files.select("path", action.alias("action"), *([] if root else ["content"]))


def land_files(files: DataFrame, output: str, mode: str = "overwrite", root: str | None = None) -> DataFrame:
    """Write what the ``files`` hold below ``output``; one record per copied or rendered file and
    per archive member.

    ``files`` has path and content or, with ``root``, only the path below that folder. The
    result is lazy: store it once, or every action writes again.
    """
    return _routed(files, root).mapInPandas(lambda it: _land(it, output, mode, root), RECORD_SCHEMA)


def _targets(batches: Iterator[pd.DataFrame], root: str | None) -> Iterator[pd.DataFrame]:
    import zipfile

    source = filesystem(root) if root else None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if not root and row.content is None:
                continue
            try:
                with _opener(row.path, None if root else row.content, source)() as handle, zipfile.ZipFile(handle) as archive:
                    names = [i.filename for i in archive.infolist()]
            except UNREADABLE:
                continue
            targets = [archive_target(row.path, n) for n in names if not n.endswith("/") and member_is_safe(n)]
            yield pd.DataFrame({"source_path": [row.path] * len(targets), "target_path": targets}, dtype=object)


def planned_targets(files: DataFrame, root: str | None = None) -> DataFrame:
    """Where each item will land (source_path, target_path). Of archives only the directory is read."""
    routed = _routed(files, root)
    plain = routed.filter("action <> 'expand'").select(
        F.col("path").alias("source_path"), F.when(F.col("action") == "render", F.concat("path", F.lit(".txt"))).otherwise(F.col("path")).alias("target_path")
    )
    members = routed.filter("action = 'expand'").drop("action").mapInPandas(lambda it: _targets(it, root), TARGET_SCHEMA)
    return plain.unionByName(members)
