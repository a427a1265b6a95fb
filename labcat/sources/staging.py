"""Working folders of runs: put their inputs in place, and check what is there.

A run's folder is ``<root>/WU<workunit id>``.  Its entries are files from storage,
static text, and zip archives that are unpacked.  Files appear by rename after
their checksum is verified, so a retried task never leaves half a file.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.functions.text import strip_leading_slashes
from labcat.operators.paths import glob_to_regex
from labcat.sources.files import file_digest, write_atomically

STAGED_SCHEMA = "id bigint, workunit_id bigint, task string, kind string, path string, outcome string"
# Outcomes that leave an entry unusable.
FAILURES = ("missing_source", "checksum_mismatch", "bad_archive")


def with_sources(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Entries with ``data``, the content of the storage file they name; null if there is none."""
    stored = files.select("storage_id", strip_leading_slashes("relativepath").alias("_path"), F.col("content").alias("data"))
    return entries.withColumn("_path", strip_leading_slashes("relativepath")).join(stored, ["storage_id", "_path"], "left").drop("_path")


def _passes(name: str, include, exclude) -> bool:
    def fits(patterns) -> bool:
        return any(re.fullmatch(glob_to_regex(p), name, re.DOTALL) for p in patterns)

    return (include is None or len(include) == 0 or fits(include)) and not (exclude is not None and fits(exclude))


def unpack(data: bytes, folder: str, include=None, exclude=None, strip_root: bool = False) -> bool:
    """Unpack the members that pass the globs into ``folder``; False for a damaged archive, which leaves it empty.

    ``strip_root`` leaves out a folder that holds all members.  Members that
    would land outside ``folder`` are skipped.
    """
    os.makedirs(folder, exist_ok=True)
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            if archive.testzip() is not None:
                return False
            every = archive.infolist()
            shared = len({m.filename.split("/", 1)[0] for m in every}) == 1 and all("/" in m.filename for m in every)
            for member in every:
                name = member.filename
                if member.is_dir() or name.startswith("/") or ".." in name.split("/") or not _passes(name, include, exclude):
                    continue
                path = os.path.join(folder, name.split("/", 1)[1] if strip_root and shared else name)
                with archive.open(member) as content:
                    part, _ = write_atomically(path, iter(lambda: content.read(1 << 20), b""))
                os.replace(part, path)
    except (zipfile.BadZipFile, OSError, ValueError, EOFError, NotImplementedError):
        return False
    return True


def _put(path: str, data: bytes) -> str:
    if os.path.isfile(path) and file_digest(path) == hashlib.md5(data).hexdigest():
        return "unchanged"
    part, _ = write_atomically(path, [data])
    os.replace(part, path)
    return "staged"


def _stage(entry, path: str, check_archives: bool) -> str:
    if entry.kind == "static":
        return _put(path, (entry.content or "").encode())
    if entry.data is None:
        return "missing_source"
    data = bytes(entry.data)
    if entry.checksum and (entry.kind == "file" or check_archives) and hashlib.md5(data).hexdigest() != entry.checksum:
        return "checksum_mismatch"
    if entry.kind == "file":
        return _put(path, data)
    _put(f"{path}.zip", data)
    return "staged" if unpack(data, path, entry.include_patterns, entry.exclude_patterns, bool(entry.strip_root)) else "bad_archive"


def stage_entries(entries: DataFrame, root: str, check_archives: bool = True) -> DataFrame:
    """Put every entry (see ``with_sources``) into its run's folder: one row each with ``path`` and ``outcome``.

    Outcomes: ``staged``, ``unchanged`` (the same content was there),
    ``missing_source``, ``checksum_mismatch`` (nothing is written) and
    ``bad_archive`` (an empty folder).  Archives are unpacked at their target and
    kept beside it as ``<target>.zip``.  Targets must not conflict.
    """

    def put(batches):
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            rows = []
            for entry in batch.itertuples(index=False):
                path = f"{root}/WU{entry.workunit_id}/{entry.target}"
                rows.append((entry.id, entry.workunit_id, entry.task, entry.kind, path, _stage(entry, path, check_archives)))
            yield pd.DataFrame(rows, columns=["id", "workunit_id", "task", "kind", "path", "outcome"])

    picked = entries.select(
        "id", "workunit_id", "task", "kind", "target", "checksum", "content", "data", "include_patterns", "exclude_patterns", "strip_root"
    )
    # Entries of one very large run are spread over all tasks.
    n = max(1, entries.sparkSession.sparkContext.defaultParallelism * 4)
    return picked.repartition(n, "id").mapInPandas(put, STAGED_SCHEMA)


def _readable(path: str) -> str | None:
    return file_digest(path) if os.path.isfile(path) else None


def _state(entry, path: str) -> str:
    if not os.path.lexists(path):
        return "Missing"
    if entry.kind == "archive":
        try:
            if not os.listdir(path):
                return "Incorrect"
        except OSError:
            return "Incorrect"
        path = f"{path}.zip"
        found = _readable(path) if entry.checksum else None
    else:
        found = _readable(path)
        if found is None:
            return "Incorrect"
    expected = hashlib.md5((entry.content or "").encode()).hexdigest() if entry.kind == "static" else entry.checksum
    if not expected:
        return "NotChecked"
    return "Correct" if found == expected else "Incorrect"


def verify_entries(entries: DataFrame, root: str) -> DataFrame:
    """``(id, kind, state)`` of every entry of a staged folder.

    ``Missing``: nothing is at the target.  ``Incorrect``: it can't be read, its
    content differs, or an archive's folder is empty or its kept zip is gone or
    differs.  ``NotChecked``: no checksum is known.  Else ``Correct``.
    """

    def check(batches):
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            states = [_state(entry, f"{root}/WU{entry.workunit_id}/{entry.target}") for entry in batch.itertuples(index=False)]
            yield pd.DataFrame({"id": batch["id"], "kind": batch["kind"], "state": states})

    n = max(1, entries.sparkSession.sparkContext.defaultParallelism * 4)
    picked = entries.select("id", "workunit_id", "kind", "target", "checksum", "content")
    return picked.repartition(n, "id").mapInPandas(check, "id bigint, kind string, state string")
