"""Members of zip archives held as binary rows.

Archives are either rows ``(archive_id, content)`` (small archives held in
a table) or rows ``(archive_id, path)`` naming zip files on mounted storage;
the latter are opened on the executors and read member by member in
blocks, so an archive of any size never sits in memory or in one row.
Members are listed with ``zipfile`` in ``mapInPandas``, one archive at a
time, without directory entries.  Include and exclude globs see the member path
as stored.  ``strip_root`` removes the first path part only when the whole
archive (before filtering) holds a single top-level folder and nothing
else.  Members whose path is absolute or climbs out with ``..`` are
rejected, since they would land outside the target folder.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.operators.paths import glob_predicate

MEMBER_SCHEMA = (
    "archive_id bigint, member string, path string, size bigint, md5 string, single_root boolean, reason string"
)


BLOCK = 1 << 20


def _member_md5(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> str:
    h = hashlib.md5()
    with zf.open(info) as fh:
        for block in iter(lambda: fh.read(BLOCK), b""):
            h.update(block)
    return h.hexdigest()


def _members(archive_id: int, source):
    """Member rows of one archive; ``source`` is the bytes or a path."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(source) if isinstance(source, (bytes, bytearray)) else source)
        infos = zf.infolist()
    except (zipfile.BadZipFile, OSError, ValueError):
        return [(archive_id, None, None, None, None, False, "bad_archive")]
    tops = {info.filename.split("/", 1)[0] for info in infos}
    single_root = len(tops) == 1 and all("/" in i.filename.rstrip("/") or i.is_dir() for i in infos)
    rows = []
    for info in infos:
        if info.is_dir():
            continue
        name = info.filename
        parts = name.split("/")
        unsafe = name.startswith("/") or ".." in parts or ":" in parts[0]
        digest = None if unsafe else _member_md5(zf, info)
        rows.append((archive_id, name, None, info.file_size, digest, single_root, "unsafe_path" if unsafe else None))
    return rows


def archive_members(
    archives: DataFrame,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
    strip_root: bool = False,
    id_col: str = "archive_id",
    content_col: str = "content",
    path_col: str | None = None,
) -> DataFrame:
    """``(archive_id, member, path, size, md5, single_root, reason)`` for
    every file member passing the globs; ``path`` is the member path with
    the shared top folder removed when ``strip_root`` applies.  With
    ``path_col`` the archives are zip files at those paths instead of
    bytes in ``content_col``."""
    source_col = path_col or content_col

    def per_batch(batches):
        for batch in batches:
            rows = []
            for aid, source in zip(batch[id_col], batch[source_col]):
                if path_col is None:
                    source = bytes(source) if source is not None else b""
                rows.extend(_members(int(aid), source if source is not None else ""))
            yield pd.DataFrame(rows, columns=[f.split(" ")[0] for f in MEMBER_SCHEMA.split(", ")])

    selected = archives.select(id_col, source_col)
    if path_col is not None:
        # Paths are small rows: spread them so archives open on every executor.
        n = max(1, archives.sparkSession.sparkContext.defaultParallelism * 4)
        selected = selected.repartition(n, id_col)
    listed = selected.mapInPandas(per_batch, MEMBER_SCHEMA)
    keep = F.lit(True)
    if include:
        keep = glob_predicate(F.col("member"), include)
    if exclude:
        keep = keep & ~glob_predicate(F.col("member"), exclude)
    kept = listed.where(F.col("member").isNull() | keep)
    stripped = F.when(F.lit(strip_root) & F.col("single_root"), F.regexp_replace("member", r"^[^/]*/", "")).otherwise(F.col("member"))
    return kept.withColumn("path", F.when(F.col("reason").isNull(), stripped))
