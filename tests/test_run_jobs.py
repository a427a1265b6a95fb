"""Whole workunit runs and checks of staged folders, on made-up runs and the catalog folders."""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

import pytest

from labcat.operators.writes import read_latest
from labcat.plans import runs
from labcat.session import scratch_path
from labcat.sources.staging import stage_entries, verify_entries, with_sources

ENTRY = (
    "id long, workunit_id long, task string, kind string, storage_id long, relativepath string, target string, checksum string, "
    "content string, include_patterns array<string>, exclude_patterns array<string>, strip_root boolean"
)
FILE = "storage_id long, relativepath string, content binary"


def zipped(**members: str) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name.replace("__", "/"), text)
    return data.getvalue()


def test_staged_folders_are_checked(spark):
    # Made up for the test: one file, a wrong checksum, a static text, two archives and a missing source.
    archive = zipped(run__a="1", run__b="22")
    files = [(1, "/f.txt", b"abc"), (1, "a.zip", archive), (1, "cut.zip", archive[:40])]
    md5 = hashlib.md5(b"abc").hexdigest()
    rows = [
        (1, 5, "t", "file", 1, "f.txt", "in/f.txt", md5, None, None, None, None),
        (2, 5, "t", "file", 1, "f.txt", "in/g.txt", "0" * 32, None, None, None, None),
        (3, 5, "t", "static", None, None, "s.yml", None, "x: é", None, None, None),
        (4, 5, "t", "archive", 1, "a.zip", "all", hashlib.md5(archive).hexdigest(), None, ["*/a", "*/b"], ["*b"], True),
        (5, 5, "t", "archive", 1, "cut.zip", "cut", None, None, None, None, False),
        (6, 5, "t", "file", 1, "none", "none", None, None, None, None, None),
        (7, 5, "t", "file", 1, "f.txt", "plain", None, None, None, None, None),
    ]
    root = scratch_path(spark, "test-staged")
    entries = spark.createDataFrame(rows, ENTRY)
    located = with_sources(entries, spark.createDataFrame(files, FILE))
    outcomes = {r.id: r.outcome for r in stage_entries(located, root).collect()}
    assert outcomes == {1: "staged", 2: "checksum_mismatch", 3: "staged", 4: "staged", 5: "bad_archive", 6: "missing_source", 7: "staged"}
    assert {r.id: r.outcome for r in stage_entries(located, root).collect()}[1] == "unchanged"
    assert os.listdir(f"{root}/WU5/all") == ["a"]

    def states():
        return {r.id: r.state for r in verify_entries(entries, root).collect()}

    assert states() == {1: "Correct", 2: "Missing", 3: "Correct", 4: "Correct", 5: "Incorrect", 6: "Missing", 7: "NotChecked"}
    with open(f"{root}/WU5/in/f.txt", "ab") as file:
        file.write(b"!")
    with open(f"{root}/WU5/s.yml", "ab") as file:
        file.write(b"!")
    os.rename(f"{root}/WU5/all.zip", f"{root}/WU5/moved.zip")
    assert {key: states()[key] for key in (1, 3, 4)} == {1: "Incorrect", 3: "Incorrect", 4: "Incorrect"}


def expected_runs(spark, base_dir):
    """The same result worked out in plain Python."""
    tables = {name: spark.read.parquet(f"{base_dir}/{name}.parquet").collect() for name in ("staging_entries", "storage_files")}
    stored = {(f.storage_id, f.relativepath.lstrip("/")): bytes(f.content) for f in tables["storage_files"]}
    units = {}
    for entry in tables["staging_entries"]:
        units.setdefault(entry.workunit_id, []).append(entry)
    out = set()
    for number, entries in units.items():
        targets = [e.target for e in entries]
        clash = len(set(targets)) < len(targets) or any(a.startswith(b + "/") for a in targets for b in targets)
        results, failed = [], False
        for task in {e.task for e in entries}:
            bad, totals, any_input = clash, {}, False
            for entry in (e for e in entries if e.task == task and e.kind != "static"):
                data = stored.get((entry.storage_id, (entry.relativepath or "").lstrip("/")))
                if data is None or (entry.checksum and hashlib.md5(data).hexdigest() != entry.checksum):
                    bad = True
                elif entry.kind == "archive":
                    bad |= not zipfile.is_zipfile(io.BytesIO(data))
                elif entry.target.endswith(".tsv"):
                    any_input = True
                    for line in data.decode().splitlines()[1:]:
                        name, value = line.split("\t")
                        bad |= not value.isdigit()
                        totals[name] = totals.get(name, 0) + (int(value) if value.isdigit() else 0)
            failed |= bad
            if any_input and not bad:
                text = "".join(["analyte\tintensity\n", *(f"{k}\t{totals[k]}\n" for k in sorted(totals))]).encode()
                results.append((f"{task}.tsv", len(text), hashlib.md5(text).hexdigest(), "insert"))
        out |= {(number, "failed" if failed else "available", *row) for row in results or [(None,) * 4]}
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_runs_match_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    state = scratch_path(spark, "test-runs")
    got = [tuple(row) for row in runs.run_workunits(spark, base, state).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_runs(spark, base)
    failed = {row[0] for row in got if row[1] == "failed"}
    assert {r.workunit_id for r in read_latest(spark, f"{state}/failures").collect()} == failed
    before, after = (t.select("id", "status").collect() for t in (spark.read.parquet(f"{base}/workunits.parquet"), read_latest(spark, f"{state}/workunits")))
    wanted = dict(map(tuple, before)) | {row[0]: row[1] for row in got}
    assert dict(map(tuple, after)) == wanted
    added = read_latest(spark, f"{state}/resources").join(spark.read.parquet(f"{base}/resources.parquet"), "id", "left_anti").collect()
    assert {(r.workunit_id, r.name, r.size, r.filechecksum) for r in added} == {(r[0], *r[2:5]) for r in got if r[2]}


def test_stopped_run_continues(spark, sf_small):
    state = scratch_path(spark, "test-stopped-runs")

    def stop(_):
        raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        runs.run_workunits(spark, sf_small, state, task_function=stop)
    work = {os.path.join(path, name): os.stat(os.path.join(path, name)).st_mtime_ns for path, _, names in os.walk(f"{state}/work") for name in names}
    assert work
    got = {tuple(row) for row in runs.run_workunits(spark, sf_small, state).collect()}
    assert got == expected_runs(spark, sf_small)
    assert all(os.stat(path).st_mtime_ns == time for path, time in work.items())
    again = {tuple(row) for row in runs.run_workunits(spark, sf_small, state, task_function=stop).collect()}
    assert again == got
