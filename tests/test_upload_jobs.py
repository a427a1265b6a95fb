"""Uploads of run folders: reference SQL, what is transferred and registered, and made-up runs."""

from __future__ import annotations

import hashlib
import os

import pytest

from labcat.plans import uploads
from labcat.session import scratch_path
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_uploads_match_sql(spark, request, folder):
    base, out = request.getfixturevalue(folder), scratch_path(spark, "test-uploads")
    rows = uploads.upload_run_folders(spark, base, out)
    assert assert_same(rows, base, uploads.UPLOAD_RUN_FOLDERS_SQL) > 0
    sums = {r.id: r.checksum for r in rows.where("outcome = 'upload'").collect()}
    assert {r.id: r.checksum for r in spark.read.parquet(f"{out}/transferred").collect()} == sums
    assert sum(len(names) for _, _, names in os.walk(f"{out}/files")) == len(sums)
    new = spark.read.parquet(f"{out}/resources").join(rows.where("resource_id IS NOT NULL").selectExpr("resource_id AS id", "checksum"), "id")
    assert new.where("checksum = filechecksum AND storage_id IS NOT NULL").count() == new.count() == rows.where("resource_id IS NOT NULL").count()


def test_runs_upload_in_order(spark):
    # Made up for the test: (id, workunit, container, name, content); workunit 4 has two files of one name.
    made = [
        (1, 1, 9, "b", "new"), (2, 1, 9, "a", "new"), (3, 1, 9, "c", "held"), (4, 2, 9, "z", "new"), (5, 2, 9, "y", "new"),
        (6, 3, 8, "a", "new"), (7, 4, 9, "a", "x"), (8, 4, 9, "a", "y"), (9, 5, 9, "a", "x"),
    ]
    rows = [(i, w, c, n, hashlib.md5(text.encode()).hexdigest()) for i, w, c, n, text in made]
    files = spark.createDataFrame(rows, "id long, workunit_id long, container_id long, name string, checksum string")
    held = hashlib.md5(b"held").hexdigest()
    resources = spark.createDataFrame([(70, 9, held), (60, 9, held), (50, 8, held)], "id long, container_id long, filechecksum string")
    got = {r.id: (r.outcome, r.resource_id, r.linked_id) for r in uploads.decide_run_uploads(files, resources).collect()}
    assert got == {
        2: ("upload", 71, None), 1: ("skip", None, None), 3: ("link", 72, 60), 5: ("link", 73, 71), 4: ("link", 74, 71),
        6: ("upload", 75, None), 7: ("rejected", None, None), 8: ("rejected", None, None), 9: ("upload", 76, None),
    }
