"""Staging manifests: reference SQL on the catalog folders, and the files and reports the jobs write."""

from __future__ import annotations

import csv
import glob

import pytest

from labcat.operators.manifests import target_conflicts
from labcat.plans import manifests as M
from labcat.session import scratch_path
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["build_workunit_manifest", "resource_dataset_inputs"])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert assert_same(getattr(M, name)(spark, base), base, getattr(M, name.upper() + "_SQL")) > 0


def test_conflicts_of_targets(spark):
    # Made up for the test.
    targets = [(1, "a"), (1, "a/b"), (1, "a/b/c"), (1, "ab"), (2, "a/b"), (2, "a/b"), (2, "x"), (3, ""), (3, "/r"), (3, "c:d"), (4, None)]
    found = target_conflicts(spark.createDataFrame(targets, "workunit_id long, target string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "a/b", "nested"), (1, "a/b/c", "nested"), (2, "a/b", "repeated"),
        (3, "", "empty"), (3, "/r", "absolute"), (3, "/r", "nested"), (3, "c:d", "colon"), (4, "", "empty"),
    ]


def test_manifest_files_and_reasons(spark, sf_mid):
    out = scratch_path(spark, "test-manifests")
    rows = M.build_workunit_manifest(spark, sf_mid, out_dir=out)
    accepted, rejected = spark.read.parquet(f"{out}/accepted"), spark.read.parquet(f"{out}/rejected")
    assert accepted.count() == rows.where("NOT rejected").count() > 0
    with_rows = rejected.join(rows, "workunit_id", "left_semi")
    assert with_rows.select("workunit_id").distinct().count() == rows.where("rejected").select("workunit_id").distinct().count() > 0
    one = accepted.where("kind = 'annotation'").first()["workunit_id"]
    with open(glob.glob(f"{out}/annotations/workunit_id={one}/part-*")[0], encoding="utf-8", newline="") as file:
        lines = list(csv.DictReader(file))
    inputs = accepted.where(f"workunit_id = {one} AND resource_id IS NOT NULL").collect()
    assert sorted(int(line["resource_id"]) for line in lines) == sorted(row["resource_id"] for row in inputs)
    assert all(line["sample_id"] in ("", line["resource_sample_id"]) for line in lines)


def test_dataset_tables_hold_the_file_column(spark, sf_mid):
    out = scratch_path(spark, "test-dataset-inputs")
    rows = M.resource_dataset_inputs(spark, sf_mid, out_dir=out)
    one = rows.first()
    wanted = [r["filename"] for r in rows.where(f"dataset_id = {one['dataset_id']}").orderBy("row_pos").collect()]
    with open(glob.glob(f"{out}/tables/dataset_id={one['dataset_id']}/part-*")[0], encoding="utf-8", newline="") as file:
        assert [line[one["file_column"]] for line in csv.DictReader(file)] == wanted
    accepted = spark.read.parquet(f"{out}/accepted")
    assert accepted.groupBy("target").count().where("count > 1").count() == 0
