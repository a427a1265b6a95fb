"""Task splitting, job fan-out and per-task user code: reference SQL on the
catalog folders, and small hand-made rows for the rules the catalog rarely
exercises."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from labcat.operators import tasks
from labcat.plans import tasks as TJ
from labcat.session import scratch_path
from tests.compare import assert_same

WU_SCHEMA = "id bigint, inputresource array<struct<classname:string,id:bigint>>, inputdataset_id bigint"
DS_SCHEMA = (
    "id bigint, attribute array<struct<name:string,position:string,type:string>>, "
    "item array<struct<field:array<struct<attributeposition:string,value:string>>>>"
)


@pytest.mark.parametrize("name", ["dispatch_resource_tasks", "fan_out_jobs", "process_tasks"])
def test_task_jobs_match_sql(spark, sf_odd, name):
    assert_same(getattr(TJ, name)(spark, sf_odd), sf_odd, getattr(TJ, name.upper() + "_SQL"))


def test_written_task_folders_hold_the_rows(spark, sf_small):
    out = scratch_path(spark, "test-task-folders")
    rows = TJ.dispatch_resource_tasks(spark, sf_small, out_dir=out)
    written = spark.read.parquet(out)
    assert sorted(map(tuple, written.select("workunit_id", "resource_id", "task").collect())) == sorted(
        map(tuple, rows.select("workunit_id", "resource_id", "task").collect())
    )


def test_fan_out_overrides_from_dataset_cells(spark):
    wu = spark.createDataFrame(
        [(1, [("resource", 5), ("resource", 5), ("resource", None), ("resource", 6)], 9), (2, [], 9), (3, None, 99), (4, None, None)],
        WU_SCHEMA,
    )
    params = spark.createDataFrame(
        [(2, {"fdr": "0.01", "mode": "fast", "enzyme": "trypsin"}), (1, {"fdr": "0.05"})], "workunit_id bigint, app_params map<string,string>"
    )
    ds = spark.createDataFrame(
        [(9, [("fdr", "1", "String"), ("Mode", "2", "String"), ("enzyme", "3", "String"), ("enzyme", "x", "String")],
          [([("1", "0.1"), ("3", "lysc")],), ([("2", "slow"), ("1", None)],), (None,)])],
        DS_SCHEMA,
    )
    got = {(r["workunit_id"], r["source"], r["resource_id"], r["row_pos"]): dict(r["params"])
           for r in tasks.fan_out_jobs(wu, params, ds).collect()}
    assert got == {
        (1, "resource", 5, None): {"fdr": "0.05"},
        (1, "resource", 6, None): {"fdr": "0.05"},
        (2, "dataset", None, 1): {"fdr": "0.1", "mode": "fast", "enzyme": "lysc"},
        (2, "dataset", None, 2): {"fdr": "", "mode": "fast", "enzyme": "trypsin"},
        (2, "dataset", None, 3): {"fdr": "0.01", "mode": "fast", "enzyme": "trypsin"},
    }


def test_strategy_and_task_name_check(spark, sf_small):
    from labcat.catalog import Catalog

    cat = Catalog(spark, sf_small)
    inputs = tasks.suffix_inputs(cat.workunits, cat.resources, ".raw")

    def by_parity(df):
        return df.withColumn("task", F.when(F.col("resource_id") % 2 == 0, F.lit("even")).otherwise(F.lit("odd one")))

    ok, bad = tasks.assign_tasks(inputs, by_parity)
    assert ok.where(F.col("task") != "even").count() == 0
    assert bad.where(F.col("task") != "odd one").count() == 0
    assert ok.count() + bad.count() == inputs.count()
    errors_dir = scratch_path(spark, "errors")
    TJ.dispatch_resource_tasks(spark, sf_small, errors_dir=errors_dir)
    assert spark.read.parquet(errors_dir).where("reason = 'no_resources'").count() == (
        cat.workunits.count() - inputs.select("workunit_id").distinct().count()
    )


def test_run_per_task_and_status(spark):
    rows = spark.createDataFrame(
        [(1, "work", 10, "a.raw", "p1/a.raw"), (1, "work", 11, ".raw", "p1/.raw"), (2, "work", 12, "b.raw", "/p2/x/b.raw")],
        "workunit_id bigint, task string, resource_id bigint, filename string, relativepath string",
    ).repartition(3)
    out = tasks.run_per_task(rows, TJ.converted_outputs, TJ.CONVERTED_SCHEMA)
    got = sorted(((r["workunit_id"], r["name"], r["relativepath"], r["ok"]) for r in out.collect()), key=str)
    assert got == sorted([(1, None, None, False), (1, "a.mzML", "p1/a.mzML", True), (2, "b.mzML", "p2/x/b.mzML", True)], key=str)
    status = {r["workunit_id"]: r["status"] for r in tasks.task_status(out, rows).collect()}
    assert status == {1: "failed", 2: "available"}


def test_run_per_task_calls_only_with_one_task(spark):
    def check(group: pd.DataFrame) -> pd.DataFrame:
        assert group["task"].nunique() == 1 and group["workunit_id"].nunique() == 1
        return group[["workunit_id", "task"]].head(1).assign(n=len(group))

    rows = spark.range(200).select((F.col("id") % 7).alias("workunit_id"), (F.col("id") % 3).cast("string").alias("task"))
    out = tasks.run_per_task(rows, check, "workunit_id bigint, task string, n bigint")
    assert out.agg(F.sum("n")).first()[0] == 200


def test_large_task_spreads_over_files(spark):
    import glob
    import os

    hot = spark.range(500).selectExpr("7 AS workunit_id", "'work' AS task", "id AS resource_id")
    cold = spark.range(20).selectExpr("id + 100 AS workunit_id", "'work' AS task", "id AS resource_id")
    rows = hot.unionByName(cold)
    out = scratch_path(spark, "test-spread")
    tasks.write_tasks(rows, out, rows_per_file=100)
    hot_files = glob.glob(os.path.join(out, "workunit_id=7", "task=work", "*.parquet"))
    cold_files = glob.glob(os.path.join(out, "workunit_id=100", "task=work", "*.parquet"))
    assert len(hot_files) > 1 and len(cold_files) == 1
    assert spark.read.parquet(out).count() == 520


def test_task_folders_are_complete_parquet_tables(spark):
    import os

    rows = spark.range(3000).selectExpr("id % 700 AS workunit_id", "concat('t', id % 2) AS task", "id AS resource_id", "if(id > 5, 'a', null) AS name")
    out = scratch_path(spark, "test-folders")
    tasks.write_tasks(rows, out)
    read = spark.read.parquet(out).select(*rows.columns)
    assert read.exceptAll(rows.selectExpr("int(workunit_id)", "task", "resource_id", "name")).count() == 0 and read.count() == 3000
    # One file for each folder and nothing beside it: every further file costs as much again.
    files = [names for _, folders, names in os.walk(out) if not folders]
    assert len(files) == 700 and all(len(names) == 1 for names in files)
    assert os.path.exists(f"{out}/_SUCCESS")


def test_user_code_is_called_once_per_task(spark):
    rows = spark.range(0, 25_000, 1, 5).selectExpr("IF(id < 24000, 7, id % 5) AS workunit_id", "'work' AS task", "id AS resource_id")

    def sizes(group):
        return group[["workunit_id", "task"]].head(1).assign(n=len(group))

    calls = tasks.run_per_task(rows, sizes, "workunit_id bigint, task string, n bigint").collect()
    assert {c["workunit_id"]: c["n"] for c in calls} == {7: 24_000} | {i: 200 for i in range(5)} and len(calls) == 6
