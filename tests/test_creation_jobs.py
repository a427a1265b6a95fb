"""Workunit creation, workflow steps, kit barcodes and write-report splits on
small hand-made rows."""

from __future__ import annotations

import base64

import pytest

from labcat.operators import creation, kits, writes
from labcat.plans import requests
from tests.compare import assert_same

REQUEST_SCHEMA = (
    "request_id bigint, container_id bigint, application_id bigint, workunit_name string, description string, "
    "parameters map<string,string>, resources map<string,string>, links map<string,string>, "
    "dataset struct<name:string,base64:string>, input_resource_ids array<bigint>, input_dataset_id bigint"
)


def _b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def test_create_workunits_splits_and_sets_status(spark):
    requests = spark.createDataFrame(
        [
            (1, 10, 5, "full", "", {"a": "1", "b": None}, {"out.txt": _b64("hello")},
             {"web": "https://x.example.org/p"}, ("table", _b64("Name,Value\nx,1\ny,2\n")), [7, 8], None),
            (2, 10, 5, "bad file", "", None, {"broken.txt": "@@"}, None, None, None, None),
            (3, 10, 5, "bad link", "", {"k": "v"}, None, {"rel": "not/a/url"}, None, None, 4),
            (4, 10, 5, "only inputs", "", None, None, None, None, [1, 2], 3),
            (5, 11, 6, "empty table", "", None, None, None, ("t", _b64("")), None, None),
        ],
        REQUEST_SCHEMA,
    )
    out = creation.create_workunits(requests, {"workunits": 100, "resources": 50, "parameters": 20, "links": 0, "datasets": 9})
    wus = {r["request_id"]: r for r in out["workunits"].collect()}
    assert {k: (v["id"], v["status"]) for k, v in wus.items()} == {
        1: (101, "available"), 2: (102, "failed"), 3: (103, "failed"), 5: (104, "failed"),
    }
    assert [(e["classname"], e["id"]) for e in wus[1]["inputresource"]] == [("resource", 7), ("resource", 8)]
    assert [r["request_id"] for r in out["rejected"].collect()] == [4]
    res = {r["name"]: r for r in out["resources"].collect()}
    assert res["out.txt"]["id"] == 51 and res["out.txt"]["size"] == 5 and res["broken.txt"]["status"] == "failed"
    params = sorted((r["id"], r["workunit_id"], r["key"], r["value"]) for r in out["parameters"].collect())
    assert params == [(21, 101, "a", "1"), (22, 101, "b", ""), (23, 103, "k", "v")]
    ds = {r["workunit_id"]: r for r in out["datasets"].collect()}
    assert ds[101]["columns"] == ["Name", "Value"] and ds[101]["n_rows"] == 2 and ds[101]["id"] == 10
    assert ds[104]["n_rows"] == 0


def test_workflow_steps_found_or_created_once(spark):
    wu = spark.createDataFrame(
        [(1, 100, 7, "ann", None), (2, 100, 7, "bob", 5), (3, 200, 7, "ann", None), (4, 100, 8, "cy", None), (5, 100, 9, "x", None)],
        "id bigint, container_id bigint, application_id bigint, createdby string, inputdataset_id bigint",
    )
    templates = spark.createDataFrame([(7, 1, 11), (8, 1, 12)], "application_id bigint, template_id bigint, template_step_id bigint")
    workflows = spark.createDataFrame([(40, 200, 1)], "id bigint, container_id bigint, template_id bigint")
    steps = spark.createDataFrame(
        [(90, 40, 11, 3, "ann", None)],
        "id bigint, workflow_id bigint, template_step_id bigint, workunit_id bigint, supervisor string, dataset_id bigint",
    )
    new_wf, new_st, skipped = creation.register_workflow_steps(wu, templates, workflows, steps, 40, 90)
    assert [(r["id"], r["container_id"], r["template_id"]) for r in new_wf.collect()] == [(41, 100, 1)]
    got = sorted((r["id"], r["workflow_id"], r["template_step_id"], r["workunit_id"], r["dataset_id"]) for r in new_st.collect())
    assert got == [(91, 41, 11, 1, None), (92, 41, 11, 2, 5), (93, 41, 12, 4, None)]
    assert [r["workunit_id"] for r in skipped.collect()] == [5]
    all_wf, all_st = workflows.unionByName(new_wf), steps.unionByName(new_st)
    again_wf, again_st, _ = creation.register_workflow_steps(wu, templates, all_wf, all_st, 41, 93)
    assert again_wf.count() == 0 and again_st.count() == 0


def test_enabled_barcodes_keep_list_order(spark):
    members = [(30, "C", "TTTT", "TTTT", "AAAA", "i5", "true"), (10, "A", "ACGT", "TGCA", "ACGT", "i7", "true"),
               (20, "B", "GGAA", "AAGG", "TTCC", "i7", "True"), (99, *[None] * 6)]
    fields = "id:bigint,name:string,sequence:string,reversesequence:string,reversecomplementsequence:string,type:string,enabled:string"
    kit = spark.createDataFrame([(1, members), (2, None)], f"id bigint, multiplexid array<struct<{fields}>>")
    got = [(r["pos"], r["name"]) for r in kits.enabled_barcodes(kit).orderBy("pos").collect()]
    assert got == [(1, "C"), (2, "A")]


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_kits_and_reports_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(requests.enabled_barcodes(spark, base), base, requests.ENABLED_BARCODES_SQL)
    assert_same(requests.write_report_outcomes(spark, base), base, requests.WRITE_REPORT_OUTCOMES_SQL)


def test_split_write_reports(spark):
    reports = spark.createDataFrame(
        [(1, None, "Workunit 11 removed successfully."), (2, "locked", "Workunit 12 removed successfully."),
         (3, "", "Resource 13 removed successfully. (cascade)"), (4, None, "Workunit 14 could not be removed"),
         (5, None, None)],
        "request_id bigint, errorreport string, deletionreport string",
    )
    got = {r["request_id"]: (r["outcome"], r["deleted_id"], r["error"]) for r in writes.split_write_reports(reports).collect()}
    assert got == {
        1: ("success", 11, None),
        2: ("error", None, "locked"),
        3: ("success", 13, None),
        4: ("error", None, "Workunit 14 could not be removed"),
        5: ("error", None, None),
    }


def test_large_requests_keep_their_own_rows(spark):
    requests = spark.range(1, 41).selectExpr(
        "int(id) AS request_id", "10 AS container_id", "5 AS application_id", "concat('run', id) AS workunit_name",
        "'' AS description",
        "map_from_arrays(transform(sequence(1, 150), i -> concat('k', i)), transform(sequence(1, 150), i -> string(id))) AS parameters",
        "CAST(NULL AS map<string,string>) AS resources", "CAST(NULL AS map<string,string>) AS links",
        "CAST(NULL AS struct<name:string,base64:string>) AS dataset", "CAST(NULL AS array<bigint>) AS input_resource_ids",
        "CAST(NULL AS bigint) AS input_dataset_id",
    )
    out = creation.create_workunits(requests, {})
    owners = {r["id"]: str(r["request_id"]) for r in out["workunits"].collect()}
    rows = out["parameters"].collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 6001))
    assert all(owners[r["workunit_id"]] == r["value"] for r in rows)
