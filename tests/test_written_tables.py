"""The tables that write jobs leave behind, read back from where they were written."""

from __future__ import annotations

from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.operators import writes
from labcat.plans import resources, workunits
from labcat.session import scratch_path


def test_loading_again_replaces_both_tables(spark, sf_odd):
    out = scratch_path(spark, "loaded")
    first = sorted(workunits.load_workunits(spark, sf_odd, out).collect(), key=str)
    again = sorted(workunits.load_workunits(spark, sf_odd, out).collect(), key=str)
    assert first == again
    rejected = writes.read_latest(spark, f"{out}/quarantine")
    assert rejected.count() + len(again) == Catalog(spark, sf_odd).workunits.count()
    assert {r["reason"] for r in rejected.collect()} <= {"bad_created", "bad_status"}


def test_upserts_by_key_keep_other_rows(spark):
    path = scratch_path(spark, "upserts")
    for rows in ([(1, "a"), (2, "b")], [(2, "c"), (3, "d")], []):
        writes.upsert_by_key(spark, spark.createDataFrame(rows, "key long, value string"), ["key"], path)
    assert sorted(map(tuple, writes.read_latest(spark, path).collect())) == [(1, "a"), (2, "c"), (3, "d")]


def test_registered_outputs_complete_rows_and_failures(spark):
    current = spark.createDataFrame(
        [(5, "a.txt", "p1/a.txt", "old", 1, 10, 1, 3, "failed", None)],
        "id long, name string, relativepath string, filechecksum string, size long, workunit_id long,"
        " container_id long, storage_id long, status string, created timestamp",
    )
    outputs = spark.createDataFrame(
        [(10, "a.txt", "p1/a.txt", "new", 2, "if_exists"), (10, "b.txt", "p1/b.txt", "b", 3, "no"),
         (10, "c.txt", "p1/c.txt", "c", 4, "required"), (99, "d.txt", "p1/d.txt", "d", 5, "no")],
        "workunit_id long, name string, relativepath string, filechecksum string, size long, policy string",
    )
    owners = spark.createDataFrame([(10, 1, 7)], "id long, container_id long, application_id long")
    applications = spark.createDataFrame([(7, 3)], "id long, storage_id long")
    nxt, failed = writes.apply_registered_outputs(current, writes.register_outputs(current, outputs), owners, applications)
    got = {r["name"]: (r["id"], r["filechecksum"], r["container_id"], r["storage_id"], r["status"]) for r in nxt.collect()}
    assert got == {"a.txt": (5, "new", 1, 3, "available"), "b.txt": (6, "b", 1, 3, "available")}
    assert nxt.where("name = 'b.txt' AND created IS NOT NULL").count() == 1
    assert {(r["name"], r["reason"]) for r in failed.collect()} == {("c.txt", "missing"), ("d.txt", "unknown_workunit")}


def test_manifests_with_conflicts_are_kept_apart(spark, sf_mid):
    out = scratch_path(spark, "manifests")
    every = resources.resolve_input_manifest(spark, sf_mid, out)
    accepted, rejected = (spark.read.parquet(f"{out}/{name}") for name in ("accepted", "rejected"))
    assert accepted.where("conflict").count() == 0 and accepted.count() + rejected.count() == every.count()
    assert accepted.join(rejected, "workunit_id").count() == 0


def test_links_are_updated_inserted_or_refused(spark):
    links = spark.createDataFrame(
        [(4, "workunit", 1, "Report", "old"), (3, "workunit", 1, "Report", "older"), (9, "workunit", 2, "report", "x")],
        "id long, parent_classname string, parent_id long, name string, url string",
    )
    batch = spark.createDataFrame(
        [("workunit", 1, "Report", "u1", "required"), ("workunit", 2, "Report", "u2", "if_exists"),
         ("workunit", 3, "Report", "u3", "required"), ("workunit", 4, "Report", "u4", "no")],
        "parent_classname string, parent_id long, name string, url string, policy string",
    )
    outcomes = writes.register_links(links, batch)
    got = {r["parent_id"]: (r["outcome"], r["link_id"]) for r in outcomes.collect()}
    assert got == {1: ("update", 3), 2: ("insert", 10), 3: ("fail", None), 4: ("insert", 11)}
    urls = {r["id"]: r["url"] for r in writes.apply_links(links, outcomes).collect()}
    assert urls == {4: "old", 3: "u1", 9: "x", 10: "u2", 11: "u4"}


def test_upserts_fill_new_rows_and_attributes_change_only_in_the_batch(spark):
    current = spark.createDataFrame([(1, "a", "old", None, "u")], "id long, name string, created string, modified timestamp, createdby string")
    nxt, _ = writes.upsert_entities(
        current, spark.createDataFrame([(1, "b")], "id long, name string"), spark.createDataFrame([("new", "v")], "name string, createdby string"), ["name"]
    )
    rows = {r["id"]: r for r in nxt.collect()}
    assert (rows[1]["name"], rows[1]["created"], rows[1]["origin"]) == ("b", "old", "updated")
    assert rows[2]["created"] and rows[2]["modified"] and rows[2]["createdby"] == "v"

    samples = spark.createDataFrame(
        [(1, None), (2, [("x", "1"), ("x", "2")]), (3, [("x", "1")])], "id long, customattribute array<struct<name:string,value:string>>"
    )
    batch = spark.createDataFrame([(3, "replace", {"y": "2"})], "id long, mode string, new_attributes map<string,string>")
    old = samples.select("id", F.create_map().cast("map<string,string>").alias("attributes"))
    after = writes.apply_attribute_lists(samples, writes.merge_attribute_maps(old, batch), batch)
    assert {r["id"]: r["customattribute"] for r in after.collect()} == {1: None, 2: [("x", "1"), ("x", "2")], 3: [("y", "2")]}
