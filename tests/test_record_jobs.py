"""Record jobs: reference SQL where it states the result, brute force otherwise."""

from __future__ import annotations

import json
import os
from urllib.parse import urlsplit

import pandas as pd
import pytest
from pyspark.sql import functions as F

from labcat.functions.links import canonicalize_links
from labcat.operators import nested
from labcat.plans import records as REC
from tests.compare import assert_same

CASES = [
    (REC.select_workunit_fields, REC.SELECT_WORKUNIT_FIELDS_SQL),
    (REC.drop_empty_sample_fields, REC.DROP_EMPTY_SAMPLE_FIELDS_SQL),
    (REC.strip_workunit_audit_fields, REC.STRIP_WORKUNIT_AUDIT_FIELDS_SQL),
    (REC.flag_employees, REC.FLAG_EMPLOYEES_SQL),
    (REC.attribute_maps, REC.ATTRIBUTE_MAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def python_link(url):
    """Straightforward per-link reading of the link rules, for comparison."""
    url = url.strip()
    try:
        parts = urlsplit(url)
    except ValueError:
        return None, None, None, None, "scheme"
    scheme = parts.scheme.lower()
    host = (parts.hostname or "").lower()
    if "://" not in url or not (scheme == "https" or (scheme == "http" and host == "localhost")):
        return None, None, None, None, "scheme"
    if "@" in parts.netloc:
        return None, None, None, None, "credentials"
    segs = parts.path.split("/")
    if len(segs) != 4 or segs[0] != "" or segs[3] != "show.html" or not segs[1] or not segs[2]:
        return None, None, None, None, "path"
    if not segs[2].isascii() or not segs[2].isalpha() or not segs[2].islower():
        return None, None, None, None, "type"
    ids = [p.split("=", 1)[1] if "=" in p else "" for p in parts.query.split("&") if p.split("=", 1)[0] == "id"]
    if not ids or not all(i.isascii() and i.isdigit() and int(i) > 0 for i in ids) or len({int(i) for i in ids}) != 1:
        return None, None, None, None, "id"
    port = parts.netloc.rsplit(":", 1)[1] if ":" in parts.netloc else ""
    default = {"https": "443", "http": "80"}[scheme]
    instance = f"{scheme}://{host}{':' + port if port and port != default else ''}/{segs[1]}"
    eid = int(ids[0])
    return instance, segs[2], eid, f"{instance}/{segs[2]}/show.html?id={eid}", None


# Made-up links covering each rule.
EDGE_LINKS = [
    "https://catalog.lab.invalid/catalog/sample/show.html?id=5",
    "  https://Catalog.LAB.invalid:443/catalog/sample/show.html?id=5&tab=x#frag ",
    "https://catalog.lab.invalid:8443/catalog/sample/show.html?id=5",
    "http://localhost:80/catalog/workunit/show.html?id=7",
    "http://localhost:8080/catalog/workunit/show.html?id=7",
    "http://catalog.lab.invalid/catalog/workunit/show.html?id=7",
    "https://user:pw@catalog.lab.invalid/catalog/workunit/show.html?id=7",
    "https://catalog.lab.invalid/catalog/Sample/show.html?id=7",
    "https://catalog.lab.invalid/catalog/sample/view.html?id=7",
    "https://catalog.lab.invalid/a/b/sample/show.html?id=7",
    "https://catalog.lab.invalid/catalog/sample/show.html?id=0",
    "https://catalog.lab.invalid/catalog/sample/show.html?id=7&id=8",
    "https://catalog.lab.invalid/catalog/sample/show.html?id=7&id=7",
    "https://catalog.lab.invalid/catalog/sample/show.html?id=x",
    "https://catalog.lab.invalid/catalog/sample/show.html",
    "ftp://catalog.lab.invalid/catalog/sample/show.html?id=7",
    "not a url",
]


def test_canonical_links_edge_cases(spark):
    df = spark.createDataFrame([(i, u) for i, u in enumerate(EDGE_LINKS)], "id long, url string")
    got = {r["id"]: tuple(r)[1:] for r in canonicalize_links(df).collect()}
    for i, u in enumerate(EDGE_LINKS):
        assert got[i] == python_link(u), u


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_canonical_links_on_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    links = pd.read_parquet(os.path.join(base, "entity_links.parquet"))
    got = {r["id"]: tuple(r)[1:] for r in REC.canonical_links(spark, base).collect()}
    assert len(got) == len(links)
    for lid, url in zip(links["id"], links["url"]):
        assert got[lid] == python_link(url), url


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_lookup_links_on_table(spark, request, folder):
    base = request.getfixturevalue(folder)
    links = pd.read_parquet(os.path.join(base, "entity_links.parquet"))
    names = {}
    for etype, table in REC.LINK_TARGETS.items():
        t = pd.read_parquet(os.path.join(base, f"{table}.parquet"), columns=["id", "name"])
        names.update({(etype, i): n for i, n in zip(t["id"], t["name"])})
    got = {r["id"]: tuple(r)[1:] for r in REC.lookup_links(spark, base).collect()}
    for lid, url in zip(links["id"], links["url"]):
        instance, etype, eid, _, reason = python_link(url)
        found = (etype, eid) in names
        if reason:
            want = (None, None, False, None, "rejected")
        else:
            status = "other_instance" if instance != "https://catalog.lab.invalid/catalog" else ("ok" if found else "not_found")
            want = (etype, eid, found, names.get((etype, eid)), status)
        assert got[lid] == want, url


def test_export_records_round_trip(spark, sf_odd):
    df = REC.export_workunit_records(spark, sf_odd)
    wu = pd.read_parquet(os.path.join(sf_odd, "workunits.parquet"))
    got = {r["id"]: r["json"] for r in df.collect()}
    for rec in wu.to_dict("records"):
        want = {}
        for k in REC.EXPORT_FIELDS:
            v = rec[k]
            if v is None or (isinstance(v, float) and pd.isna(v)):
                continue
            if k == "inputresource":
                v = [{kk: vv for kk, vv in (("classname", e["classname"]), ("id", e["id"])) if vv is not None} for e in v]
            elif k in ("id", "container_id", "application_id", "inputdataset_id"):
                v = int(v)
            want[k] = v
        assert got[rec["id"]] == json.dumps(want, ensure_ascii=False, separators=(",", ":"))


def test_flatten_structs(spark):
    df = spark.createDataFrame([(1, (2, (3, 4)))], "a long, b struct<x:long, inner:struct<p:long,q:long>>")
    out = nested.flatten_structs(df)
    assert out.columns == ["a", "b_x", "b_inner_p", "b_inner_q"]
    assert out.first() == (1, 2, 3, 4)
    clash = spark.createDataFrame([(1, 2, (3,))], "a long, b_a long, b struct<a:long>")
    with pytest.raises(nested.NameClashError):
        nested.flatten_structs(clash)


def test_normalize_and_strip(spark):
    df = spark.createDataFrame(
        [((1, "x", "2024"), [(2, "y")])],
        "rec struct<_id:long, _classname:string, created:string>, kids array<struct<_id:long, name:string>>",
    )
    out = nested.normalize_keys(df)
    assert out.schema.simpleString() == (
        "struct<kids:array<struct<id:bigint,name:string>>,rec:struct<classname:string,created:string,id:bigint>>"
    )
    stripped = nested.strip_fields(df, ["created"])
    assert stripped.schema["rec"].dataType.fieldNames() == ["_id", "_classname"]


def test_drop_empty_fields_drops_all_empty_columns(spark):
    df = spark.createDataFrame([(1, None, []), (2, None, None)], "id long, g string, tags array<string>")
    out = nested.drop_empty_fields(df, keep=("id",))
    assert out.columns == ["id"]
    df2 = spark.createDataFrame([(1, "", []), (2, None, ["a"])], "id long, g string, tags array<string>")
    assert [tuple(r) for r in nested.drop_empty_fields(df2).orderBy("id").collect()] == [(1, "", None), (2, None, ["a"])]


def test_attribute_map_last_wins(spark):
    df = spark.createDataFrame(
        [(1, [("a", "1"), ("b", "2"), ("a", "3")]), (2, []), (3, None)],
        "id long, customattribute array<struct<name:string,value:string>>",
    )
    rows = {r["id"]: r["m"] for r in df.select("id", REC.attribute_map(F.col("customattribute")).alias("m")).collect()}
    assert rows[1] == {"a": "3", "b": "2"} and rows[2] == {} and rows[3] is None
