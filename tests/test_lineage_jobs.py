"""Reference audit and failure tracing over the catalog tables."""

from __future__ import annotations

import pytest

from labcat.catalog import Catalog
from labcat.plans import lineage
from labcat.session import scratch_path
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_audit_matches_reference_sql(spark, request, folder):
    base, out = request.getfixturevalue(folder), scratch_path(spark, "dangling")
    audit = lineage.audit_references(spark, base, out)
    assert_same(audit, base, lineage.AUDIT_REFERENCES_SQL)
    assert spark.read.parquet(out).count() == audit.agg({"dangling": "sum"}).first()[0]


def by_hand(workunits: list, resources: list) -> dict[int, tuple[int, int]]:
    """Affected workunits by repeated passes over everything, until nothing changes."""
    files = {r["id"]: r for r in resources}
    inputs = {w["id"]: {e["id"] for e in w["inputresource"] or [] if e and e["id"] in files} for w in workunits}
    failed = {w: sum((files[i]["status"] or "").lower() == "failed" for i in ids) for w, ids in inputs.items()}
    steps = {w: 1 for w, count in failed.items() if count}
    while True:
        at = max(steps.values(), default=0)
        new = {w for w, ids in inputs.items() if w not in steps and any(steps.get(files[i]["workunit_id"]) == at for i in ids)}
        if not new:
            return {w: (s, failed[w]) for w, s in steps.items()}
        steps |= dict.fromkeys(new, at + 1)


@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_affected_workunits_match_a_plain_search(spark, request, folder):
    cat = Catalog(spark, request.getfixturevalue(folder))
    got = lineage.affected_workunits(spark, cat.base_dir).collect()
    want = by_hand(cat.workunits.select("id", "inputresource").collect(), cat.resources.select("id", "workunit_id", "status").collect())
    assert {r["id"]: (r["steps"], r["failed_inputs"]) for r in got} == want and len(got) == len(want)


def test_chains_and_loops_end(spark):
    workunits = spark.createDataFrame(
        [(1, [("resource", 10)]), (2, [("resource", 11), ("resource", 12)]), (3, [("resource", 13)]), (4, [("resource", 14)]), (5, None)],
        "id long, inputresource array<struct<classname string, id long>>",
    )
    resources = spark.createDataFrame(
        [(10, 9, "Failed"), (11, 1, "available"), (12, 3, "available"), (13, 2, "available"), (14, 4, "available")],
        "id long, workunit_id long, status string",
    )
    got = lineage.trace_failed_inputs(workunits, resources, scratch_path(spark, "loops"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (2, 2, 0), (3, 3, 0)]
