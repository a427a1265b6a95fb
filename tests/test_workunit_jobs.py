"""Workunit jobs against their reference SQL on the test catalogs."""

from __future__ import annotations

import pytest

from labcat.plans import workunits as W
from tests.compare import assert_same

CASES = [
    (W.unfinished_workunits, W.UNFINISHED_WORKUNITS_SQL),
    (W.filter_workunits, W.FILTER_WORKUNITS_SQL),
    (W.workunits_created_between, W.WORKUNITS_CREATED_BETWEEN_SQL),
    (W.page_workunits, W.PAGE_WORKUNITS_SQL),
    (W.sort_unfinished_workunits, W.SORT_UNFINISHED_WORKUNITS_SQL),
    (W.creation_times, W.CREATION_TIMES_SQL),
    (W.load_workunits, W.LOAD_WORKUNITS_SQL),
    (W.resolve_creators, W.RESOLVE_CREATORS_SQL),
    (W.workunit_order_project, W.WORKUNIT_ORDER_PROJECT_SQL),
    (W.workunit_reference_edges, W.WORKUNIT_REFERENCE_EDGES_SQL),
    (W.order_sequences, W.ORDER_SEQUENCES_SQL),
    (W.output_folders, W.OUTPUT_FOLDERS_SQL),
    (W.workunit_definitions, W.WORKUNIT_DEFINITIONS_SQL),
    (W.parameter_maps, W.PARAMETER_MAPS_SQL),
    (W.workunit_parameter_report, W.WORKUNIT_PARAMETER_REPORT_SQL),
    (W.orphan_job_report, W.ORPHAN_JOB_REPORT_SQL),
    (W.missing_project_folders, W.MISSING_PROJECT_FOLDERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)
