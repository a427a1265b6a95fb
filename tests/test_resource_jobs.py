"""Resource jobs against their reference SQL on the test catalogs."""

from __future__ import annotations

import pytest

from labcat.plans import resources as R
from tests.compare import assert_same

CASES = [
    (R.resource_paths, R.RESOURCE_PATHS_SQL),
    (R.resource_locations, R.RESOURCE_LOCATIONS_SQL),
    (R.safe_names, R.SAFE_NAMES_SQL),
    (R.parse_run_paths, R.PARSE_RUN_PATHS_SQL),
    (R.classify_paths, R.CLASSIFY_PATHS_SQL),
    (R.filter_resource_globs, R.FILTER_RESOURCE_GLOBS_SQL),
    (R.duplicate_names, R.DUPLICATE_NAMES_SQL),
    (R.first_match, R.FIRST_MATCH_SQL),
    (R.ingest_statistics, R.INGEST_STATISTICS_SQL),
    (R.follow_references, R.FOLLOW_REFERENCES_SQL),
    (R.join_many_inputs, R.JOIN_MANY_INPUTS_SQL),
    (R.lookup_by_ids, R.LOOKUP_BY_IDS_SQL),
    (R.input_exists_flags, R.INPUT_EXISTS_FLAGS_SQL),
    (R.filter_by_keys, R.FILTER_BY_KEYS_SQL),
    (R.annotate_resources, R.ANNOTATE_RESOURCES_SQL),
    (R.samples_of_workunit, R.SAMPLES_OF_WORKUNIT_SQL),
    (R.inputs_by_application, R.INPUTS_BY_APPLICATION_SQL),
    (R.union_results, R.UNION_RESULTS_SQL),
    (R.path_conflicts, R.PATH_CONFLICTS_SQL),
    (R.resolve_input_manifest, R.RESOLVE_INPUT_MANIFEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "sf_odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def test_glob_translation():
    from labcat.operators.paths import glob_to_regex
    import re

    assert re.fullmatch(glob_to_regex("*.txt"), "dir1/test.txt")
    assert re.fullmatch(glob_to_regex("test.txt"), "test.txt")
    assert not re.fullmatch(glob_to_regex("test.txt"), "dir/test.txt")
    assert re.fullmatch(glob_to_regex("f[0-9]?.raw"), "f1a.raw")
    assert not re.fullmatch(glob_to_regex("f[!0-9].raw"), "f1.raw")
