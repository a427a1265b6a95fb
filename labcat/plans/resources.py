"""Jobs over resources (files on storages) and the references they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.functions.text import file_name, norm_status, safe_name, strip_leading_slashes
from labcat.operators import ordering, paths, relations
from labcat.plans.sqlparts import file_name_sql, norm_status_sql, safe_name_sql, strip_leading_sql
from labcat.session import scratch_path

# --------------------------------------------------------------------------
# Paths and locations.


def resource_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage-relative path, absolute path, stored file name and scp prefix."""
    cat = Catalog(spark, base_dir)
    res = cat.resources.select("id", "relativepath", "storage_id")
    return paths.with_resource_paths(res, cat.dimension("storages")).select(
        "id", "relative_path", "absolute_path", "filename", "scp_prefix"
    )


RESOURCE_PATHS_SQL = f"""
SELECT r.id, {strip_leading_sql('r.relativepath')} AS relative_path,
       CASE WHEN s.id IS NOT NULL THEN regexp_replace(s.basepath, '/+$', '') || '/' || {strip_leading_sql('r.relativepath')} END
         AS absolute_path,
       {file_name_sql(strip_leading_sql('r.relativepath'))} AS filename,
       CASE WHEN s.protocol = 'scp' THEN s.host || ':' || s.basepath END AS scp_prefix
FROM resources r LEFT JOIN storages s ON s.id = r.storage_id
"""


def resource_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where to fetch each resource: host and path for copy storages, a URL
    for web storages, or an error."""
    cat = Catalog(spark, base_dir)
    res = cat.resources.select("id", "relativepath", "storage_id")
    return paths.fetch_locations(paths.with_resource_paths(res, cat.dimension("storages")))


RESOURCE_LOCATIONS_SQL = f"""
SELECT id,
  CASE WHEN err IS NULL AND protocol IN ('scp', 'file') THEN 'ssh' WHEN err IS NULL AND protocol = 'https' THEN 'http' END AS kind,
  CASE WHEN err IS NULL AND protocol IN ('scp', 'file') THEN host END AS host,
  CASE WHEN err IS NULL AND protocol IN ('scp', 'file') THEN regexp_replace(basepath, '/+$', '') || '/' || rel END AS path,
  CASE WHEN err IS NULL AND protocol = 'https' THEN regexp_replace(access_url, '/+$', '') || '/' || rel END AS url,
  err AS error
FROM (
  SELECT r.id, s.protocol, s.host, s.basepath, s.access_url, {strip_leading_sql('r.relativepath')} AS rel,
         CASE WHEN s.id IS NULL THEN 'no_storage' WHEN s.protocol = 'https' AND s.access_url IS NULL THEN 'no_access' END AS err
  FROM resources r LEFT JOIN storages s ON s.id = r.storage_id)
"""


def safe_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Path-safe forms of sample, application and resource names."""
    cat = Catalog(spark, base_dir)
    parts = [
        cat.table(table).select(F.lit(entity).alias("entity"), "id", "name")
        for entity, table in (("sample", "samples"), ("application", "applications"), ("resource", "resources"))
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.withColumn("safe_name", safe_name("name"))


SAFE_NAMES_SQL = f"""
SELECT entity, id, name, {safe_name_sql('name')} AS safe_name FROM (
  SELECT 'sample' AS entity, id, name FROM samples
  UNION ALL SELECT 'application', id, name FROM applications
  UNION ALL SELECT 'resource', id, name FROM resources)
"""


def parse_run_paths(spark: SparkSession, base_dir: str, prefix: str = "p") -> DataFrame:
    """Container, technology and application name parsed from each resource
    path by the instrument run-path convention; ``ok`` false otherwise."""
    res = Catalog(spark, base_dir).resources.select("id", "relativepath")
    parsed = paths.parse_run_path("relativepath", prefix)
    return res.select("id", *[c.alias(n) for n, c in parsed.items()])


_RUN_PATH_SQL_RE = "p([0-9]+)/([A-Za-z]+)/([A-Z0-9_]*_[0-9]+)/[a-z]+_[0-9]{8}_[A-Za-z0-9_]+/[^/]*"

PARSE_RUN_PATHS_SQL = f"""
SELECT id,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(relativepath, '^{_RUN_PATH_SQL_RE}$', 1) AS BIGINT) END AS container_id,
  CASE WHEN ok THEN regexp_extract(relativepath, '^{_RUN_PATH_SQL_RE}$', 2) END AS technology,
  CASE WHEN ok THEN regexp_extract(relativepath, '^{_RUN_PATH_SQL_RE}$', 3) END AS application_name,
  ok
FROM (SELECT id, relativepath, coalesce(regexp_full_match(relativepath, '{_RUN_PATH_SQL_RE}', 's'), false) AS ok FROM resources)
"""


def classify_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Application (first matching rule), container and sample id of each
    resource path."""
    cat = Catalog(spark, base_dir)
    return paths.classify_paths(cat.resources.select("id", "relativepath"), cat.dimension("applications"))


CLASSIFY_PATHS_SQL = """
SELECT id, application_id, container_id, sample_id,
       CASE WHEN application_id IS NULL THEN 'no_application' END AS reason
FROM (
  SELECT r.id,
    (SELECT min(a.id) FROM applications a WHERE regexp_full_match(a.name, '[A-Z]+_[0-9]+')
       AND contains(r.relativepath, '/' || a.name || '/')) AS application_id,
    TRY_CAST(NULLIF(regexp_extract(r.relativepath, '^p([0-9]+)/', 1), '') AS BIGINT) AS container_id,
    CASE WHEN regexp_matches(r.relativepath,
         'p[0-9]+/(?:Proteomics|Metabolomics)/[A-Z]+_[1-9]/.*_[0-9]{3}(?:_C[0-9]+)?_S([0-9]{6,})_.*\\.(?:raw|zip)$', 's')
      THEN TRY_CAST(regexp_extract(r.relativepath,
         'p[0-9]+/(?:Proteomics|Metabolomics)/[A-Z]+_[1-9]/.*_[0-9]{3}(?:_C[0-9]+)?_S([0-9]{6,})_.*\\.(?:raw|zip)$', 1, 's') AS BIGINT)
    END AS sample_id
  FROM resources r)
"""


def filter_resource_globs(
    spark: SparkSession,
    base_dir: str,
    include: tuple[str, ...] = ("*.raw", "*.zip"),
    exclude: tuple[str, ...] = ("scratch/*", "*_001_*"),
) -> DataFrame:
    """Resources whose whole path matches an include glob and no exclude glob."""
    res = Catalog(spark, base_dir).resources.select("id", "relativepath")
    return paths.filter_globs(res, "relativepath", include, exclude)


FILTER_RESOURCE_GLOBS_SQL = """
SELECT id, relativepath FROM resources
WHERE regexp_full_match(relativepath, '.*\\.raw|.*\\.zip', 's')
  AND NOT regexp_full_match(relativepath, 'scratch/.*|.*_001_.*', 's')
"""


# --------------------------------------------------------------------------
# Batches and checksums.


def duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names occurring more than once among one workunit's resources."""
    res = Catalog(spark, base_dir).resources
    return (
        res.groupBy("workunit_id", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .orderBy("workunit_id", "name")
    )


DUPLICATE_NAMES_SQL = """
SELECT workunit_id, name, count(*) AS n FROM resources GROUP BY workunit_id, name HAVING count(*) > 1
"""


def first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each checksum: the lowest resource id holding it, the number of
    holders and of distinct containers.

    Reduced per (checksum, container) first and then per checksum, so a
    checksum shared by a third of all files is still combined map-side.
    """
    res = Catalog(spark, base_dir).resources.where(F.col("filechecksum").isNotNull())
    per_container = res.groupBy("filechecksum", "container_id").agg(
        F.min("id").alias("_min"), F.count(F.lit(1)).alias("_n")
    )
    return per_container.groupBy(F.col("filechecksum").alias("checksum")).agg(
        F.min("_min").alias("resource_id"),
        F.sum("_n").alias("n_holders"),
        F.count(F.lit(1)).alias("containers"),
    )


FIRST_MATCH_SQL = """
SELECT filechecksum AS checksum, min(id) AS resource_id, count(*) AS n_holders,
       count(DISTINCT container_id) AS containers
FROM resources WHERE filechecksum IS NOT NULL GROUP BY filechecksum
"""


def ingest_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and total size per container, plus one overall row (container null)."""
    res = Catalog(spark, base_dir).resources.select("container_id", "size")
    agg = res.rollup("container_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.grouping_id().alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 0, F.col("container_id")).alias("container_id"),
        "n_files",
        "total_bytes",
        (F.col("total_bytes") / F.lit(1073741824)).alias("total_gib"),
    ).orderBy(F.col("container_id").asc_nulls_last())


INGEST_STATISTICS_SQL = """
SELECT container_id, count(*) AS n_files, CAST(coalesce(sum(size), 0) AS BIGINT) AS total_bytes,
       coalesce(sum(size), 0) / 1073741824.0 AS total_gib
FROM resources GROUP BY ROLLUP (container_id)
"""


# --------------------------------------------------------------------------
# Reference lookups.


def follow_references(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resources with workunit, application, storage host and sample name.

    Required hops that dangle send the resource to the rejects with the first
    failing hop.  The tagged result is written once (``out_dir``), then
    resolved rows and rejects are read from it, so the joins run once.
    """
    cat = Catalog(spark, base_dir)
    tagged = relations.follow_required(
        cat.resources, cat.workunits, cat.dimension("applications"), cat.dimension("storages"), cat.samples
    )
    out_dir = out_dir or scratch_path(spark, "followed-resources")
    tagged.write.mode("errorifexists").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return written.where(F.col("failed_hop").isNull()).drop("failed_hop")


def follow_references_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected resources ``(id, failed_hop)`` written by ``follow_references``."""
    return spark.read.parquet(out_dir).where(F.col("failed_hop").isNotNull()).select("id", "failed_hop")


FOLLOW_REFERENCES_SQL = """
SELECT r.id, r.workunit_id, w.status AS workunit_status, w.application_id, a.name AS application_name,
       s.host AS storage_host, sm.name AS sample_name
FROM resources r
JOIN workunits w ON w.id = r.workunit_id
JOIN applications a ON a.id = w.application_id
JOIN storages s ON s.id = a.storage_id
LEFT JOIN samples sm ON sm.id = r.sample_id
"""


def join_many_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each element of each workunit's input list, in order, with the
    resource's name and path (null for dangling ids)."""
    cat = Catalog(spark, base_dir)
    elements = relations.input_elements(cat.workunits)
    res = cat.resources.select(
        F.col("id").alias("resource_id"), F.col("name").alias("resource_name"), "relativepath"
    )
    return elements.join(res, "resource_id", "left").select(
        "workunit_id", "pos", "resource_id", "resource_name", "relativepath"
    )


JOIN_MANY_INPUTS_SQL = """
SELECT e.workunit_id, CAST(e.pos AS INTEGER) AS pos, e.resource_id, r.name AS resource_name, r.relativepath
FROM (SELECT id AS workunit_id, generate_subscripts(inputresource, 1) AS pos,
             struct_extract(unnest(inputresource), 'id') AS resource_id FROM workunits) e
LEFT JOIN resources r ON r.id = e.resource_id
"""


def lookup_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested input id (workunit id order, then list order): its
    first request position, whether it exists, and its name and path."""
    cat = Catalog(spark, base_dir)
    sizes = cat.workunits.select("id", F.coalesce(F.size("inputresource"), F.lit(0)).alias("_n")).withColumn(
        "_n", F.greatest("_n", F.lit(0))
    )
    offsets = ordering.preceding_sum(sizes, ["id"], "_n", "_start").select(
        F.col("id").alias("workunit_id"), "_start"
    )
    elements = relations.input_elements(cat.workunits).where(F.col("resource_id").isNotNull())
    first = (
        elements.join(offsets, "workunit_id")
        .groupBy("resource_id")
        .agg(F.min(F.col("_start") + F.col("pos")).cast("bigint").alias("first_pos"))
    )
    res = cat.resources.select(F.col("id").alias("resource_id"), "name", "relativepath", F.lit(True).alias("_hit"))
    return first.join(res, "resource_id", "left").select(
        "resource_id", "first_pos", F.coalesce("_hit", F.lit(False)).alias("present"), "name", "relativepath"
    )


LOOKUP_BY_IDS_SQL = """
WITH e AS (
  SELECT w.id AS workunit_id, struct_extract(unnest(w.inputresource), 'id') AS resource_id,
         generate_subscripts(w.inputresource, 1) AS pos FROM workunits w
), o AS (
  SELECT id, coalesce(sum(coalesce(len(inputresource), 0)) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM workunits
), f AS (
  SELECT resource_id, CAST(min(o.off + e.pos) AS BIGINT) AS first_pos FROM e JOIN o ON o.id = e.workunit_id
  WHERE resource_id IS NOT NULL GROUP BY resource_id
)
SELECT f.resource_id, f.first_pos, r.id IS NOT NULL AS present, r.name, r.relativepath
FROM f LEFT JOIN resources r ON r.id = f.resource_id
"""


def input_exists_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every element of every input list, in order, whether the resource exists."""
    cat = Catalog(spark, base_dir)
    probes = relations.input_elements(cat.workunits)
    return relations.exists_flags(probes, "resource_id", cat.resources.select("id")).select(
        "workunit_id", "pos", "resource_id", "exists"
    )


INPUT_EXISTS_FLAGS_SQL = """
SELECT e.workunit_id, CAST(e.pos AS INTEGER) AS pos, e.resource_id, r.id IS NOT NULL AS exists
FROM (SELECT id AS workunit_id, generate_subscripts(inputresource, 1) AS pos,
             struct_extract(unnest(inputresource), 'id') AS resource_id FROM workunits) e
LEFT JOIN resources r ON r.id = e.resource_id
"""


def filter_by_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Available resources whose workunit is available: the key set is a
    semi-join, so it may be arbitrarily large."""
    cat = Catalog(spark, base_dir)
    keys = cat.workunits.where(norm_status("status") == "AVAILABLE").select(F.col("id").alias("workunit_id"))
    res = cat.resources.where(F.col("status") == "available").select("id", "workunit_id")
    return res.join(keys, "workunit_id", "left_semi").select("id", "workunit_id")


FILTER_BY_KEYS_SQL = f"""
SELECT id, workunit_id FROM resources
WHERE status = 'available'
  AND workunit_id IN (SELECT id FROM workunits WHERE {norm_status_sql('status')} = 'AVAILABLE')
"""


def annotate_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources left-joined to their samples, fields prefixed ``resource_``
    and ``sample_``; one row per resource."""
    cat = Catalog(spark, base_dir)
    res = cat.resources.select(*relations.prefixed(None, "resource_", ["id", "name", "relativepath", "container_id", "sample_id"]))
    smp = cat.samples.select(
        F.col("id").alias("_sid"), *relations.prefixed(None, "sample_", ["name", "groupingvar", "type", "container_id"])
    )
    return res.join(smp, res["resource_sample_id"] == smp["_sid"], "left").select(
        "resource_id", "resource_name", "resource_relativepath", "resource_container_id",
        "sample_name", "sample_groupingvar", "sample_type", "sample_container_id",
    )


ANNOTATE_RESOURCES_SQL = """
SELECT r.id AS resource_id, r.name AS resource_name, r.relativepath AS resource_relativepath,
       r.container_id AS resource_container_id, s.name AS sample_name, s.groupingvar AS sample_groupingvar,
       s.type AS sample_type, s.container_id AS sample_container_id
FROM resources r LEFT JOIN samples s ON s.id = r.sample_id
"""


def samples_of_workunit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workunit's existing input resources with sample name and group
    (``''`` and ``'NA'`` when the sample or its group is missing)."""
    cat = Catalog(spark, base_dir)
    inputs = relations.distinct_inputs(cat.workunits)
    res = cat.resources.select(
        F.col("id").alias("resource_id"), F.col("name").alias("resource_name"), "relativepath",
        F.col("sample_id").alias("_sample_ref"),
    )
    smp = cat.samples.select(F.col("id").alias("sample_id"), F.col("name").alias("_sname"), F.col("groupingvar").alias("_group"))
    joined = inputs.join(res, "resource_id").join(smp, F.col("_sample_ref") == F.col("sample_id"), "left")
    return joined.select(
        "workunit_id", "resource_id", "resource_name", "relativepath", "sample_id",
        F.coalesce("_sname", F.lit("")).alias("sample_name"),
        F.coalesce("_group", F.lit("NA")).alias("groupingvar"),
    )


SAMPLES_OF_WORKUNIT_SQL = """
SELECT DISTINCT e.workunit_id, r.id AS resource_id, r.name AS resource_name, r.relativepath,
       s.id AS sample_id, coalesce(s.name, '') AS sample_name, coalesce(s.groupingvar, 'NA') AS groupingvar
FROM (SELECT id AS workunit_id, struct_extract(unnest(inputresource), 'id') AS rid FROM workunits) e
JOIN resources r ON r.id = e.rid
LEFT JOIN samples s ON s.id = r.sample_id
"""


def inputs_by_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workunit's inputs grouped by the application that produced them
    (the application of the input's own workunit), ids and locations in
    input order."""
    cat = Catalog(spark, base_dir)
    inputs = relations.distinct_inputs(cat.workunits)
    located = paths.with_resource_paths(
        cat.resources.select("id", "relativepath", "storage_id", "workunit_id"), cat.dimension("storages")
    ).select(
        F.col("id").alias("resource_id"),
        F.col("workunit_id").alias("_producer_wu"),
        F.when(F.col("_storage_found"), F.concat(F.col("storage_host"), F.lit(":"), F.col("absolute_path"))).alias("_loc"),
    )
    producers = cat.workunits.select(F.col("id").alias("_producer_wu"), F.col("application_id").alias("_app"))
    apps = cat.dimension("applications").select(F.col("id").alias("_app"), F.col("name").alias("producer_application"))
    joined = (
        inputs.join(located, "resource_id")
        .join(producers, "_producer_wu", "left")
        .join(apps, "_app", "left")
    )
    grouped = joined.groupBy("workunit_id", "producer_application").agg(
        F.array_sort(F.collect_list(F.struct("first_pos", "resource_id", "_loc"))).alias("_items")
    )
    return grouped.select(
        "workunit_id",
        "producer_application",
        F.transform("_items", lambda x: x.getField("resource_id")).alias("resource_ids"),
        F.transform("_items", lambda x: x.getField("_loc")).alias("locations"),
    )


INPUTS_BY_APPLICATION_SQL = """
WITH e AS (
  SELECT workunit_id, rid, min(pos) AS pos FROM (
    SELECT id AS workunit_id, struct_extract(unnest(inputresource), 'id') AS rid,
           generate_subscripts(inputresource, 1) AS pos FROM workunits)
  WHERE rid IS NOT NULL GROUP BY workunit_id, rid
)
SELECT e.workunit_id, a.name AS producer_application,
       list(r.id ORDER BY e.pos) AS resource_ids,
       list(CASE WHEN s.id IS NOT NULL THEN s.host || ':' || regexp_replace(s.basepath, '/+$', '') || '/' ||
            regexp_replace(r.relativepath, '^/+', '') END ORDER BY e.pos) AS locations
FROM e JOIN resources r ON r.id = e.rid
LEFT JOIN storages s ON s.id = r.storage_id
LEFT JOIN workunits pw ON pw.id = r.workunit_id
LEFT JOIN applications a ON a.id = pw.application_id
GROUP BY e.workunit_id, a.name
"""


def union_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples and resources appended into one table; fields one side lacks are null."""
    cat = Catalog(spark, base_dir)
    samples = cat.samples.select(F.lit("sample").alias("source"), "id", "name", "container_id", "type")
    resources = cat.resources.select(F.lit("resource").alias("source"), "id", "name", "container_id", "relativepath")
    return samples.unionByName(resources, allowMissingColumns=True).select(
        "source", "id", "name", "container_id", "type", "relativepath"
    )


UNION_RESULTS_SQL = """
SELECT 'sample' AS source, id, name, container_id, type, CAST(NULL AS VARCHAR) AS relativepath FROM samples
UNION ALL
SELECT 'resource', id, name, container_id, NULL, relativepath FROM resources
"""


# --------------------------------------------------------------------------
# Staging targets.


def _workunit_targets(cat: Catalog) -> DataFrame:
    inputs = relations.distinct_inputs(cat.workunits)
    res = cat.resources.select(F.col("id").alias("resource_id"), "relativepath")
    return inputs.join(res, "resource_id").select(
        "workunit_id", "resource_id", "relativepath", strip_leading_slashes("relativepath").alias("target")
    )


def path_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conflicts among each workunit's staging targets: repeats, ``.``
    beside other entries, targets under another target, absolute targets and
    ``:``.

    "Under another target" is found by exploding each target's ancestor
    folders and equi-joining them to the targets of the same workunit, so no
    pairs of targets are formed.
    """
    cat = Catalog(spark, base_dir)
    targets = _workunit_targets(cat)
    per_target = targets.groupBy("workunit_id", "target").agg(
        F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("relativepath").startswith("/")).alias("_absolute")
    )
    entries = per_target.groupBy("workunit_id").agg(F.sum("_n").alias("_entries"))
    parts = F.split("target", "/", -1)
    ancestors = per_target.select(
        "workunit_id",
        "target",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                lambda i: F.array_join(F.slice(parts, 1, i), "/"),
            )
        ).alias("_ancestor"),
    ).where(F.size(F.split("target", "/", -1)) > 1)
    nested = (
        ancestors.join(
            per_target.select("workunit_id", F.col("target").alias("_ancestor")), ["workunit_id", "_ancestor"], "left_semi"
        )
        .select("workunit_id", "target", F.lit("nested").alias("kind"))
    )
    flagged = per_target.join(entries, "workunit_id").select(
        "workunit_id",
        "target",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("_n") > 1, F.lit("repeated")),
                    F.when((F.col("target") == ".") & (F.col("_entries") > 1), F.lit("dot")),
                    F.when(F.col("_absolute"), F.lit("absolute")),
                    F.when(F.col("target").contains(":"), F.lit("colon")),
                ),
                lambda k: k.isNotNull(),
            )
        ).alias("kind"),
    )
    return flagged.unionByName(nested).distinct()


PATH_CONFLICTS_SQL = """
WITH e AS (
  SELECT DISTINCT id AS workunit_id, struct_extract(unnest(inputresource), 'id') AS rid FROM workunits
), t AS (
  SELECT e.workunit_id, r.id AS resource_id, r.relativepath, regexp_replace(r.relativepath, '^/+', '') AS target
  FROM e JOIN resources r ON r.id = e.rid
), pt AS (
  SELECT workunit_id, target, count(*) AS n, bool_or(starts_with(relativepath, '/')) AS absolute FROM t GROUP BY ALL
), ent AS (SELECT workunit_id, sum(n) AS entries FROM pt GROUP BY workunit_id)
SELECT workunit_id, target, 'repeated' AS kind FROM pt WHERE n > 1
UNION SELECT pt.workunit_id, target, 'dot' FROM pt JOIN ent USING (workunit_id) WHERE target = '.' AND entries > 1
UNION SELECT workunit_id, target, 'absolute' FROM pt WHERE absolute
UNION SELECT workunit_id, target, 'colon' FROM pt WHERE contains(target, ':')
UNION SELECT a.workunit_id, a.target, 'nested' FROM pt a JOIN pt b
  ON a.workunit_id = b.workunit_id AND starts_with(a.target, b.target || '/')
"""


def resolve_input_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each workunit's staging manifest: target file name, source host and
    path, checksum, and whether the row conflicts (same target twice in the
    workunit, ``.``, absolute, ``:``, or an unknown resource).

    Only manifests without any conflict may be staged: ``out_dir``/accepted
    holds these, ``out_dir``/rejected all rows of the others.
    """
    cat = Catalog(spark, base_dir)
    inputs = relations.distinct_inputs(cat.workunits)
    located = paths.with_resource_paths(
        cat.resources.select("id", "relativepath", "storage_id", "filechecksum"), cat.dimension("storages")
    ).select(
        F.col("id").alias("resource_id"),
        file_name("relativepath").alias("target"),
        F.when(F.col("_storage_found"), F.col("storage_host")).alias("host"),
        F.col("absolute_path").alias("source_path"),
        F.col("filechecksum").alias("checksum"),
        F.lit(True).alias("_found"),
    )
    rows = inputs.join(located, "resource_id", "left")
    # Repeats per (workunit, target) as a map-side-combined count joined
    # back, so a workunit with a very long input list is not one task.
    repeats = rows.where(F.col("target").isNotNull()).groupBy("workunit_id", "target").agg(F.count("*").alias("_n"))
    rows = rows.join(repeats, ["workunit_id", "target"], "left")
    same_target = F.coalesce(F.col("_n"), F.lit(0))
    conflict = (
        F.col("_found").isNull()
        | ((same_target > 1) & F.col("target").isNotNull())
        | (F.col("target") == ".")
        | F.col("target").startswith("/")
        | F.col("target").contains(":")
    )
    manifest = rows.select(
        "workunit_id", "resource_id", "target", "host", "source_path", "checksum",
        F.coalesce(conflict, F.lit(False)).alias("conflict"),
    )
    out_dir = out_dir or scratch_path(spark, "input-manifests")
    manifest.write.mode("errorifexists").parquet(f"{out_dir}/all")
    manifest = spark.read.parquet(f"{out_dir}/all")
    rejected = manifest.where("conflict").select("workunit_id").distinct()
    manifest.join(rejected, "workunit_id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/accepted")
    manifest.join(rejected, "workunit_id", "left_semi").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return manifest


RESOLVE_INPUT_MANIFEST_SQL = """
WITH e AS (
  SELECT DISTINCT id AS workunit_id, struct_extract(unnest(inputresource), 'id') AS rid FROM workunits
), m AS (
  SELECT e.workunit_id, e.rid AS resource_id, regexp_extract(r.relativepath, '[^/]*$') AS target,
         CASE WHEN s.id IS NOT NULL THEN s.host END AS host,
         CASE WHEN s.id IS NOT NULL THEN regexp_replace(s.basepath, '/+$', '') || '/' || regexp_replace(r.relativepath, '^/+', '') END AS source_path,
         r.filechecksum AS checksum, r.id IS NOT NULL AS found
  FROM e LEFT JOIN resources r ON r.id = e.rid LEFT JOIN storages s ON s.id = r.storage_id
  WHERE e.rid IS NOT NULL
)
SELECT workunit_id, resource_id, target, host, source_path, checksum,
  coalesce(NOT found OR (target IS NOT NULL AND count(*) OVER (PARTITION BY workunit_id, target) > 1)
           OR target = '.' OR starts_with(target, '/') OR contains(target, ':'), false) AS conflict
FROM m
"""
