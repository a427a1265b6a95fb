"""Jobs over workunits: listings, filters, reports and definitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.functions.text import norm_status, normalize_sequence
from labcat.functions.timestamps import epoch_seconds, format_utc, parse_catalog_time, within_last_days
from labcat.operators import filters, ordering, params, workunits as wu_ops, writes
from labcat.plans.sqlparts import norm_status_sql, parse_time_sql, safe_name_sql
from labcat.session import scratch_path

EMPTY_STRING_MAP = "map<string,string>"


def _empty_map():
    return F.create_map().cast(EMPTY_STRING_MAP)


# --------------------------------------------------------------------------
# Unfinished workunits: the operator's "what is still running or broken" view.


def unfinished_workunits(
    spark: SparkSession,
    base_dir: str,
    as_of: str | datetime = "2026-01-01T00:00:00Z",
    max_age_days: float = 14,
    exclude_users: tuple[str, ...] = ("gfeeder", "itfeeder"),
    include_users: tuple[str, ...] | None = None,
) -> DataFrame:
    """Recent workunits that are pending, processing or failed, with their
    application name and node list, ranked by status then id.

    Users are either included or excluded, never both; the feeder accounts
    are excluded by default.  ``as_of`` fixes the reporting moment so reruns
    agree.
    """
    if include_users and exclude_users and include_users != ():
        exclude_users = ()
    cat = Catalog(spark, base_dir)
    wu = cat.workunits.select(
        "id",
        norm_status("status").alias("status"),
        parse_catalog_time("created").alias("created"),
        "createdby",
        "application_id",
    ).where(F.col("status").isin(*ordering.STATUS_RANK) & within_last_days("created", as_of, max_age_days))
    if include_users:
        wu = wu.where(F.col("createdby").isin(list(include_users)))
    elif exclude_users:
        wu = wu.where(~F.col("createdby").isin(list(exclude_users)))
    apps = cat.dimension("applications").select(
        F.col("id").alias("application_id"), F.col("name").alias("application_name")
    )
    nodes = params.latest_value_of_keys(cat.wu_parameters, ["nodelist", "--nodelist"], "nodelist")
    return (
        wu.join(apps, "application_id", "left")
        .join(nodes.withColumnRenamed("workunit_id", "id"), "id", "left")
        .select(
            "id",
            "status",
            "created",
            "createdby",
            "application_id",
            "application_name",
            F.coalesce("nodelist", F.lit("N/A")).alias("nodelist"),
            ordering.status_rank("status").alias("status_rank"),
        )
        .orderBy("status_rank", "id")
    )


UNFINISHED_WORKUNITS_SQL = f"""
WITH w AS (
  SELECT id, {norm_status_sql('status')} AS status, {parse_time_sql('created')} AS created,
         createdby, application_id
  FROM workunits
), nl AS (
  SELECT workunit_id, arg_max_null(value, id) AS nodelist
  FROM wu_parameters WHERE key IN ('nodelist', '--nodelist') GROUP BY workunit_id
)
SELECT w.id, w.status, w.created, w.createdby, w.application_id, a.name AS application_name,
       coalesce(nl.nodelist, 'N/A') AS nodelist,
       CAST(CASE w.status WHEN 'PENDING' THEN 1 WHEN 'PROCESSING' THEN 2 ELSE 3 END AS INTEGER) AS status_rank
FROM w
LEFT JOIN applications a ON a.id = w.application_id
LEFT JOIN nl ON nl.workunit_id = w.id
WHERE w.status IN ('PENDING', 'PROCESSING', 'FAILED')
  AND w.created >= TIMESTAMP '2025-12-18 00:00:00' AND w.created < TIMESTAMP '2026-01-01 00:00:00'
  AND w.createdby NOT IN ('gfeeder', 'itfeeder')
"""


# --------------------------------------------------------------------------
# Filters and listings.


def filter_workunits(
    spark: SparkSession,
    base_dir: str,
    statuses=("Pending", "Processing"),
    application_ids=(1, 2, 3, 5, 8),
    input_container_id: int = 3000,
) -> DataFrame:
    """Workunits matching a field filter (status ignoring case, application
    id) whose input list holds a resource of the given container."""
    cat = Catalog(spark, base_dir)
    wu = filters.filter_entities(
        cat.workunits, {"status": list(statuses), "application_id": list(application_ids)}
    )
    targets = cat.resources.where(F.col("container_id") == input_container_id).select("id")
    return filters.has_any_reference(wu, "inputresource", targets).select("id", "status", "application_id")


FILTER_WORKUNITS_SQL = f"""
WITH hits AS (
  SELECT DISTINCT u.id FROM (SELECT id, unnest(inputresource) AS e FROM workunits) u
  JOIN resources r ON r.id = struct_extract(u.e, 'id')
  WHERE r.container_id = 3000
)
SELECT w.id, w.status, w.application_id FROM workunits w
WHERE {norm_status_sql('w.status')} IN ('PENDING', 'PROCESSING')
  AND w.application_id IN (1, 2, 3, 5, 8)
  AND w.id IN (SELECT id FROM hits)
"""


def workunits_created_between(
    spark: SparkSession, base_dir: str, as_of: str | datetime = "2025-07-01T00:00:00Z", days: float = 30
) -> DataFrame:
    """Workunits created in the ``days`` before ``as_of`` (start inclusive,
    end exclusive); unparsable creation times are dropped."""
    wu = Catalog(spark, base_dir).workunits.select("id", parse_catalog_time("created").alias("created"))
    return filters.filter_time_range(wu, "created", as_of, days)


WORKUNITS_CREATED_BETWEEN_SQL = f"""
SELECT id, created FROM (SELECT id, {parse_time_sql('created')} AS created FROM workunits)
WHERE created >= TIMESTAMP '2025-06-01 00:00:00' AND created < TIMESTAMP '2025-07-01 00:00:00'
"""


def page_workunits(spark: SparkSession, base_dir: str, offset: int = 150, limit: int | None = 100) -> DataFrame:
    """One page of workunits in id order: skip ``offset``, keep ``limit``."""
    wu = Catalog(spark, base_dir).workunits.select("id", "name")
    return ordering.page(wu, ["id"], offset, limit)


PAGE_WORKUNITS_SQL = """
SELECT id, name, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS page_pos
FROM (SELECT id, name FROM workunits ORDER BY id LIMIT 100 OFFSET 150)
"""


def sort_unfinished_workunits(spark: SparkSession, base_dir: str, sort_by: str = "status") -> DataFrame:
    """Pending, processing and failed workunits with their position in a
    stable sort by status rank (or application id, or any field), ties by id."""
    wu = Catalog(spark, base_dir).workunits.select(
        "id", norm_status("status").alias("status"), "application_id"
    ).where(F.col("status").isin(*ordering.STATUS_RANK))
    return ordering.dense_positions(wu, ordering.sort_key_columns(sort_by), "rank_pos")


SORT_UNFINISHED_WORKUNITS_SQL = f"""
SELECT id, status, application_id,
       row_number() OVER (ORDER BY CASE status WHEN 'PENDING' THEN 1 WHEN 'PROCESSING' THEN 2 ELSE 3 END, id) AS rank_pos
FROM (SELECT id, {norm_status_sql('status')} AS status, application_id FROM workunits)
WHERE status IN ('PENDING', 'PROCESSING', 'FAILED')
"""


# --------------------------------------------------------------------------
# Typed loading and audit times.


def creation_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Creation text parsed to UTC timestamps, rendered back as text and as
    epoch seconds."""
    wu = Catalog(spark, base_dir).workunits.select("id", parse_catalog_time("created").alias("created_at"))
    return wu.select(
        "id",
        "created_at",
        format_utc("created_at").alias("created_text"),
        epoch_seconds("created_at").alias("epoch_s"),
    )


CREATION_TIMES_SQL = f"""
SELECT id, created_at, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_text,
       CAST(floor(epoch(created_at)) AS BIGINT) AS epoch_s
FROM (SELECT id, {parse_time_sql('created')} AS created_at FROM workunits)
"""


def load_workunits(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate exported workunit records and write a typed table plus a
    quarantine of rejected rows (``out_dir``/typed, ``out_dir``/quarantine).

    A run with the same ``out_dir`` replaces both tables by a next version;
    ``writes.read_latest`` reads them.  Returns the typed table as written.
    """
    typed, quarantine = wu_ops.validate_workunits(Catalog(spark, base_dir).workunits)
    out_dir = out_dir or scratch_path(spark, "workunits-loaded")
    writes.write_version(quarantine, f"{out_dir}/quarantine")
    writes.write_version(typed, f"{out_dir}/typed")
    return writes.read_latest(spark, f"{out_dir}/typed")


LOAD_WORKUNITS_SQL = f"""
SELECT id, name, status, created, createdby, container_id, application_id,
       CAST(coalesce(len(inputresource), 0) AS INTEGER) AS n_inputs
FROM (SELECT *, {norm_status_sql('status')} AS status_n, {parse_time_sql('created')} AS created_t FROM workunits)
  AS w(id, name, status_raw, created_raw, createdby, modified, container_id, container_classname,
       application_id, inputdataset_id, inputresource, description, status, created)
WHERE created IS NOT NULL AND status IN ('AVAILABLE', 'FAILED', 'PENDING', 'PROCESSING', 'IMPORTING')
"""


# --------------------------------------------------------------------------
# References of workunits.


def resolve_creators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workunit's creator login resolved to a user id (exact match);
    unknown logins are flagged."""
    cat = Catalog(spark, base_dir)
    users = cat.dimension("app_users").select(F.col("login").alias("createdby"), F.col("id").alias("user_id"))
    return (
        cat.workunits.select("id", "createdby")
        .join(users, "createdby", "left")
        .select("id", "createdby", "user_id", F.col("user_id").isNull().alias("unknown"))
    )


RESOLVE_CREATORS_SQL = """
SELECT w.id, w.createdby, u.id AS user_id, u.id IS NULL AS unknown
FROM workunits w LEFT JOIN app_users u ON u.login = w.createdby
"""


def workunit_order_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workunit's container looked up by class name and id, with its
    order and its project (the container itself, or the order's project)."""
    cat = Catalog(spark, base_dir)
    wu = cat.workunits.select("id", "container_id", "container_classname")
    return wu_ops.lookup_containers(wu, cat.containers).select("id", "container_found", "order_id", "project_id")


WORKUNIT_ORDER_PROJECT_SQL = """
SELECT w.id, c.id IS NOT NULL AS container_found,
       CASE WHEN c.classname = 'order' THEN c.id END AS order_id,
       CASE WHEN c.classname = 'project' THEN c.id WHEN c.classname = 'order' THEN c.project_id END AS project_id
FROM workunits w LEFT JOIN containers c ON c.classname = lower(w.container_classname) AND c.id = w.container_id
"""


def workunit_reference_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reference held by workunits as an edge list."""
    return wu_ops.reference_edges(Catalog(spark, base_dir).workunits)


WORKUNIT_REFERENCE_EDGES_SQL = """
SELECT id AS source_id, 'container' AS field, 1 AS pos, container_classname AS target_class,
       container_id AS target_id, true AS is_singular FROM workunits
UNION ALL
SELECT id, 'application', 1, 'application', application_id, true FROM workunits
UNION ALL
SELECT id, 'inputdataset', 1, 'dataset', inputdataset_id, true FROM workunits WHERE inputdataset_id IS NOT NULL
UNION ALL
SELECT id, 'inputresource', CAST(pos AS INTEGER), struct_extract(e, 'classname'), struct_extract(e, 'id'), false
FROM (SELECT id, unnest(inputresource) AS e, generate_subscripts(inputresource, 1) AS pos FROM workunits)
WHERE e IS NOT NULL
"""


def order_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each workunit's order protein sequence, normalised (parts split at
    carriage returns, trimmed, joined by line feeds); ``''`` without one."""
    cat = Catalog(spark, base_dir)
    orders = cat.containers.where(F.col("classname") == "order").select(
        F.col("id").alias("order_id"), "order_sequence"
    )
    wu = cat.workunits.select("id", "container_id", "container_classname")
    joined = wu.join(
        orders, (wu["container_classname"] == "order") & (wu["container_id"] == orders["order_id"]), "left"
    )
    return joined.select(
        "id", "order_id", F.coalesce(normalize_sequence("order_sequence"), F.lit("")).alias("sequence")
    )


ORDER_SEQUENCES_SQL = """
SELECT w.id, c.id AS order_id,
       coalesce(array_to_string(list_transform(string_split(c.order_sequence, chr(13)),
                lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), chr(10)), '') AS sequence
FROM workunits w LEFT JOIN containers c
  ON w.container_classname = 'order' AND c.classname = 'order' AND c.id = w.container_id
"""


def output_folders(spark: SparkSession, base_dir: str, root: str = "catalog") -> DataFrame:
    """Each workunit's output folder on its application's storage."""
    cat = Catalog(spark, base_dir)
    wu = cat.workunits.select("id", "container_id", "application_id", "created")
    out = wu_ops.with_output_folders(wu, cat.dimension("applications"), cat.dimension("storages"), root)
    return out.select("id", "output_folder")


def _output_folder_sql(root: str = "catalog") -> str:
    return f"""
SELECT w.id,
  s.projectfolderprefix || CAST(w.container_id AS VARCHAR) || '/{root}/' ||
  {safe_name_sql('list_min(a.technology)')} || '/' || {safe_name_sql('a.name')} || '/' ||
  strftime(w.t, '%Y') || '/' || strftime(w.t, '%Y-%m') || '/' || strftime(w.t, '%Y-%m-%d') ||
  '/workunit_' || CAST(w.id AS VARCHAR) AS output_folder
FROM (SELECT *, {parse_time_sql('created')} AS t FROM workunits) w
LEFT JOIN applications a ON a.id = w.application_id
LEFT JOIN storages s ON s.id = a.storage_id
"""


OUTPUT_FOLDERS_SQL = _output_folder_sql()


def workunit_definitions(spark: SparkSession, base_dir: str, root: str = "catalog") -> DataFrame:
    """One execution definition per workunit: application parameters,
    inputs, application, container, storage, creator and output folder."""
    cat = Catalog(spark, base_dir)
    wu = cat.workunits.select(
        "id", "application_id", "container_id", "container_classname", "inputdataset_id",
        "inputresource", "createdby", "created",
    )
    wu = wu_ops.with_output_folders(wu, cat.dimension("applications"), cat.dimension("storages"), root)
    app_params = params.application_parameter_map(cat.wu_parameters)
    resource_ids = F.array_distinct(
        F.transform(
            F.coalesce("inputresource", F.array().cast("array<struct<classname:string,id:bigint>>")),
            lambda e: e.getField("id"),
        )
    )
    return wu.join(app_params.withColumnRenamed("workunit_id", "id"), "id", "left").select(
        F.col("id").alias("workunit_id"),
        "application_id",
        "application_name",
        "container_id",
        "container_classname",
        "storage_id",
        "inputdataset_id",
        resource_ids.alias("resource_ids"),
        F.coalesce("app_params", _empty_map()).alias("app_params"),
        "createdby",
        "output_folder",
    )


WORKUNIT_DEFINITIONS_SQL = f"""
WITH p AS (
  SELECT workunit_id, map_from_entries(list(struct_pack(k := key, v := coalesce(value, '')))) AS app_params
  FROM (SELECT workunit_id, key, arg_max_null(value, id) AS value FROM wu_parameters
        WHERE context = 'APPLICATION' GROUP BY workunit_id, key)
  GROUP BY workunit_id
), f AS ({_output_folder_sql()})
SELECT w.id AS workunit_id, w.application_id, a.name AS application_name, w.container_id,
       w.container_classname, a.storage_id, w.inputdataset_id,
       coalesce(list_distinct_ordered, []) AS resource_ids,
       coalesce(p.app_params, MAP {{}}) AS app_params, w.createdby, f.output_folder
FROM (SELECT *, (SELECT list(x ORDER BY i) FROM (SELECT x, min(i) AS i FROM
        (SELECT unnest(list_transform(inputresource, lambda e: struct_extract(e, 'id'))) AS x,
                generate_subscripts(inputresource, 1) AS i) GROUP BY x)) AS list_distinct_ordered
      FROM workunits) w
LEFT JOIN applications a ON a.id = w.application_id
LEFT JOIN p ON p.workunit_id = w.id
LEFT JOIN f ON f.id = w.id
"""


# --------------------------------------------------------------------------
# Parameters.


def parameter_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workunit with parameters, one key-value map per context."""
    return params.parameter_maps(Catalog(spark, base_dir).wu_parameters)


def _context_map_sql(ctx: str) -> str:
    return (
        f"map_from_entries(coalesce(list(struct_pack(k := key, v := coalesce(value, ''))) "
        f"FILTER (WHERE context = '{ctx}'), []))"
    )


PARAMETER_MAPS_SQL = f"""
SELECT workunit_id,
       {_context_map_sql('APPLICATION')} AS application_params,
       {_context_map_sql('SUBMITTER')} AS submitter_params,
       {_context_map_sql('WORKUNIT')} AS workunit_params
FROM (SELECT workunit_id, context, key, arg_max_null(value, id) AS value
      FROM wu_parameters GROUP BY workunit_id, context, key)
GROUP BY workunit_id
"""


def busiest_application(workunits: DataFrame) -> DataFrame:
    """One row: the application with the most workunits (ties: lowest id)."""
    counts = workunits.groupBy("application_id").count()
    return counts.orderBy(F.desc("count"), "application_id").limit(1).select("application_id")


def workunit_parameter_report(spark: SparkSession, base_dir: str, application_id: int | None = None) -> DataFrame:
    """For one application (default: the one with the most workunits), one
    row per workunit and parameter key with run details, in long form.

    Keys ignore context; the highest parameter id gives the value.  Every
    workunit of the application is reported, without a cap.
    """
    cat = Catalog(spark, base_dir)
    wu = cat.workunits
    chosen = (
        busiest_application(wu)
        if application_id is None
        else spark.range(1).select(F.lit(application_id).cast("bigint").alias("application_id"))
    )
    wu = wu.join(F.broadcast(chosen), "application_id", "left_semi")
    latest = params.latest_parameters(cat.wu_parameters, by_context=False).select(
        F.col("workunit_id").alias("id"), "key", "value"
    )
    ids_json = F.coalesce(
        F.when(F.size("inputresource") > 0, F.to_json(F.transform("inputresource", lambda e: e.getField("id")))),
        F.lit("[]"),
    )
    return wu.join(latest, "id", "left").select(
        F.col("id").alias("workunit_id"),
        parse_catalog_time("created").alias("created"),
        "createdby",
        F.col("name").alias("workunit_name"),
        "container_id",
        "inputdataset_id",
        ids_json.alias("resource_ids"),
        "key",
        "value",
    )


WORKUNIT_PARAMETER_REPORT_SQL = f"""
WITH app AS (
  SELECT application_id FROM workunits GROUP BY application_id ORDER BY count(*) DESC, application_id LIMIT 1
), p AS (
  SELECT workunit_id, key, arg_max_null(value, id) AS value FROM wu_parameters GROUP BY workunit_id, key
)
SELECT w.id AS workunit_id, {parse_time_sql('w.created')} AS created, w.createdby, w.name AS workunit_name,
       w.container_id, w.inputdataset_id,
       CASE WHEN len(w.inputresource) > 0
            THEN CAST(to_json(list_transform(w.inputresource, lambda e: struct_extract(e, 'id'))) AS VARCHAR)
            ELSE '[]' END AS resource_ids,
       p.key, p.value
FROM workunits w JOIN app ON app.application_id = w.application_id
LEFT JOIN p ON p.workunit_id = w.id
"""


# --------------------------------------------------------------------------
# Operations reports.


def orphan_job_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queued compute jobs named ``WU<id>...`` matched to their workunit;
    jobs whose workunit does not exist are ``ZOMBIE``."""
    cat = Catalog(spark, base_dir)
    digits = F.regexp_extract("name", r"^WU([0-9]+)", 1)
    jobs = cat.job_queue.select(
        "job_id", "node_list", F.when(digits != "", digits.try_cast("bigint")).alias("workunit_id")
    ).where(F.col("workunit_id").isNotNull())
    wu = cat.workunits.select(
        F.col("id").alias("workunit_id"), norm_status("status").alias("_status"), "application_id"
    )
    apps = cat.dimension("applications").select(F.col("id").alias("application_id"), F.col("name").alias("_app"))
    return (
        jobs.join(wu, "workunit_id", "left")
        .join(apps, "application_id", "left")
        .select(
            "job_id",
            "workunit_id",
            "node_list",
            F.coalesce("_status", F.lit("ZOMBIE")).alias("status"),
            F.coalesce("_app", F.lit("N/A")).alias("application_name"),
        )
    )


ORPHAN_JOB_REPORT_SQL = f"""
SELECT j.job_id, j.workunit_id, j.node_list,
       coalesce({norm_status_sql('w.status')}, 'ZOMBIE') AS status,
       coalesce(a.name, 'N/A') AS application_name
FROM (SELECT job_id, node_list, TRY_CAST(regexp_extract(name, '^WU([0-9]+)', 1) AS BIGINT) AS workunit_id
      FROM job_queue WHERE regexp_matches(name, '^WU[0-9]')) j
LEFT JOIN workunits w ON w.id = j.workunit_id
LEFT JOIN applications a ON a.id = w.application_id
"""


def missing_project_folders(
    spark: SparkSession,
    base_dir: str,
    as_of: str | datetime = "2026-01-01T00:00:00Z",
    cutoff_days: float = 14,
    technology_ids: tuple[int, ...] = (2, 4),
) -> DataFrame:
    """Recently modified containers of the chosen technologies that have no
    ``p<id>`` project folder among the resources' top-level folders."""
    cat = Catalog(spark, base_dir)
    candidates = cat.containers.where(
        F.col("technology_id").isin(list(technology_ids)) & within_last_days("modified", as_of, cutoff_days)
    ).select(F.col("id").alias("container_id"), "classname", "technology_id", "modified")
    folders = cat.resources.select(
        F.substring_index(F.regexp_replace("relativepath", r"^/+", ""), "/", 1).alias("_folder")
    )
    wanted = candidates.withColumn("_folder", F.concat(F.lit("p"), F.col("container_id").cast("string")))
    present = folders.join(wanted.select("_folder"), "_folder", "left_semi").distinct()
    return wanted.join(present, "_folder", "left_anti").drop("_folder")


MISSING_PROJECT_FOLDERS_SQL = """
SELECT id AS container_id, classname, technology_id, modified FROM containers
WHERE technology_id IN (2, 4)
  AND modified >= TIMESTAMPTZ '2025-12-18 00:00:00+00' AND modified < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND 'p' || CAST(id AS VARCHAR) NOT IN (
    SELECT split_part(regexp_replace(relativepath, '^/+', ''), '/', 1) FROM resources)
"""
