"""Jobs that split workunit inputs into tasks and jobs and run code per task."""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.operators import params, tasks, writes
from labcat.plans.sqlparts import file_name_sql
from labcat.session import scratch_path

RAW_SUFFIX = ".raw"


def dispatch_resource_tasks(
    spark: SparkSession,
    base_dir: str,
    suffix: str = RAW_SUFFIX,
    strategy: tasks.Strategy | None = None,
    out_dir: str | None = None,
    errors_dir: str | None = None,
) -> DataFrame:
    """Each workunit's input files with ``suffix``, assigned to tasks by
    ``strategy`` (default: all in ``work``) and written as one folder per
    workunit and task under ``out_dir``; returns the task rows
    ``(workunit_id, resource_id, filename, relativepath, task)``.

    ``errors_dir`` gets ``(workunit_id, reason)``: workunits without any task
    (``no_resources``) and those with a task name that is not made of word
    characters (``invalid_task_name``).
    """
    cat = Catalog(spark, base_dir)
    # The inputs are joined once; tasks, errors and the result all read this copy.
    joined = scratch_path(spark, "task-inputs")
    tasks.suffix_inputs(cat.workunits, cat.resources, suffix).write.parquet(joined)
    assigned, rejects = tasks.assign_tasks(spark.read.parquet(joined), strategy)
    tasks.write_tasks(assigned, out_dir or scratch_path(spark, "tasks"))
    errors = tasks.workunits_without_tasks(cat.workunits, assigned).unionByName(
        rejects.select("workunit_id", "reason").distinct()
    )
    errors.write.mode("errorifexists").parquet(errors_dir or scratch_path(spark, "task-errors"))
    return assigned.select("workunit_id", "resource_id", "filename", "relativepath", "task")


DISPATCH_RESOURCE_TASKS_SQL = f"""
WITH i AS (
  SELECT DISTINCT id AS workunit_id, struct_extract(e, 'id') AS resource_id
  FROM (SELECT id, unnest(inputresource) AS e FROM workunits)
)
SELECT i.workunit_id, r.id AS resource_id, {file_name_sql('r.relativepath')} AS filename, r.relativepath, 'work' AS task
FROM i JOIN resources r ON r.id = i.resource_id
WHERE ends_with({file_name_sql('r.relativepath')}, '.raw')
"""


def fan_out_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One job per distinct input file of each workunit, or per row of its
    input dataset when it has no input files, with its application
    parameters; a dataset cell of a column named like a parameter key
    replaces that parameter."""
    cat = Catalog(spark, base_dir)
    app = params.application_parameter_map(cat.wu_parameters)
    jobs = tasks.fan_out_jobs(cat.workunits, app, cat.datasets)
    return jobs.select("workunit_id", "source", "resource_id", "row_pos", "params")


_APP_PARAMS_SQL = """
SELECT workunit_id, key, coalesce(arg_max_null(value, id), '') AS value
FROM wu_parameters WHERE context = 'APPLICATION' GROUP BY workunit_id, key
"""

FAN_OUT_JOBS_SQL = f"""
WITH pe AS ({_APP_PARAMS_SQL}),
pm AS (SELECT workunit_id, map_from_entries(list(struct_pack(k := key, v := value))) AS params FROM pe GROUP BY workunit_id),
ids AS (
  SELECT DISTINCT id AS workunit_id, x AS resource_id
  FROM (SELECT id, unnest(list_transform(inputresource, lambda e: struct_extract(e, 'id'))) AS x FROM workunits)
  WHERE x IS NOT NULL
),
res_jobs AS (
  SELECT i.workunit_id, 'resource' AS source, i.resource_id, CAST(NULL AS INTEGER) AS row_pos,
         coalesce(pm.params, MAP {{}}) AS params
  FROM ids i LEFT JOIN pm USING (workunit_id)
),
dw AS (
  SELECT id AS workunit_id, inputdataset_id FROM workunits
  WHERE inputdataset_id IS NOT NULL AND id NOT IN (SELECT workunit_id FROM ids)
),
a AS (
  SELECT id AS dataset_id, TRY_CAST(struct_extract(e, 'position') AS INTEGER) AS position, struct_extract(e, 'name') AS column_name
  FROM (SELECT id, unnest(attribute) AS e FROM datasets)
),
r AS (SELECT id AS dataset_id, unnest(item) AS it, generate_subscripts(item, 1) AS row_pos FROM datasets),
f AS (
  SELECT dataset_id, row_pos, TRY_CAST(struct_extract(fe, 'attributeposition') AS INTEGER) AS position,
         struct_extract(fe, 'value') AS value, fi
  FROM (SELECT dataset_id, row_pos, unnest(struct_extract(it, 'field')) AS fe,
               generate_subscripts(struct_extract(it, 'field'), 1) AS fi FROM r)
),
lastf AS (SELECT dataset_id, row_pos, position, arg_max_null(value, fi) AS value FROM f WHERE position IS NOT NULL GROUP BY ALL),
ov AS (
  SELECT lastf.dataset_id, lastf.row_pos, a.column_name, arg_max_null(coalesce(lastf.value, ''), a.position) AS value
  FROM lastf JOIN a ON a.dataset_id = lastf.dataset_id AND a.position = lastf.position
  GROUP BY ALL
),
ds_rows AS (SELECT dw.workunit_id, r.dataset_id, CAST(r.row_pos AS INTEGER) AS row_pos FROM dw JOIN r ON r.dataset_id = dw.inputdataset_id),
ds_params AS (
  SELECT d.workunit_id, d.row_pos, map_from_entries(list(struct_pack(k := pe.key, v := coalesce(ov.value, pe.value)))) AS params
  FROM ds_rows d JOIN pe ON pe.workunit_id = d.workunit_id
  LEFT JOIN ov ON ov.dataset_id = d.dataset_id AND ov.row_pos = d.row_pos AND ov.column_name = pe.key
  GROUP BY d.workunit_id, d.row_pos
)
SELECT * FROM res_jobs
UNION ALL
SELECT d.workunit_id, 'dataset', CAST(NULL AS BIGINT), d.row_pos, coalesce(p.params, MAP {{}})
FROM ds_rows d LEFT JOIN ds_params p ON p.workunit_id = d.workunit_id AND p.row_pos = d.row_pos
"""


# --------------------------------------------------------------------------
# Per-task processing.

CONVERTED_SCHEMA = "workunit_id bigint, task string, source_resource_id bigint, name string, relativepath string, ok boolean"


def converted_outputs(rows: pd.DataFrame) -> pd.DataFrame:
    """A per-file converter's outputs: each ``.raw`` input yields an
    ``.mzML`` file beside it; an input without a usable name fails."""
    names = rows["filename"].astype(str)
    stem = names.str.slice(0, -len(RAW_SUFFIX)).where(names.str.endswith(RAW_SUFFIX), "")
    ok = stem.str.strip() != ""
    name = (stem + ".mzML").where(ok, None)
    folder = rows["relativepath"].astype(str).str.lstrip("/").map(posixpath.dirname)
    path = pd.Series([posixpath.join(f, n) if n is not None else None for f, n in zip(folder, name)], index=rows.index)
    return pd.DataFrame(
        {
            "workunit_id": rows["workunit_id"],
            "task": rows["task"],
            "source_resource_id": rows["resource_id"],
            "name": name,
            "relativepath": path,
            "ok": ok,
        }
    )


def process_tasks(spark: SparkSession, base_dir: str, fn=converted_outputs, schema: str = CONVERTED_SCHEMA) -> DataFrame:
    """Run ``fn`` on the rows of every task of every workunit and register
    its successful outputs as resources of the workunit (policy
    ``if_exists``).  One row per output: ``(workunit_id, task,
    source_resource_id, name, ok, outcome, workunit_status)``; the workunit
    is ``available`` once every one of its tasks succeeded."""
    cat = Catalog(spark, base_dir)
    assigned, _ = tasks.assign_tasks(tasks.suffix_inputs(cat.workunits, cat.resources, RAW_SUFFIX))
    produced = tasks.run_per_task(assigned, fn, schema)
    out_dir = scratch_path(spark, "task-outputs")
    produced.write.mode("errorifexists").parquet(out_dir)
    produced = spark.read.parquet(out_dir)
    status = tasks.task_status(produced, assigned)
    to_register = produced.where("ok").select(
        "workunit_id", "name", "relativepath", F.lit(None).cast("string").alias("filechecksum"),
        F.lit(None).cast("bigint").alias("size"), F.lit("if_exists").alias("policy"),
    ).dropDuplicates(["workunit_id", "name"])
    outcomes = writes.register_outputs(cat.resources, to_register).select("workunit_id", "name", "outcome")
    return (
        produced.join(outcomes, ["workunit_id", "name"], "left")
        .join(status.select("workunit_id", F.col("status").alias("workunit_status")), "workunit_id", "left")
        .select("workunit_id", "task", "source_resource_id", "name", "ok", "outcome", "workunit_status")
    )


PROCESS_TASKS_SQL = f"""
WITH t AS ({DISPATCH_RESOURCE_TASKS_SQL}),
o AS (
  SELECT workunit_id, task, resource_id AS source_resource_id,
         CASE WHEN trim(left(filename, length(filename) - 4)) <> '' THEN left(filename, length(filename) - 4) || '.mzML' END AS name
  FROM t
),
ex AS (SELECT DISTINCT workunit_id, {file_name_sql('relativepath')} AS name FROM resources),
st AS (SELECT workunit_id, CASE WHEN bool_and(name IS NOT NULL) THEN 'available' ELSE 'failed' END AS workunit_status FROM o GROUP BY ALL)
SELECT o.workunit_id, o.task, o.source_resource_id, o.name, o.name IS NOT NULL AS ok,
       CASE WHEN o.name IS NULL THEN NULL WHEN ex.name IS NOT NULL THEN 'update' ELSE 'insert' END AS outcome,
       st.workunit_status
FROM o LEFT JOIN ex ON ex.workunit_id = o.workunit_id AND ex.name = o.name
LEFT JOIN st ON st.workunit_id = o.workunit_id
"""
