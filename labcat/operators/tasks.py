"""Splitting workunit inputs into tasks and jobs, and running user code per task.

* ``suffix_inputs`` / ``assign_tasks`` / ``write_tasks``: a workunit's input
  files with a suffix, grouped into named tasks by a user strategy (a
  DataFrame-to-DataFrame function), written as one folder per workunit and
  task.
* ``fan_out_jobs``: one job per input file, or per dataset row when a
  workunit has no input files, each with the workunit's application
  parameters (dataset cells may override them).
* ``run_per_task``: a user function applied to all rows of each task, one
  call per task on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcat.functions.text import file_name
from labcat.operators.relations import distinct_inputs, first_seen_ids
from labcat.sources.folders import write_folders

DEFAULT_TASK = "work"
TASK_NAME = r"^\w+\z"
PARAMS_MAP = "map<string,string>"
FIELD_LIST = "array<struct<attributeposition:string,value:string>>"
ATTRIBUTE_LIST = "array<struct<name:string,position:string,type:string>>"

Strategy = Callable[[DataFrame], DataFrame]


def suffix_inputs(workunits: DataFrame, resources: DataFrame, suffix: str) -> DataFrame:
    """``(workunit_id, resource_id, filename, relativepath)``: each distinct
    input id of a workunit that names an existing resource whose stored file
    name ends with ``suffix`` (case-sensitive)."""
    inputs = distinct_inputs(workunits).select("workunit_id", "resource_id")
    files = resources.select(
        F.col("id").alias("resource_id"), file_name("relativepath").alias("filename"), "relativepath"
    ).where(F.col("filename").endswith(suffix))
    return inputs.join(files, "resource_id").select("workunit_id", "resource_id", "filename", "relativepath")


def default_strategy(inputs: DataFrame) -> DataFrame:
    """Every input goes to the one task ``work``."""
    return inputs.withColumn("task", F.lit(DEFAULT_TASK))


def assign_tasks(inputs: DataFrame, strategy: Strategy | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply ``strategy`` (default: one task ``work``) and validate task
    names: ``(tasks, rejects)``, rejects carrying a ``reason``."""
    assigned = inputs.transform(strategy or default_strategy)
    if "task" not in assigned.columns:
        raise ValueError("the task strategy must add a 'task' column")
    valid = F.coalesce(F.col("task").rlike(TASK_NAME), F.lit(False))
    return assigned.where(valid), assigned.where(~valid).withColumn("reason", F.lit("invalid_task_name"))


def workunits_without_tasks(workunits: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(workunit_id, reason)`` for workunits that got no task row."""
    return (
        workunits.select(F.col("id").alias("workunit_id"))
        .join(tasks.select("workunit_id"), "workunit_id", "left_anti")
        .withColumn("reason", F.lit("no_resources"))
    )


def spread_by_task(rows: DataFrame, keys: tuple[str, ...] = ("workunit_id", "task"), rows_per_part: int = 1_000_000) -> DataFrame:
    """Hash-partition ``rows`` by task so each task's rows sit together, over
    all executors; a task with more than ``rows_per_part`` rows is split over
    several partitions by a salt, so no task lands whole on one executor."""
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(rows_per_part)).alias("_spread"))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_spread"))
    salted = rows.join(sizes, list(keys)).withColumn("_salt", salt)
    return salted.repartition(n, *keys, "_salt").drop("_spread", "_salt")


def write_tasks(tasks: DataFrame, out_dir: str, rows_per_file: int = 1_000_000) -> None:
    """One folder per workunit and task under ``out_dir``: normally one file
    per task folder, folders written by many writers in parallel, and a task
    above ``rows_per_file`` rows spread over several writers."""
    keys = ("workunit_id", "task")
    write_folders(spread_by_task(tasks, keys, rows_per_file).sortWithinPartitions(*keys), out_dir, keys)


# --------------------------------------------------------------------------
# Jobs: per input file or per dataset row.


def _row_overrides(params, attribute, fields):
    """``params`` with each key replaced by the row's cell of the last column
    named exactly like the key, when that cell is present (null -> '')."""
    columns = F.filter(
        F.transform(
            F.coalesce(attribute, F.array().cast(ATTRIBUTE_LIST)),
            lambda a: F.struct(a.getField("name").alias("name"), a.getField("position").try_cast("int").alias("pos")),
        ),
        lambda a: a.getField("pos").isNotNull(),
    )
    cells = F.transform(
        columns,
        lambda a: F.struct(
            a.getField("name").alias("name"),
            a.getField("pos").alias("pos"),
            F.filter(fields, lambda f: f.getField("attributeposition").try_cast("int") == a.getField("pos")).alias("hits"),
        ),
    )
    present = F.array_sort(
        F.transform(
            F.filter(cells, lambda c: F.size(c.getField("hits")) > 0),
            lambda c: F.struct(
                c.getField("pos").alias("pos"),
                c.getField("name").alias("name"),
                F.coalesce(F.try_element_at(c.getField("hits"), F.lit(-1)).getField("value"), F.lit("")).alias("value"),
            ),
        )
    )

    def override(key, value):
        same = F.filter(present, lambda c: c.getField("name") == key)
        return F.when(F.size(same) > 0, F.try_element_at(same, F.lit(-1)).getField("value")).otherwise(value)

    return F.transform_values(params, override)


def fan_out_jobs(workunits: DataFrame, app_params: DataFrame, datasets: DataFrame) -> DataFrame:
    """``(workunit_id, source, resource_id, row_pos, params)``.

    A workunit with at least one input id gets one ``resource`` job per
    distinct id (first-seen order is the order of ``job_pos``); otherwise,
    when its input dataset exists, one ``dataset`` job per dataset row; else
    no job.  ``app_params``: ``(workunit_id, app_params)``.
    """
    ids = first_seen_ids("inputresource")
    wu = workunits.select(F.col("id").alias("workunit_id"), ids.alias("_ids"), "inputdataset_id").join(
        app_params, "workunit_id", "left"
    ).withColumn("params", F.coalesce("app_params", F.create_map().cast(PARAMS_MAP)))
    by_resource = wu.where(F.size("_ids") > 0).select(
        "workunit_id",
        F.lit("resource").alias("source"),
        F.posexplode("_ids").alias("job_pos", "resource_id"),
        F.lit(None).cast("int").alias("row_pos"),
        "params",
    )
    wanted = wu.where((F.size("_ids") == 0) & F.col("inputdataset_id").isNotNull())
    rows = (
        datasets.join(wanted.select(F.col("inputdataset_id").alias("id")).distinct(), "id", "left_semi")
        .select(F.col("id").alias("inputdataset_id"), "attribute", F.posexplode("item").alias("_i", "_row"))
        .select(
            "inputdataset_id",
            "attribute",
            (F.col("_i") + 1).cast("int").alias("row_pos"),
            F.coalesce(F.col("_row").getField("field"), F.array().cast(FIELD_LIST)).alias("_fields"),
        )
    )
    by_row = wanted.join(rows, "inputdataset_id").select(
        "workunit_id",
        F.lit("dataset").alias("source"),
        (F.col("row_pos") - 1).alias("job_pos"),
        F.lit(None).cast("bigint").alias("resource_id"),
        "row_pos",
        _row_overrides(F.col("params"), F.col("attribute"), F.col("_fields")).alias("params"),
    )
    return by_resource.unionByName(by_row).select("workunit_id", "source", "resource_id", "row_pos", "params", "job_pos")


# --------------------------------------------------------------------------
# User code per task.

TaskFunction = Callable[[pd.DataFrame], pd.DataFrame]


def run_per_task(
    tasks: DataFrame,
    fn: TaskFunction,
    schema: T.StructType | str,
    keys: tuple[str, ...] = ("workunit_id", "task"),
) -> DataFrame:
    """Call ``fn`` once per task, on that task's rows, and collect its output rows.

    ``fn`` receives a pandas frame with all rows of one task (equal ``keys``) and
    returns rows of ``schema``, or None.  Tasks run on every executor; the rows of
    one task are held in memory together.  A failed call fails the Spark task,
    which Spark retries.
    """
    out_schema = tasks.sparkSession.createDataFrame([], schema).schema
    names = out_schema.names

    def call(group: pd.DataFrame) -> pd.DataFrame:
        out = fn(group)
        return pd.DataFrame(columns=names) if out is None else out[names]

    return tasks.groupBy(*keys).applyInPandas(call, out_schema)


def task_status(outputs: DataFrame, tasks: DataFrame, ok_col: str = "ok") -> DataFrame:
    """Per workunit: ``available`` once every task produced only successful
    rows, else ``failed``; a task without output rows counts as failed."""
    per_task = outputs.groupBy("workunit_id", "task").agg(F.bool_and(ok_col).alias("_ok"))
    all_tasks = tasks.select("workunit_id", "task").distinct()
    joined = all_tasks.join(per_task, ["workunit_id", "task"], "left")
    return joined.groupBy("workunit_id").agg(
        F.count("*").alias("n_tasks"),
        F.when(F.bool_and(F.coalesce("_ok", F.lit(False))), F.lit("available")).otherwise(F.lit("failed")).alias("status"),
    )
