"""Whole runs of workunits: stage their inputs, process every task, register the outputs, set the final status."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.operators import tasks, writes
from labcat.operators.manifests import target_conflicts
from labcat.operators.workunits import with_output_folders
from labcat.session import scratch_path
from labcat.sources import staging
from labcat.sources.files import write_atomically
from labcat.streaming.ledger import BatchLedger

STAGED_SCHEMA = staging.STAGED_SCHEMA
TASK_SCHEMA = "workunit_id bigint, task string, ok boolean, reason string, name string, size bigint, checksum string"
OUTCOME_SCHEMA = "workunit_id bigint, name string, size bigint, checksum string, outcome string"
STATUS_SCHEMA = "workunit_id bigint, status string"


class Steps:
    """Results of each step, kept per workunit: a restarted run goes on after the last complete step."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.state_dir = spark, state_dir.rstrip("/")

    def run(self, name: str, workunits: DataFrame, schema: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compute a step for those workunits that it has no rows for, commit them together, and return all rows.

        ``compute`` takes ``(workunit_id)`` and returns at least one row for each.
        """
        ledger = BatchLedger(self.spark, f"{self.state_dir}/{name}")
        todo = workunits.join(ledger.read("rows", schema).select("workunit_id"), "workunit_id", "left_anti")
        if not todo.isEmpty():
            last = ledger.last_committed()
            ledger.write_batch(0 if last is None else last + 1, {"rows": compute(todo)})
        return ledger.read("rows", schema).drop("batch_id").join(workunits, "workunit_id", "left_semi")


def analyte_totals(out_root: str) -> tasks.TaskFunction:
    """A task function that adds up the intensity of each analyte over all ``.tsv`` inputs.

    It writes ``<task>.tsv``, analytes in byte order, below ``out_root``.  A value
    that is no whole number fails the task.
    """

    def run(inputs: pd.DataFrame) -> pd.DataFrame:
        workunit_id, task = int(inputs["workunit_id"].iloc[0]), inputs["task"].iloc[0]
        totals: Counter[str] = Counter()
        reason = None
        for path in inputs["path"]:
            with open(path, encoding="utf-8", newline="\n") as file:
                next(file, None)
                for line in filter(str.strip, file):
                    analyte, _, value = line.rstrip("\r\n").partition("\t")
                    try:
                        totals[analyte] += int(value)
                    except ValueError:
                        reason = "bad_value"
        if reason:
            return pd.DataFrame([(workunit_id, task, False, reason, None, None, None)], columns=columns)
        lines = [f"{analyte}\t{totals[analyte]}\n" for analyte in sorted(totals, key=str.encode)]
        data = "".join(["analyte\tintensity\n", *lines]).encode()
        path = f"{out_root}/WU{workunit_id}/{task}.tsv"
        part, checksum = write_atomically(path, [data])
        os.replace(part, path)
        return pd.DataFrame([(workunit_id, task, True, None, f"{task}.tsv", len(data), checksum)], columns=columns)

    columns = [field.split()[0] for field in TASK_SCHEMA.split(", ")]
    return run


def run_workunits(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, task_function: tasks.TaskFunction | None = None
) -> DataFrame:
    """Run every workunit that has staging entries and return its output files with its final status.

    A task fails if an entry can't be staged, if targets of its workunit conflict
    or if ``task_function`` (default: ``analyte_totals``) says so; a workunit with a
    failed task is ``failed``, else ``available``.  The function gets the staged
    ``.tsv`` files of one task.  One row per output file, and one with nulls for
    workunits without any.

    ``state_dir`` keeps what each step did, per workunit: a run that stopped
    continues there, and one with new workunits runs only those.  It also gets
    the next ``workunits`` and ``resources`` tables (see ``read_latest``) and
    ``failures`` (``workunit_id, task, reason``).
    """
    cat = Catalog(spark, base_dir)
    state_dir = state_dir or scratch_path(spark, "runs")
    steps, entries = Steps(spark, state_dir), cat.table("staging_entries")
    workunits = entries.select("workunit_id").distinct()

    def stage(todo: DataFrame) -> DataFrame:
        own = entries.join(todo, "workunit_id", "left_semi")
        clashes = target_conflicts(own).select("workunit_id").distinct()
        refused = own.join(clashes, "workunit_id", "left_semi").select(
            "id", "workunit_id", "task", "kind", F.lit(None).cast("string").alias("path"), F.lit("target_conflict").alias("outcome")
        )
        located = staging.with_sources(own.join(clashes, "workunit_id", "left_anti"), cat.table("storage_files"))
        return staging.stage_entries(located, f"{state_dir}/work").unionByName(refused)

    staged = steps.run("staged", workunits, STAGED_SCHEMA, stage)

    def process(todo: DataFrame) -> DataFrame:
        own = staged.join(todo, "workunit_id", "left_semi")
        bad = F.when(F.col("outcome").isin("target_conflict", *staging.FAILURES), F.col("outcome"))
        inputs = F.count_if((F.col("kind") == "file") & F.col("path").endswith(".tsv"))
        judged = own.groupBy("workunit_id", "task").agg(F.min(bad).alias("reason"), inputs.alias("inputs"))
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("name", "string"), ("size", "bigint"), ("checksum", "string"))]
        settled = judged.where("reason IS NOT NULL OR inputs = 0").select(
            "workunit_id", "task", F.col("reason").isNull().alias("ok"), "reason", *nothing
        )
        ready = own.where("kind = 'file' AND endswith(path, '.tsv')").join(
            judged.where("reason IS NULL"), ["workunit_id", "task"], "left_semi"
        )
        run = task_function or analyte_totals(f"{state_dir}/outputs")
        return settled.unionByName(tasks.run_per_task(ready.select("workunit_id", "task", "path"), run, TASK_SCHEMA))

    processed = steps.run("processed", workunits, TASK_SCHEMA, process)

    def latest(name: str) -> DataFrame:
        try:
            return writes.read_latest(spark, f"{state_dir}/{name}")
        except ValueError:
            return cat.table(name)

    def outputs_of(todo: DataFrame) -> DataFrame:
        own = processed.where("name IS NOT NULL").join(todo, "workunit_id", "left_semi")
        return own.select("workunit_id", "name", "size", "checksum", F.lit("if_exists").alias("policy"))

    def judge(todo: DataFrame) -> DataFrame:
        outcomes = writes.register_outputs(latest("resources"), outputs_of(todo))
        return todo.join(outcomes, "workunit_id", "left").select("workunit_id", "name", "size", "checksum", "outcome")

    registered = steps.run("registered", workunits, OUTCOME_SCHEMA, judge)

    def finish(todo: DataFrame) -> DataFrame:
        """Write the next tables; doing so again after a stop changes nothing, as outputs are found by name."""
        status = processed.join(todo, "workunit_id", "left_semi").groupBy("workunit_id").agg(
            F.when(F.bool_and("ok"), F.lit("available")).otherwise(F.lit("failed")).alias("status")
        )
        folders = with_output_folders(
            cat.workunits.select("id", "container_id", "application_id", "created"), cat.dimension("applications"), cat.dimension("storages"), "catalog"
        ).select(F.col("id").alias("workunit_id"), F.coalesce("output_folder", F.format_string("workunit_%d", "id")).alias("folder"))
        files = outputs_of(todo).join(folders, "workunit_id").select(
            "workunit_id", "name", "size", "policy", F.col("checksum").alias("filechecksum"), F.concat_ws("/", "folder", "name").alias("relativepath")
        )
        resources, tables = latest("resources"), latest("workunits")
        following, refused = writes.apply_registered_outputs(
            resources, writes.register_outputs(resources, files), cat.workunits, cat.dimension("applications")
        )
        writes.write_version(following, f"{state_dir}/resources")
        new = status.select(F.col("workunit_id").alias("id"), F.col("status").alias("_status"))
        changed = tables.join(new, "id", "left").withColumn("status", F.coalesce("_status", "status")).select(tables.columns)
        writes.write_version(changed, f"{state_dir}/workunits")
        reasons = processed.where("NOT ok").select("workunit_id", "task", "reason").unionByName(
            refused.select("workunit_id", F.col("name").alias("task"), "reason")
        )
        writes.write_version(reasons, f"{state_dir}/failures")
        return status

    status = steps.run("finished", workunits, STATUS_SCHEMA, finish)
    return registered.join(status, "workunit_id").select("workunit_id", "status", "name", "size", "checksum", "outcome")
