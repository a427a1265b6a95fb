"""Uploading run folders: link content that the container already stores, transfer and register the rest."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.functions.text import file_name, strip_leading_slashes
from labcat.operators import writes
from labcat.plans.sqlparts import strip_leading_sql
from labcat.session import scratch_path
from labcat.sources.files import write_atomically

RUN_FILE = r"^p[0-9]+/runs/([0-9]+)/(.+)\z"
IGNORED = ".DS_Store"


def run_files(cat: Catalog) -> DataFrame:
    """Files that lie in the folder of an existing workunit, with their place, MD5 and size."""
    path = strip_leading_slashes("relativepath")
    files = cat.table("storage_files").where(path.rlike("(?s)" + RUN_FILE) & (file_name(path) != IGNORED))
    owners = cat.workunits.select(F.col("id").alias("workunit_id"), "container_id")
    return files.select(
        "id",
        F.regexp_extract(path, "(?s)" + RUN_FILE, 1).try_cast("bigint").alias("workunit_id"),
        F.regexp_extract(path, "(?s)" + RUN_FILE, 2).alias("name"),
        path.alias("relativepath"),
        "storage_id",
        F.md5("content").alias("checksum"),
        F.length("content").cast("bigint").alias("size"),
    ).join(owners, "workunit_id")


def decide_run_uploads(files: DataFrame, resources: DataFrame) -> DataFrame:
    """Add ``outcome``, ``resource_id`` and ``linked_id`` to run files, as if runs were uploaded one by one.

    A run in which two files share a name is ``rejected``.  Content that a
    resource of the container holds is a ``link``.  New content is an ``upload``
    for the first file of the first run that has it, a ``skip`` for that run's
    other files, and a link for later runs.  Every decision is a minimum per
    container and content, so runs needn't wait for each other.
    """
    repeated = files.groupBy("workunit_id", "name").count().where("count > 1").select("workunit_id").distinct()
    rejected = files.join(repeated, "workunit_id", "left_semi").withColumn("outcome", F.lit("rejected"))
    valid = files.join(repeated, "workunit_id", "left_anti")
    content = ["container_id", "checksum"]
    known = (
        resources.select("container_id", F.col("filechecksum").alias("checksum"), "id")
        .join(valid.select(content), content, "left_semi")
        .groupBy(content)
        .agg(F.min("id").alias("known_id"))
    )
    first = valid.groupBy(content).agg(F.min(F.struct("workunit_id", "name")).alias("first"))
    outcome = (
        F.when(F.col("known_id").isNotNull() | (F.col("workunit_id") > F.col("first.workunit_id")), F.lit("link"))
        .when(F.col("name") == F.col("first.name"), F.lit("upload"))
        .otherwise(F.lit("skip"))
    )
    judged = valid.join(known, content, "left").join(first, content).withColumn("outcome", outcome).drop("first")
    numbered = writes.assign_new_ids(judged.where("outcome <> 'skip'"), writes.max_id(resources), ["workunit_id", "name"], "resource_id")
    uploads = numbered.where("outcome = 'upload'").select(*content, F.col("resource_id").alias("upload_id"))
    linked = numbered.join(uploads, content, "left").withColumn(
        "linked_id", F.when(F.col("outcome") == "link", F.coalesce("known_id", "upload_id"))
    )
    rest = judged.where("outcome = 'skip'").drop("known_id").unionByName(rejected)
    return linked.drop("known_id", "upload_id").unionByName(rest, allowMissingColumns=True)


def next_resources(resources: DataFrame, decided: DataFrame) -> DataFrame:
    """The resources table with uploads and links; a link takes path, storage and size from the resource it links to."""
    own = decided.where("outcome = 'upload'").select(F.col("resource_id").alias("linked_id"), "relativepath", "storage_id", "size")
    stored = resources.select(F.col("id").alias("linked_id"), "relativepath", "storage_id", "size").unionByName(own)
    links = decided.where("outcome = 'link'").drop("relativepath", "storage_id", "size").join(stored, "linked_id")
    new = decided.where("outcome = 'upload'").unionByName(links).select(
        F.col("resource_id").alias("id"), file_name("name").alias("name"), "relativepath", F.col("checksum").alias("filechecksum"), "size",
        "workunit_id", "container_id", "storage_id", F.lit("available").alias("status"), F.current_timestamp().alias("created"),
    )
    return resources.unionByName(new, allowMissingColumns=True)


def transfer(files: DataFrame, root: str) -> DataFrame:
    """Write ``(id, relativepath, content)`` below ``root``; returns ``(id, checksum)`` of what arrived."""

    def copy(batches):
        for batch in batches:
            sums = []
            for relative, data in zip(batch["relativepath"], batch["content"], strict=True):
                part, checksum = write_atomically(f"{root}/{relative}", [bytes(data)])
                os.replace(part, f"{root}/{relative}")
                sums.append(checksum)
            yield pd.DataFrame({"id": batch["id"], "checksum": sums})

    return files.select("id", "relativepath", "content").mapInPandas(copy, "id bigint, checksum string")


def upload_run_folders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upload the files in every run's folder to its workunit; one row per file with what became of it.

    ``out_dir`` gets ``files`` (the content transferred, by storage path),
    ``transferred`` (their checksums on arrival), ``resources`` (the next table),
    ``rejected`` (``workunit_id, names`` used twice) and ``counts`` per run.
    """
    cat = Catalog(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "run-uploads")
    decide_run_uploads(run_files(cat), cat.resources).write.parquet(f"{out_dir}/decided")
    decided = spark.read.parquet(f"{out_dir}/decided")
    wanted = decided.where("outcome = 'upload'").select("id", "relativepath")
    transfer(cat.table("storage_files").select("id", "content").join(wanted, "id"), f"{out_dir}/files").write.parquet(f"{out_dir}/transferred")
    next_resources(cat.resources, decided).write.parquet(f"{out_dir}/resources")
    repeated = decided.where("outcome = 'rejected'").groupBy("workunit_id", "name").count().where("count > 1")
    repeated.groupBy("workunit_id").agg(F.array_sort(F.collect_list("name")).alias("names")).write.parquet(f"{out_dir}/rejected")
    counts = [F.count_if(F.col("outcome") == outcome).alias(name) for outcome, name in (("upload", "uploaded"), ("link", "linked"), ("skip", "skipped"))]
    decided.groupBy("workunit_id").agg(*counts).write.parquet(f"{out_dir}/counts")
    return decided.select("id", "workunit_id", "name", "checksum", "outcome", "resource_id", "linked_id")


UPLOAD_RUN_FOLDERS_SQL = f"""
WITH p AS (
  SELECT id, {strip_leading_sql('relativepath')} AS path, md5(content) AS checksum FROM storage_files
), f AS (
  SELECT p.id, w.id AS workunit_id, w.container_id, regexp_extract(path, '^p[0-9]+/runs/[0-9]+/(.+)$', 1) AS name, checksum
  FROM p JOIN workunits w ON w.id = TRY_CAST(regexp_extract(path, '^p[0-9]+/runs/([0-9]+)/.+$', 1) AS BIGINT)
  WHERE regexp_extract(path, '[^/]*$') <> '.DS_Store'
), twice AS (SELECT workunit_id FROM f GROUP BY workunit_id, name HAVING count(*) > 1),
v AS (
  SELECT f.*, (SELECT min(r.id) FROM resources r WHERE r.container_id = f.container_id AND r.filechecksum = f.checksum) AS known_id,
         min(workunit_id) OVER (PARTITION BY container_id, checksum) AS first_run,
         row_number() OVER (PARTITION BY container_id, checksum ORDER BY workunit_id, encode(name)) AS place
  FROM f WHERE workunit_id NOT IN (SELECT workunit_id FROM twice)
), o AS (
  SELECT *, CASE WHEN known_id IS NOT NULL OR workunit_id > first_run THEN 'link' WHEN place = 1 THEN 'upload' ELSE 'skip' END AS outcome FROM v
), n AS (
  SELECT *, (SELECT max(id) FROM resources) + row_number() OVER (ORDER BY workunit_id, encode(name)) AS resource_id FROM o WHERE outcome <> 'skip'
)
SELECT n.id, n.workunit_id, n.name, n.checksum, n.outcome, n.resource_id,
       CASE WHEN n.outcome = 'link' THEN coalesce(n.known_id, u.resource_id) END AS linked_id
FROM n LEFT JOIN n u ON u.outcome = 'upload' AND u.container_id = n.container_id AND u.checksum = n.checksum
UNION ALL SELECT id, workunit_id, name, checksum, outcome, NULL, NULL FROM o WHERE outcome = 'skip'
UNION ALL SELECT id, workunit_id, name, checksum, 'rejected', NULL, NULL FROM f WHERE workunit_id IN (SELECT workunit_id FROM twice)
"""
