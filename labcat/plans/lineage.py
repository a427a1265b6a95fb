"""Jobs over the references between catalog tables: broken ones, and what rests on failed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.operators.relations import distinct_inputs
from labcat.session import scratch_path

# The reference fields of each table and the tables that they lead to.
REFERENCES = {
    "containers": {"project_id": "containers"},
    "samples": {"container_id": "containers"},
    "workunits": {
        "container_id": "containers",
        "application_id": "applications",
        "inputdataset_id": "datasets",
        "inputresource": "resources",
    },
    "wu_parameters": {"workunit_id": "workunits"},
    "resources": {
        "workunit_id": "workunits",
        "container_id": "containers",
        "storage_id": "storages",
        "sample_id": "samples",
    },
    "datasets": {"container_id": "containers", "workunit_id": "workunits"},
    "applications": {"storage_id": "storages"},
    "storages": {},
    "entity_links": {"parent_id": "parent_classname"},
}


def references(cat: Catalog, source: str) -> DataFrame:
    """``(source, source_id, field, target, target_id)`` of one table, read in one pass; null references are left out."""

    def entry(field: str, target, value):
        return F.struct(F.lit(field).alias("field"), target.alias("target"), value.cast("bigint").alias("target_id"))

    parts = []
    for field, target in REFERENCES[source].items():
        if field == "inputresource":
            parts.append(F.transform(F.coalesce(field, F.array()), lambda e: entry("inputresource", F.lit("resources"), e["id"])))
        elif target == "parent_classname":
            name = F.lower("parent_classname")
            table = F.concat(name, F.lit("s"))
            parts.append(F.array(entry(field, F.when(table.isin(*REFERENCES), table).otherwise(name), F.col(field))))
        else:
            parts.append(F.array(entry(field, F.lit(target), F.col(field))))
    rows = cat.table(source).select(F.lit(source).alias("source"), F.col("id").alias("source_id"), F.inline(F.concat(*parts)))
    return rows.where("target_id IS NOT NULL")


def audit_references(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the references of each field, and those whose target row does not exist.

    A link whose parent class names no table leads to that class, in lower case,
    and is always dangling.  ``out_dir`` gets every dangling reference as
    ``(source, source_id, field, target, target_id)``.
    """
    cat = Catalog(spark, base_dir)
    every = reduce(DataFrame.unionByName, [references(cat, source) for source, fields in REFERENCES.items() if fields])
    rows = reduce(
        DataFrame.unionByName,
        [cat.table(name).select(F.lit(name).alias("target"), F.col("id").alias("target_id")) for name in REFERENCES],
    )
    # One row per field and id before the join, so that an id which most rows name is no hot key.
    ids = every.groupBy("source", "field", "target", "target_id").agg(F.count("*").alias("refs"))
    found = rows.distinct().withColumn("found", F.lit(True))
    counted = scratch_path(spark, "reference-counts")
    ids.join(found, ["target", "target_id"], "left").write.parquet(counted)
    ids = spark.read.parquet(counted)
    missing = ids.where("found IS NULL").select("source", "field", "target", "target_id")
    dangling = every.join(missing, missing.columns, "left_semi")
    dangling.write.mode("errorifexists").parquet(out_dir or scratch_path(spark, "dangling-references"))
    return ids.groupBy("source", "field", "target").agg(
        F.sum("refs").alias("refs"),
        F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("refs"))), F.lit(0)).cast("bigint").alias("dangling"),
        F.count_if(F.col("found").isNull()).alias("missing_ids"),
    )


def _audit_sql(source: str, field: str, target: str) -> str:
    rows = f"SELECT {field} AS id FROM {source}"
    if field == "inputresource":
        rows = "SELECT struct_extract(unnest(inputresource), 'id') AS id FROM workunits"
    return f"""
SELECT '{source}' AS source, '{field}' AS field, '{target}' AS target, count(*) AS refs,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM {target})) AS dangling,
       count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM {target})) AS missing_ids
FROM ({rows}) WHERE id IS NOT NULL HAVING count(*) > 0"""


AUDIT_REFERENCES_SQL = " UNION ALL ".join(
    _audit_sql(source, field, target)
    for source, fields in REFERENCES.items()
    for field, target in fields.items()
    if target != "parent_classname"
) + """
UNION ALL
SELECT 'entity_links', 'parent_id', target, count(*), count(*) FILTER (WHERE NOT found),
       count(DISTINCT parent_id) FILTER (WHERE NOT found)
FROM (
  SELECT parent_id, CASE WHEN lower(parent_classname) IN ('workunit', 'sample', 'resource')
                         THEN lower(parent_classname) || 's' ELSE lower(parent_classname) END AS target,
    CASE lower(parent_classname) WHEN 'workunit' THEN parent_id IN (SELECT id FROM workunits)
      WHEN 'sample' THEN parent_id IN (SELECT id FROM samples)
      WHEN 'resource' THEN parent_id IN (SELECT id FROM resources) ELSE false END AS found
  FROM entity_links WHERE parent_id IS NOT NULL
) GROUP BY target
"""


def trace_failed_inputs(workunits: DataFrame, resources: DataFrame, work_dir: str) -> DataFrame:
    """``(id, steps, failed_inputs)`` of every workunit that rests on a failed file.

    One step for a failed input file of its own, one more for each earlier
    workunit in between; the shortest chain counts.  Each step is written under
    ``work_dir``, where the next one reads it, so loops end and lost executors
    cost one step at most.
    """
    spark = workunits.sparkSession
    files = resources.select(
        F.col("id").alias("resource_id"), F.col("workunit_id").alias("producer"), (F.lower("status") == "failed").alias("failed")
    )
    used = distinct_inputs(workunits).select(F.col("workunit_id").alias("id"), "resource_id").join(files, "resource_id")
    # One row per pair of workunits, with the number of failed files between them.
    pairs = used.groupBy("id", "producer").agg(F.count_if("failed").alias("failed_inputs"))
    pairs.write.mode("errorifexists").parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")

    reached = f"{work_dir}/reached"
    direct = pairs.groupBy("id").agg(F.sum("failed_inputs").alias("failed_inputs")).where("failed_inputs > 0")
    direct.write.mode("errorifexists").parquet(f"{reached}/steps=1")
    steps = 1
    schema = spark.read.parquet(f"{reached}/steps=1").schema.add("steps", "integer")
    while not (last := spark.read.parquet(f"{reached}/steps={steps}")).isEmpty():
        known = spark.read.schema(schema).parquet(reached).select("id")
        onward = pairs.join(last.select(F.col("id").alias("producer")), "producer", "left_semi").select("id").distinct()
        steps += 1
        onward.join(known, "id", "left_anti").withColumn("failed_inputs", F.lit(0).cast("bigint")).write.mode(
            "errorifexists"
        ).parquet(f"{reached}/steps={steps}")
    return spark.read.schema(schema).parquet(reached).select("id", "steps", "failed_inputs")


def affected_workunits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workunits that rest on failed files, directly or through earlier workunits."""
    cat = Catalog(spark, base_dir)
    return trace_failed_inputs(cat.workunits, cat.resources, scratch_path(spark, "failed-lineage"))
