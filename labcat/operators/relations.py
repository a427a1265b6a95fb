"""Following references between catalog tables as joins.

The catalog stores to-one references as id columns and to-many references as
ordered lists of ``(classname, id)``.  Every lookup here is one join for all
rows at once; list order is carried as an explicit ``pos`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REF_LIST = "array<struct<classname:string,id:bigint>>"


def input_elements(workunits: DataFrame, field: str = "inputresource") -> DataFrame:
    """``(workunit_id, pos, resource_id)``: one row per list element, repeats
    kept, ``pos`` 1-based; null or empty lists give no rows."""
    return workunits.select(
        F.col("id").alias("workunit_id"), F.posexplode(field).alias("pos", "_e")
    ).select("workunit_id", (F.col("pos") + 1).cast("int").alias("pos"), F.col("_e").getField("id").alias("resource_id"))


def distinct_inputs(workunits: DataFrame, field: str = "inputresource") -> DataFrame:
    """``(workunit_id, resource_id, first_pos)``: each distinct id of a
    workunit's list with the position where it first occurs."""
    return (
        input_elements(workunits, field)
        .where(F.col("resource_id").isNotNull())
        .groupBy("workunit_id", "resource_id")
        .agg(F.min("pos").alias("first_pos"))
    )


def first_seen_ids(field: str = "inputresource"):
    """Distinct ids of a reference list in first-seen order (empty for null)."""
    return F.array_distinct(
        F.filter(
            F.transform(F.coalesce(F.col(field), F.array().cast(REF_LIST)), lambda e: e.getField("id")),
            lambda x: x.isNotNull(),
        )
    )


def exists_flags(probes: DataFrame, probe_col: str, table: DataFrame, key: str = "id") -> DataFrame:
    """Add ``exists``: whether ``table`` has a row whose ``key`` equals the
    probe.  Probes keep their order and repeats; the table is reduced to its
    distinct keys first so a repeated key never multiplies probe rows."""
    keys = table.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (
        probes.join(keys, probes[probe_col] == keys["_k"], "left")
        .withColumn("exists", F.coalesce("_hit", F.lit(False)))
        .drop("_k", "_hit")
    )


def follow_required(
    resources: DataFrame, workunits: DataFrame, applications: DataFrame, storages: DataFrame, samples: DataFrame
) -> DataFrame:
    """Resources with their workunit, application, storage host and sample
    name in one pass, plus ``failed_hop``: the first required hop that
    dangles (``workunit``, ``application``, ``storage``), null when resolved."""
    wu = workunits.select(
        F.col("id").alias("workunit_id"), F.col("status").alias("workunit_status"), F.col("application_id")
    )
    apps = applications.select(
        F.col("id").alias("_app_id"), F.col("name").alias("application_name"), F.col("storage_id").alias("_storage_id")
    )
    stores = storages.select(F.col("id").alias("_sid"), F.col("host").alias("storage_host"))
    smp = samples.select(F.col("id").alias("_sample_id"), F.col("name").alias("sample_name"))
    joined = (
        resources.select("id", "workunit_id", "sample_id")
        .join(wu.withColumn("_wu_found", F.lit(True)), "workunit_id", "left")
        .join(apps, F.col("application_id") == F.col("_app_id"), "left")
        .join(stores, F.col("_storage_id") == F.col("_sid"), "left")
        .join(smp, F.col("sample_id") == F.col("_sample_id"), "left")
    )
    hop = (
        F.when(F.col("_wu_found").isNull(), F.lit("workunit"))
        .when(F.col("_app_id").isNull(), F.lit("application"))
        .when(F.col("_sid").isNull(), F.lit("storage"))
    )
    return joined.select(
        "id",
        "workunit_id",
        "workunit_status",
        "application_id",
        "application_name",
        "storage_host",
        "sample_name",
        hop.alias("failed_hop"),
    )


def prefixed(df: DataFrame, prefix: str, columns) -> list:
    return [F.col(c).alias(f"{prefix}{c}") for c in columns]
