"""Workunit-centred operators: output folders, definitions, container lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.functions.text import norm_status, safe_name, technology_folder
from labcat.functions.timestamps import parse_catalog_time

# Statuses a workunit may have once loaded.
WORKUNIT_STATUSES = ("AVAILABLE", "FAILED", "PENDING", "PROCESSING", "IMPORTING")


def output_folder(prefix, container_id, root: str, technologies, application_name, created_ts, workunit_id) -> Column:
    """``<prefix><container>/<root>/<technology>/<application>/yyyy/yyyy-MM/
    yyyy-MM-dd/workunit_<id>``; null when any part is missing."""
    return F.concat(
        prefix,
        container_id.cast("string"),
        F.lit(f"/{root}/"),
        technology_folder(technologies),
        F.lit("/"),
        safe_name(application_name),
        F.lit("/"),
        F.date_format(created_ts, "yyyy"),
        F.lit("/"),
        F.date_format(created_ts, "yyyy-MM"),
        F.lit("/"),
        F.date_format(created_ts, "yyyy-MM-dd"),
        F.lit("/workunit_"),
        workunit_id.cast("string"),
    )


def with_output_folders(
    workunits: DataFrame, applications: DataFrame, storages: DataFrame, root: str = "catalog"
) -> DataFrame:
    """Add ``output_folder`` (and ``application_name``, ``storage_id``) to workunits.

    ``applications`` and ``storages`` are the small fixed tables; the caller
    passes them already size-checked for broadcast.
    """
    apps = applications.select(
        F.col("id").alias("_app_id"),
        F.col("name").alias("application_name"),
        F.col("technology").alias("_technology"),
        F.col("storage_id"),
    )
    stores = storages.select(F.col("id").alias("_storage_id"), F.col("projectfolderprefix").alias("_prefix"))
    joined = (
        workunits.join(apps, workunits["application_id"] == apps["_app_id"], "left")
        .join(stores, F.col("storage_id") == F.col("_storage_id"), "left")
    )
    folder = output_folder(
        F.col("_prefix"),
        F.col("container_id"),
        root,
        F.col("_technology"),
        F.col("application_name"),
        parse_catalog_time("created"),
        F.col("id"),
    )
    return joined.withColumn("output_folder", folder).drop("_app_id", "_technology", "_storage_id", "_prefix")


def validate_workunits(workunits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split exported workunit records into a typed table and a quarantine.

    A record passes when ``created`` parses and the normalised status is a
    known one.  The quarantine holds ``(id, reason)``, the first failing rule.
    """
    created = parse_catalog_time("created")
    status = norm_status("status")
    checked = workunits.select(
        "*",
        created.alias("_created"),
        status.alias("_status"),
        F.when(created.isNull(), F.lit("bad_created"))
        .when(~status.isin(*WORKUNIT_STATUSES) | status.isNull(), F.lit("bad_status"))
        .alias("_reason"),
    )
    typed = checked.where(F.col("_reason").isNull()).select(
        "id",
        "name",
        F.col("_status").alias("status"),
        F.col("_created").alias("created"),
        "createdby",
        "container_id",
        "application_id",
        F.coalesce(F.size("inputresource"), F.lit(0)).cast("int").alias("n_inputs"),
    )
    # size(null) is -1 when legacy semantics are on; treat it as no inputs.
    typed = typed.withColumn("n_inputs", F.greatest(F.col("n_inputs"), F.lit(0)))
    quarantine = checked.where(F.col("_reason").isNotNull()).select("id", F.col("_reason").alias("reason"))
    return typed, quarantine


def lookup_containers(workunits: DataFrame, containers: DataFrame) -> DataFrame:
    """Resolve each workunit's container by ``(lower(classname), id)``.

    Adds ``container_found``, ``order_id`` and ``project_id``: an order's
    project is its ``project_id``, a project is its own project.
    """
    c = containers.select(
        F.col("id").alias("_cid"),
        F.col("classname").alias("_cclass"),
        F.col("project_id").alias("_parent_project"),
    )
    joined = workunits.join(
        c,
        (F.lower(workunits["container_classname"]) == c["_cclass"]) & (workunits["container_id"] == c["_cid"]),
        "left",
    )
    found = F.col("_cid").isNotNull()
    return (
        joined.withColumn("container_found", found)
        .withColumn("order_id", F.when(found & (F.col("_cclass") == "order"), F.col("_cid")))
        .withColumn(
            "project_id",
            F.when(found & (F.col("_cclass") == "project"), F.col("_cid")).when(
                found & (F.col("_cclass") == "order"), F.col("_parent_project")
            ),
        )
        .drop("_cid", "_cclass", "_parent_project")
    )


def reference_edges(workunits: DataFrame) -> DataFrame:
    """Every reference a workunit holds as ``(source_id, field, pos,
    target_class, target_id, is_singular)``.

    Singular references are the container pair, the application and (when
    set) the input dataset; the input list gives one edge per element, with
    its 1-based position.  Built as one array per row and exploded once.
    """
    edge = "struct<field:string,pos:int,target_class:string,target_id:bigint,is_singular:boolean>"

    def one(field, cls, target):
        return F.struct(
            F.lit(field).alias("field"),
            F.lit(1).alias("pos"),
            cls.alias("target_class"),
            target.alias("target_id"),
            F.lit(True).alias("is_singular"),
        )

    empty = F.array().cast(f"array<{edge}>")
    inputs = F.filter(
        F.transform(
            F.coalesce(F.col("inputresource"), F.array().cast("array<struct<classname:string,id:bigint>>")),
            lambda e, i: F.when(
                e.isNotNull(),
                F.struct(
                    F.lit("inputresource").alias("field"),
                    (i + 1).cast("int").alias("pos"),
                    e.getField("classname").alias("target_class"),
                    e.getField("id").alias("target_id"),
                    F.lit(False).alias("is_singular"),
                ),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    edges = F.concat(
        F.array(one("container", F.col("container_classname"), F.col("container_id"))),
        F.array(one("application", F.lit("application"), F.col("application_id"))),
        F.when(
            F.col("inputdataset_id").isNotNull(),
            F.array(one("inputdataset", F.lit("dataset"), F.col("inputdataset_id"))),
        ).otherwise(empty),
        inputs,
    )
    return workunits.select(F.col("id").alias("source_id"), F.inline(edges))
