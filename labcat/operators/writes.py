"""Keyed writes: the next version of a table from the current one and a batch.

Parquet has no in-place update, so every write computes the next table with
joins and writes it to a new location; a rerun of the same batch on the same
input produces the same result.  New ids continue from the highest existing
id in the order of a caller-given key, numbered without a global window.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.functions.attributes import attribute_list
from labcat.functions.text import file_name
from labcat.functions.timestamps import format_utc
from labcat.operators.ordering import dense_positions
from labcat.operators.params import latest_parameters


def max_id(df: DataFrame, column: str = "id") -> int:
    """Highest id of a table (0 when empty): a one-row aggregate."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_new_ids(rows: DataFrame, start_after: int, order_by: Sequence[str], name: str = "id") -> DataFrame:
    """Number ``rows`` ``start_after + 1, + 2, ...`` in ``order_by`` order."""
    numbered = dense_positions(rows, list(order_by), "_new_pos")
    return numbered.withColumn(name, (F.lit(start_after) + F.col("_new_pos")).cast("bigint")).drop("_new_pos")


def _latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version, or None."""
    try:
        versions = spark.read.parquet(f"{path}/versions")
    except AnalysisException:
        return None
    latest = versions.orderBy(F.desc("version")).first()
    return None if latest is None else (latest["version"], latest["folder"])


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the table at ``path`` and return its number.

    The rows go to a folder of their own; only when they are complete does
    ``path``/versions name it, and ``read_latest`` then reads it instead of the
    version before.  Nothing existing is removed.
    """
    spark = df.sparkSession
    latest = _latest_version(spark, path)
    version = 1 if latest is None else latest[0] + 1
    folder = f"rows-{uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(f"{path}/{folder}")
    spark.createDataFrame([(version, folder)], "version int, folder string").write.mode("append").parquet(f"{path}/versions")
    return version


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version that ``write_version`` or ``upsert_by_key`` wrote to ``path``."""
    latest = _latest_version(spark, path)
    if latest is None:
        raise ValueError(f"no version at {path}")
    return spark.read.parquet(f"{path}/{latest[1]}")


def upsert_by_key(spark: SparkSession, updates: DataFrame, keys: Sequence[str], path: str) -> int:
    """Upsert ``updates`` into the versioned table at ``path`` by ``keys``.

    The next version holds the updates plus the current rows whose key is not
    updated.  Returns its number; ``read_latest`` reads it.
    """
    nxt = updates
    if _latest_version(spark, path) is not None:
        kept = read_latest(spark, path).join(updates.select(*keys), list(keys), "left_anti")
        nxt = updates.unionByName(kept, allowMissingColumns=True)
    return write_version(nxt, path)


def upsert_entities(
    current: DataFrame,
    updates: DataFrame,
    inserts: DataFrame,
    insert_order: Sequence[str],
    first_new_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply updates and inserts to an entity table.

    ``updates`` holds ``id`` and the supplied fields; a null means "not
    supplied", so only non-null fields change, and list fields are replaced
    whole.  Updates of unknown ids are rejected.  ``inserts`` get new ids
    after the highest existing id, in ``insert_order``; ``created`` and ``modified``
    are set to now unless supplied.  Returns the next
    table (with ``origin``: kept, updated, inserted) and the rejected updates.
    """
    start = max_id(current) if first_new_id is None else first_new_id - 1
    fields = [c for c in current.columns if c != "id"]
    known = current.select("id").withColumn("_known", F.lit(True))
    upd = updates.join(known, "id", "left")
    rejected = upd.where(F.col("_known").isNull()).drop("_known")
    accepted = upd.where(F.col("_known").isNotNull()).drop("_known")
    supplied = [c for c in accepted.columns if c != "id"]
    renamed = accepted.select("id", *[F.col(c).alias(f"_u_{c}") for c in supplied], F.lit(True).alias("_updated"))
    merged = current.join(renamed, "id", "left")
    merged = merged.select(
        "id",
        *[
            (F.coalesce(F.col(f"_u_{c}"), F.col(c)) if c in supplied else F.col(c)).alias(c)
            for c in fields
        ],
        F.when(F.col("_updated").isNotNull(), F.lit("updated")).otherwise(F.lit("kept")).alias("origin"),
    )
    now = {name: F.current_timestamp() for name in ("created", "modified") if name in fields and name not in inserts.columns}
    now = {name: format_utc(moment) if current.schema[name].dataType.typeName() == "string" else moment for name, moment in now.items()}
    new_rows = _rows_like(current, assign_new_ids(inserts, start, insert_order), **now).withColumn("origin", F.lit("inserted"))
    return merged.unionByName(new_rows), rejected


def delete_entities(current: DataFrame, ids: DataFrame, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Remove rows by id.  Returns the next table and one outcome per
    distinct requested id (``deleted`` or ``unknown``)."""
    requested = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    nxt = current.join(requested, "id", "left_anti")
    known = current.select("id").withColumn("_hit", F.lit(True))
    outcomes = requested.join(known, "id", "left").select(
        "id", F.when(F.col("_hit"), F.lit("deleted")).otherwise(F.lit("unknown")).alias("outcome")
    )
    return nxt, outcomes


def merge_attribute_maps(old: DataFrame, batch: DataFrame) -> DataFrame:
    """Overlay new attributes on the old maps, or replace them.

    ``old``: ``(id, attributes)``; ``batch``: ``(id, mode, new_attributes)``
    with mode ``merge`` or ``replace``.  Rows outside the batch keep their map.
    """
    joined = old.join(batch, "id", "left")
    overlay = F.map_zip_with(
        F.coalesce("attributes", F.create_map().cast("map<string,string>")),
        F.col("new_attributes"),
        lambda k, v_old, v_new: F.coalesce(v_new, v_old),
    )
    return joined.select(
        "id",
        F.when(F.col("mode") == "replace", F.col("new_attributes"))
        .when(F.col("mode") == "merge", overlay)
        .otherwise(F.col("attributes"))
        .alias("attributes"),
    )


def apply_attribute_lists(samples: DataFrame, merged: DataFrame, batch: DataFrame) -> DataFrame:
    """The next samples table: those in the batch get their merged attributes as a list, all others stay as they are."""
    lists = merged.join(batch.select("id"), "id", "left_semi").select("id", attribute_list("attributes").alias("_new"))
    changed = samples.join(lists, "id", "left")
    return changed.withColumn("customattribute", F.coalesce("_new", "customattribute")).select(samples.columns)


def policy_outcome(policy, exists) -> Column:
    """What an existence policy makes of a write: ``no`` fails when the row
    exists, ``required`` when it does not, ``if_exists`` never; otherwise the
    outcome is ``update`` or ``insert``."""
    return (
        F.when((policy == "no") & exists, F.lit("fail"))
        .when((policy == "required") & ~exists, F.lit("fail"))
        .when(exists, F.lit("update"))
        .otherwise(F.lit("insert"))
    )


def register_outputs(resources: DataFrame, outputs: DataFrame) -> DataFrame:
    """Outcome of registering produced files by natural key (workunit, name).

    ``outputs``: ``(workunit_id, name, policy, ...)``, one row per key.  A
    current resource of the workunit whose stored file name equals ``name``
    exists the output; ``policy_outcome`` decides what follows.
    """
    existing = (
        resources.select("workunit_id", file_name("relativepath").alias("name"), "id")
        .join(outputs.select("workunit_id", "name"), ["workunit_id", "name"], "left_semi")
        .groupBy("workunit_id", "name")
        .agg(F.min("id").alias("existing_id"))
    )
    joined = outputs.join(existing, ["workunit_id", "name"], "left")
    exists = F.col("existing_id").isNotNull()
    return joined.withColumn("exists", exists).withColumn("outcome", policy_outcome(F.col("policy"), exists))


LINK_KEY = ["parent_classname", "parent_id", "name"]


def register_links(links: DataFrame, batch: DataFrame) -> DataFrame:
    """Outcome of registering links by parent and name, with their ids.

    ``batch``: ``(parent_classname, parent_id, name, url, policy)``, one row per
    parent and name.  The lowest id of several equal links is the one that
    exists.  Adds ``outcome`` (see ``policy_outcome``) and ``link_id``: the existing
    id of an update, for an insert the next free one in the order of parent and
    name, null for a failure.
    """
    existing = links.join(batch.select(LINK_KEY), LINK_KEY, "left_semi").groupBy(LINK_KEY).agg(F.min("id").alias("link_id"))
    exists = F.col("link_id").isNotNull()
    judged = batch.join(existing, LINK_KEY, "left").withColumn("outcome", policy_outcome(F.col("policy"), exists))
    known = judged.where("outcome <> 'insert'").withColumn("link_id", F.expr("IF(outcome = 'update', link_id, NULL)"))
    new = assign_new_ids(judged.where("outcome = 'insert'").drop("link_id"), max_id(links), LINK_KEY, "link_id")
    return known.unionByName(new)


def apply_links(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next links table: updates get the new URL, inserts become rows, failures change nothing."""
    urls = outcomes.where("outcome = 'update'").select(F.col("link_id").alias("id"), F.col("url").alias("_url"))
    updated = _rows_like(links, links.join(urls, "id", "left"), url=F.coalesce("_url", "url"))
    return updated.unionByName(_rows_like(links, outcomes.where("outcome = 'insert'"), id=F.col("link_id")))


def _rows_like(table: DataFrame, rows: DataFrame, **values) -> DataFrame:
    """``rows`` with the columns of ``table``: from ``values``, else by name, else null."""
    return rows.select(
        *[
            values.get(f.name, F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        ]
    )


def apply_registered_outputs(
    resources: DataFrame, outcomes: DataFrame, workunits: DataFrame, applications: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The next resources table and the outputs that failed, with a ``reason``.

    Updates overwrite path, checksum and size of the existing resource; inserts
    become new resources in the container of their workunit, on the storage of
    its application.  Both are ``available``.  Reasons: ``exists`` and
    ``missing`` (the policy forbids it), ``unknown_workunit`` (an insert whose
    workunit or application is not in the catalog).
    """
    upd = outcomes.where(F.col("outcome") == "update").select(
        F.col("existing_id").alias("id"), F.struct("relativepath", "filechecksum", "size").alias("_new")
    )
    changed = {c: F.when(F.col("_new").isNotNull(), F.coalesce(F.col(f"_new.{c}"), F.col(c))).otherwise(F.col(c))
               for c in ("relativepath", "filechecksum", "size")}
    changed["status"] = F.when(F.col("_new").isNotNull(), F.lit("available")).otherwise(F.col("status"))
    merged = _rows_like(resources, resources.join(upd, "id", "left"), **changed)

    owners = workunits.select(F.col("id").alias("workunit_id"), "container_id", "application_id").join(
        applications.select(F.col("id").alias("application_id"), "storage_id"), "application_id"
    )
    inserts = outcomes.where(F.col("outcome") == "insert").join(owners, "workunit_id", "left")
    known = F.col("storage_id").isNotNull()
    created = assign_new_ids(inserts.where(known), max_id(resources), ["workunit_id", "name"])
    new_rows = _rows_like(resources, created, status=F.lit("available"), created=F.current_timestamp())
    refused = outcomes.where(F.col("outcome") == "fail").select(
        "workunit_id", "name", F.when(F.col("exists"), F.lit("exists")).otherwise(F.lit("missing")).alias("reason")
    )
    orphans = inserts.where(~known).select("workunit_id", "name", F.lit("unknown_workunit").alias("reason"))
    return merged.unionByName(new_rows), refused.unionByName(orphans)


def apply_checksum_registrations(
    resources: DataFrame,
    workunits: DataFrame,
    containers: DataFrame,
    actions: DataFrame,
    application_id: int,
    storage_id: int,
    shared_container_id: int,
    created_by: str,
) -> tuple[DataFrame, DataFrame]:
    """The next resources and workunits tables for checksum registrations.

    Matched resources get a description that names the registered file.  Each
    new checksum gets one workunit of ``application_id`` with one resource on
    ``storage_id``, named after its first file by folder and name; files outside
    a container's folder go to ``shared_container_id``.
    """
    matched = actions.where(F.col("action") == "update_description").groupBy(F.col("resource_id").alias("id")).agg(
        F.min(F.concat_ws("/", "folder", "name")).alias("_registered")
    )
    description = F.coalesce(F.concat(F.lit("registered from "), F.col("_registered")), F.col("description"))
    updated = _rows_like(resources, resources.join(matched, "id", "left"), description=description)

    first = (
        actions.where(F.col("action") == "create")
        .groupBy("checksum")
        .agg(F.min(F.struct("folder", "name", "container_id")).alias("f"))
        .select(
            F.col("checksum").alias("filechecksum"), "f.name", F.concat_ws("/", "f.folder", "f.name").alias("relativepath"),
            F.coalesce("f.container_id", F.lit(shared_container_id)).alias("container_id"),
        )
    )
    last_workunit, last_resource = max_id(workunits), max_id(resources)
    created = assign_new_ids(first, last_workunit, ["filechecksum"], "workunit_id")
    new_resources = _rows_like(
        resources, created, id=F.col("workunit_id") - last_workunit + last_resource, storage_id=F.lit(storage_id),
        status=F.lit("available"), created=F.current_timestamp(),
    )
    classes = containers.select(F.col("id").alias("container_id"), F.col("classname").alias("container_classname"))
    new_workunits = _rows_like(
        workunits, created.join(classes, "container_id", "left"), id=F.col("workunit_id"), status=F.lit("available"),
        created=format_utc(F.current_timestamp()), createdby=F.lit(created_by), modified=F.current_timestamp(),
        container_classname=F.coalesce("container_classname", F.lit("project")), application_id=F.lit(application_id),
    )
    return updated.unionByName(new_resources), workunits.unionByName(new_workunits)


# Scalar workunit fields compared by ``diff_workunits``.
DIFF_FIELDS = ("name", "status", "createdby", "container_id", "application_id")


def diff_workunits(pairs: DataFrame, workunits: DataFrame, params: DataFrame, resources: DataFrame) -> DataFrame:
    """Compare pairs ``(left_id, right_id)`` of workunits entry by entry.

    Sections: ``field`` (scalar fields as text), ``parameter`` (key
    ``context/key``, latest value, null read as ``''``) and ``input`` (input
    resource name, or ``resource <id>`` when unnamed, to its checksum; the
    last input of a name wins).  One row per pair, section and key present
    on either side; an absent side is null.
    """
    fields = workunits.select(
        F.col("id").alias("wu"),
        F.inline(
            F.array(
                *[F.struct(F.lit("field").alias("section"), F.lit(f).alias("key"), F.col(f).cast("string").alias("value"))
                  for f in DIFF_FIELDS]
            )
        ),
    )
    latest = latest_parameters(params)
    parameters = latest.select(
        F.col("workunit_id").alias("wu"),
        F.lit("parameter").alias("section"),
        F.concat_ws("/", "context", "key").alias("key"),
        F.coalesce("value", F.lit("")).alias("value"),
    )
    elements = workunits.select(F.col("id").alias("wu"), F.posexplode("inputresource").alias("pos", "e")).select(
        "wu", "pos", F.col("e.id").alias("rid")
    )
    res = resources.select(F.col("id").alias("rid"), "name", "filechecksum")
    named = elements.join(res, "rid").select(
        "wu",
        "pos",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.concat(F.lit("resource "), F.col("rid").cast("string")))
        .otherwise(F.col("name"))
        .alias("key"),
        "filechecksum",
    )
    inputs = named.groupBy("wu", "key").agg(F.max_by("filechecksum", "pos").alias("value")).select(
        "wu", F.lit("input").alias("section"), "key", "value"
    )
    entries = fields.unionByName(parameters).unionByName(inputs)
    left = pairs.join(entries.withColumnRenamed("wu", "left_id"), "left_id").select(
        "left_id", "right_id", "section", "key", F.col("value").alias("left_value"), F.lit(True).alias("_l")
    )
    right = pairs.join(entries.withColumnRenamed("wu", "right_id"), "right_id").select(
        "left_id", "right_id", "section", "key", F.col("value").alias("right_value"), F.lit(True).alias("_r")
    )
    both = left.join(right, ["left_id", "right_id", "section", "key"], "full_outer")
    return both.select(
        "left_id",
        "right_id",
        "section",
        "key",
        "left_value",
        "right_value",
        (~F.col("left_value").eqNullSafe(F.col("right_value"))).alias("differs"),
    )


# Success message of a delete: "<Entity> <id> removed successfully."
DELETED_MESSAGE = r"(?U)^\w+ (\d+) removed successfully\."


def split_write_reports(
    reports: DataFrame, message_col: str = "deletionreport", error_col: str = "errorreport", saved_col: str | None = None
) -> DataFrame:
    """Classify write reports: a non-empty ``error_col`` is an ``error``;
    otherwise a message saying an entity was removed is a ``success`` with
    its ``deleted_id``, so is a report with an id in ``saved_col``, and
    anything else is an ``error``.  Adds
    ``outcome``, ``deleted_id`` and ``error`` (the error text)."""
    has_error = F.coalesce(F.col(error_col) != "", F.lit(False))
    id_text = F.regexp_extract(F.coalesce(F.col(message_col), F.lit("")), DELETED_MESSAGE, 1)
    deleted = F.when(~has_error & (id_text != ""), id_text.try_cast("bigint"))
    saved = F.lit(False) if saved_col is None else F.col(saved_col).isNotNull()
    done = ~has_error & (deleted.isNotNull() | saved)
    return reports.select(
        "*",
        F.when(done, F.lit("success")).otherwise(F.lit("error")).alias("outcome"),
        deleted.alias("deleted_id"),
        F.when(has_error, F.col(error_col)).when(~done, F.col(message_col)).alias("error"),
    )
