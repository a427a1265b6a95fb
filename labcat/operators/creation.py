"""Creating workunits from nested requests, and workflow steps for workunits.

``create_workunits`` splits each request (a workunit with maps of
parameters, base64 files and links, an optional base64 table as output
dataset, and input references) into the rows of each table.  A request
must carry at least one kind of content; input references do not count.
A request whose child rows include a failure (undecodable file, link that
is not http(s), unreadable dataset) still creates its workunit, with status
``failed``; otherwise the workunit ends ``available``.

``register_workflow_steps`` finds or creates one workflow per
``(container, template)`` and adds one step per workunit unless the same
``(workflow, template step, workunit)`` step exists, so running it twice
adds nothing the second time.

New ids continue after the highest existing id of each table, numbered in
request order without a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.operators.writes import assign_new_ids
from labcat.sources.payloads import decode_payloads

LINK_URL = r"^https?://[^\s/]+"


def _validated(requests: DataFrame) -> DataFrame:
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in ("parameters", "resources", "links")]
    has_content = (sizes[0] > 0) | (sizes[1] > 0) | (sizes[2] > 0) | F.col("dataset").isNotNull()
    reason = F.when(~has_content, F.lit("no_content"))
    return requests.withColumn("reason", reason)


def create_workunits(requests: DataFrame, last_ids: dict[str, int]) -> dict[str, DataFrame]:
    """Rows for ``workunits``, ``resources``, ``parameters``, ``links``,
    ``datasets`` and ``rejected`` from ``requests``:
    ``(request_id, container_id, application_id, workunit_name, description,
    parameters map, resources map name->base64, links map name->url,
    dataset struct<name, base64>, input_resource_ids array, input_dataset_id)``.
    ``last_ids``: highest existing id per table name."""
    checked = _validated(requests)
    rejected = checked.where(F.col("reason").isNotNull()).select("request_id", "reason")
    ok = assign_new_ids(checked.where(F.col("reason").isNull()), last_ids.get("workunits", 0), ["request_id"], "workunit_id")

    files = decode_payloads(
        ok.select("workunit_id", "request_id", F.explode("resources").alias("name", "base64")), "base64"
    )
    resources = assign_new_ids(files, last_ids.get("resources", 0), ["request_id", "name"], "id").select(
        "id", "workunit_id", "name", "size", F.col("md5").alias("filechecksum"),
        F.when(F.col("reason").isin("missing", "invalid_base64"), F.lit("failed")).otherwise(F.lit("available")).alias("status"),
    )
    params = assign_new_ids(
        ok.select("workunit_id", "request_id", F.explode("parameters").alias("key", "value")),
        last_ids.get("parameters", 0),
        ["request_id", "key"],
        "id",
    ).select("id", "workunit_id", F.lit("WORKUNIT").alias("context"), "key", F.coalesce("value", F.lit("")).alias("value"))
    links = assign_new_ids(
        ok.select("workunit_id", "request_id", F.explode("links").alias("name", "url")),
        last_ids.get("links", 0),
        ["request_id", "name"],
        "id",
    ).select(
        "id", F.lit("workunit").alias("parent_classname"), F.col("workunit_id").alias("parent_id"), "name", "url",
        F.coalesce(F.col("url").rlike(LINK_URL), F.lit(False)).alias("_ok"),
    )
    tables = decode_payloads(
        ok.where(F.col("dataset").isNotNull()).select(
            "workunit_id", "request_id", "container_id", F.col("dataset.name").alias("name"), F.col("dataset.base64").alias("base64")
        ),
        "base64",
    )
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), r"\r?\n"), lambda s: s != "")
    datasets = assign_new_ids(tables, last_ids.get("datasets", 0), ["request_id"], "id").select(
        "id", "workunit_id", "container_id", "name",
        F.when(F.size(lines) > 0, F.split(F.element_at(lines, 1), ",")).alias("columns"),
        F.greatest(F.size(lines) - 1, F.lit(0)).alias("n_rows"),
        (F.col("reason").isNull() & (F.size(lines) > 0)).alias("_ok"),
    )
    failed = (
        resources.where(F.col("status") == "failed").select("workunit_id")
        .unionByName(links.where(~F.col("_ok")).select(F.col("parent_id").alias("workunit_id")))
        .unionByName(datasets.where(~F.col("_ok")).select("workunit_id"))
        .distinct()
        .withColumn("_failed", F.lit(True))
    )
    workunits = ok.join(failed, "workunit_id", "left").select(
        F.col("workunit_id").alias("id"),
        "request_id",
        "container_id",
        "application_id",
        F.col("workunit_name").alias("name"),
        "description",
        F.when(F.col("_failed"), F.lit("failed")).otherwise(F.lit("available")).alias("status"),
        F.transform(
            F.coalesce("input_resource_ids", F.array().cast("array<bigint>")),
            lambda i: F.struct(F.lit("resource").alias("classname"), i.alias("id")),
        ).alias("inputresource"),
        F.col("input_dataset_id").alias("inputdataset_id"),
    )
    return {
        "workunits": workunits,
        "resources": resources,
        "parameters": params,
        "links": links.drop("_ok"),
        "datasets": datasets.drop("_ok"),
        "rejected": rejected,
    }


def register_workflow_steps(
    workunits: DataFrame,
    templates: DataFrame,
    workflows: DataFrame,
    steps: DataFrame,
    last_workflow_id: int,
    last_step_id: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(new_workflows, new_steps, skipped)``.

    ``workunits``: ``(id, container_id, application_id, createdby,
    inputdataset_id)``; ``templates``: ``(application_id, template_id,
    template_step_id)``; ``workflows``: ``(id, container_id, template_id)``;
    ``steps``: ``(id, workflow_id, template_step_id, workunit_id, ...)``.
    Workunits of applications without a template are skipped.
    """
    wanted = workunits.join(templates, "application_id", "left")
    skipped = wanted.where(F.col("template_id").isNull()).select(
        F.col("id").alias("workunit_id"), F.lit("no_template").alias("reason")
    )
    wanted = wanted.where(F.col("template_id").isNotNull())
    known = workflows.groupBy("container_id", "template_id").agg(F.min("id").alias("workflow_id"))
    new_workflows = assign_new_ids(
        wanted.select("container_id", "template_id").distinct().join(known, ["container_id", "template_id"], "left_anti"),
        last_workflow_id,
        ["container_id", "template_id"],
        "id",
    ).select("id", "container_id", "template_id")
    all_workflows = known.unionByName(new_workflows.withColumnRenamed("id", "workflow_id"))
    candidates = wanted.join(all_workflows, ["container_id", "template_id"]).select(
        "workflow_id", "template_step_id", F.col("id").alias("workunit_id"),
        F.col("createdby").alias("supervisor"), F.col("inputdataset_id").alias("dataset_id"),
    )
    fresh = candidates.join(
        steps.select("workflow_id", "template_step_id", "workunit_id"),
        ["workflow_id", "template_step_id", "workunit_id"],
        "left_anti",
    )
    new_steps = assign_new_ids(fresh, last_step_id, ["workunit_id", "template_step_id"], "id").select(
        "id", "workflow_id", "template_step_id", "workunit_id", "supervisor", "dataset_id"
    )
    return new_workflows, new_steps, skipped
