"""Staging manifests of workunits and of datasets that list resources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcat.catalog import Catalog
from labcat.operators import datasets as D
from labcat.operators import paths, relations
from labcat.operators.manifests import target_conflicts
from labcat.operators.tasks import ATTRIBUTE_LIST
from labcat.plans.datasets import DATASET_CELLS_SQL, DATASET_RESOURCE_FILES_SQL, dataset_resource_files
from labcat.plans.sqlparts import file_name_sql, strip_leading_sql
from labcat.plans.workunits import ORDER_SEQUENCES_SQL
from labcat.session import scratch_path

ENTRY_COLUMNS = ("workunit_id", "kind", "target", "resource_id", "source", "checksum", "content")


def _located_resources(cat: Catalog) -> DataFrame:
    """``(resource_id, relative_path, filename, source, checksum)``; ``source`` is null without a storage."""
    found = paths.with_resource_paths(cat.resources.select("id", "relativepath", "storage_id", "filechecksum"), cat.dimension("storages"))
    return found.select(
        F.col("id").alias("resource_id"),
        "relative_path",
        "filename",
        F.concat("storage_host", F.lit(":"), "absolute_path").alias("source"),
        F.col("filechecksum").alias("checksum"),
    )


def _entries(rows: DataFrame, kind, **values) -> DataFrame:
    """Rows with all columns of an entry; those not given are null."""
    types = {"workunit_id": "bigint", "resource_id": "bigint"}
    known = {"workunit_id": F.col("workunit_id"), "kind": kind if not isinstance(kind, str) else F.lit(kind), **values}
    return rows.select(*[known.get(name, F.lit(None)).cast(types.get(name, "string")).alias(name) for name in ENTRY_COLUMNS])


def annotation_lines(cat: Catalog, workunits: DataFrame) -> DataFrame:
    """``(workunit_id, line_no, line)``: a header, then one CSV line per input resource with its own and its sample's fields."""

    def cells(table: DataFrame):
        """All fields of a row as text, nested ones as JSON, null as an empty text."""
        nested = (T.ArrayType, T.MapType, T.StructType)
        fields = [F.to_json(f.name) if isinstance(f.dataType, nested) else F.col(f.name).cast("string") for f in table.schema]
        return F.array(*[F.coalesce(field, F.lit("")) for field in fields])

    names = [f"resource_{name}" for name in cat.resources.columns] + [f"sample_{name}" for name in cat.samples.columns]
    absent = F.array_repeat(F.lit(""), len(cat.samples.columns))
    rows = (
        relations.distinct_inputs(cat.workunits)
        .join(workunits, "workunit_id", "left_semi")
        .join(cat.resources.select(F.col("id").alias("resource_id"), F.col("sample_id").alias("_sample"), cells(cat.resources).alias("_own")), "resource_id")
        .join(cat.samples.select(F.col("id").alias("_sample"), cells(cat.samples).alias("_more")), "_sample", "left")
    )
    line = F.array_join(F.transform(F.concat("_own", F.coalesce("_more", absent)), D.csv_field), ",")
    header = rows.select("workunit_id").distinct().select("workunit_id", F.lit(1).alias("line_no"), F.lit(",".join(names)).alias("line"))
    return header.unionByName(rows.select("workunit_id", (F.col("first_pos") + 1).alias("line_no"), line.alias("line")))


def build_workunit_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything that workunits take as input, as one staging manifest each.

    Entries are input files (``file``; zip archives are to be unpacked and are a
    ``directory``), the input ``dataset`` as CSV, the protein sequence of the
    order (``order_fasta``), the samples of the input files (``annotation``) and
    the workunit's own ``static`` files.  A manifest is ``rejected`` as a whole if
    an input doesn't exist or a target can't be staged.

    ``out_dir`` gets ``accepted`` (the entries of good manifests), ``rejected``
    (``workunit_id, reason, detail``) and ``annotations`` (one CSV file per good
    manifest).
    """
    cat = Catalog(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "workunit-manifests")
    inputs = relations.distinct_inputs(cat.workunits).join(_located_resources(cat), "resource_id", "left")
    inputs.write.parquet(f"{out_dir}/inputs")
    inputs = spark.read.parquet(f"{out_dir}/inputs")
    found = inputs.where(F.col("filename").isNotNull())
    zipped = F.col("filename").endswith(".zip")
    files = _entries(
        found,
        F.when(zipped, F.lit("directory")).otherwise(F.lit("file")),
        target=F.when(zipped, F.expr("left(filename, length(filename) - 4)")).otherwise(F.col("filename")),
        **{name: F.col(name) for name in ("resource_id", "source", "checksum")},
    )
    wanted = cat.workunits.where(F.col("inputdataset_id").isNotNull()).select(F.col("id").alias("workunit_id"), F.col("inputdataset_id").alias("dataset_id"))
    contents = D.csv_contents(cat.datasets.join(wanted.select(F.col("dataset_id").alias("id")), "id", "left_semi"))
    tables = wanted.join(contents, "dataset_id", "left")
    orders = cat.containers.where("classname = 'order'").select(F.col("id").alias("container_id"), "order_sequence")
    ordered = cat.workunits.where("container_classname = 'order'").select(F.col("id").alias("workunit_id"), "container_id").join(orders, "container_id")
    entries = (
        files.unionByName(_entries(tables.where("content IS NOT NULL"), "dataset", target=F.lit("dataset.csv"), content=F.col("content")))
        .unionByName(_entries(ordered, "order_fasta", target=F.lit("order.fasta"), content=F.coalesce("order_sequence", F.lit(""))))
        .unionByName(_entries(found.select("workunit_id").distinct(), "annotation", target=F.lit("annotation.csv")))
        .unionByName(_entries(cat.table("staging_entries").where("kind = 'static'"), "static", target=F.col("target"), content=F.col("content")))
    )
    entries.write.parquet(f"{out_dir}/entries")
    entries = spark.read.parquet(f"{out_dir}/entries")

    absent = inputs.where(F.col("filename").isNull()).select("workunit_id", F.lit("missing_resource").alias("reason"), F.col("resource_id").cast("string").alias("detail"))
    no_table = wanted.join(cat.datasets.select(F.col("id").alias("dataset_id")), "dataset_id", "left_anti").select(
        "workunit_id", F.lit("missing_dataset").alias("reason"), F.col("dataset_id").cast("string").alias("detail")
    )
    conflicts = target_conflicts(entries).select("workunit_id", "reason", F.col("target").alias("detail"))
    absent.unionByName(no_table).unionByName(conflicts).write.parquet(f"{out_dir}/rejected")
    bad = spark.read.parquet(f"{out_dir}/rejected").select("workunit_id").distinct().withColumn("rejected", F.lit(True))
    judged = entries.join(bad, "workunit_id", "left").withColumn("rejected", F.coalesce("rejected", F.lit(False)))
    accepted = judged.where("NOT rejected").drop("rejected")
    accepted.write.parquet(f"{out_dir}/accepted")
    D.write_csv_files(annotation_lines(cat, accepted.where("kind = 'annotation'")), f"{out_dir}/annotations", "workunit_id")
    return judged.select(*ENTRY_COLUMNS, "rejected")


_LOCATED_SQL = f"""
SELECT r.id AS resource_id, {strip_leading_sql('r.relativepath')} AS relative_path, {file_name_sql('r.relativepath')} AS filename,
       s.host || ':' || regexp_replace(s.basepath, '/+$', '') || '/' || {strip_leading_sql('r.relativepath')} AS source,
       r.filechecksum AS checksum
FROM resources r LEFT JOIN storages s ON s.id = r.storage_id
"""


def _csv_field_sql(value: str) -> str:
    return (
        f"CASE WHEN {value} = '' OR regexp_matches({value}, '[,\"\\r\\n]|^[\\s\\x{{00A0}}]|[\\s\\x{{00A0}}]$') "
        f"THEN '\"' || replace({value}, '\"', '\"\"') || '\"' ELSE {value} END"
    )


BUILD_WORKUNIT_MANIFEST_SQL = f"""
WITH i AS (
  SELECT DISTINCT id AS workunit_id, rid FROM (SELECT id, struct_extract(unnest(inputresource), 'id') AS rid FROM workunits) WHERE rid IS NOT NULL
), l AS ({_LOCATED_SQL}), c AS ({DATASET_CELLS_SQL}), o AS ({ORDER_SEQUENCES_SQL}),
lines AS (
  SELECT id AS dataset_id, 0 AS row_pos, (
    SELECT string_agg({_csv_field_sql("struct_extract(a, 'name')")}, ',' ORDER BY TRY_CAST(struct_extract(a, 'position') AS INTEGER))
    FROM (SELECT unnest(attribute) AS a) WHERE TRY_CAST(struct_extract(a, 'position') AS INTEGER) IS NOT NULL) AS line
  FROM datasets
  UNION ALL
  SELECT dataset_id, row_pos, string_agg({_csv_field_sql("coalesce(raw_value, '')")}, ',' ORDER BY position) FROM c GROUP BY ALL
), e AS (
  SELECT i.workunit_id, CASE WHEN ends_with(l.filename, '.zip') THEN 'directory' ELSE 'file' END AS kind,
         regexp_replace(l.filename, '[.]zip$', '') AS target, l.resource_id, l.source, l.checksum, CAST(NULL AS VARCHAR) AS content
  FROM i JOIN l ON l.resource_id = i.rid
  UNION ALL
  SELECT w.id, 'dataset', 'dataset.csv', NULL, NULL, NULL, string_agg(x.line || chr(10), '' ORDER BY x.row_pos)
  FROM workunits w JOIN lines x ON x.dataset_id = w.inputdataset_id GROUP BY w.id
  UNION ALL
  SELECT o.id, 'order_fasta', 'order.fasta', NULL, NULL, NULL, coalesce(k.order_sequence, '')
  FROM o JOIN containers k ON k.id = o.order_id
  UNION ALL
  SELECT DISTINCT i.workunit_id, 'annotation', 'annotation.csv', CAST(NULL AS BIGINT), NULL, NULL, NULL FROM i JOIN l ON l.resource_id = i.rid
  UNION ALL
  SELECT workunit_id, 'static', target, NULL, NULL, NULL, content FROM staging_entries WHERE kind = 'static'
), bad AS (
  SELECT workunit_id FROM i WHERE rid NOT IN (SELECT id FROM resources)
  UNION SELECT id FROM workunits WHERE inputdataset_id IS NOT NULL AND inputdataset_id NOT IN (SELECT id FROM datasets)
  UNION SELECT workunit_id FROM e WHERE target = '' OR starts_with(target, '/') OR contains(target, ':')
  UNION SELECT workunit_id FROM e GROUP BY workunit_id, target HAVING count(*) > 1
  UNION SELECT a.workunit_id FROM e a JOIN e b ON a.workunit_id = b.workunit_id AND starts_with(a.target, b.target || '/')
)
SELECT e.*, e.workunit_id IN (SELECT workunit_id FROM bad) AS rejected FROM e
"""


def resource_dataset_inputs(
    spark: SparkSession,
    base_dir: str,
    include: Sequence[str] = ("*.raw", "*.zip"),
    exclude: Sequence[str] = ("scratch/*",),
    file_column: str = "Name",
    out_dir: str | None = None,
) -> DataFrame:
    """Datasets that list resources, as inputs to stage: one row per dataset row whose file passes the globs.

    The files' names go into a column called ``file_column``, or, where a dataset
    has such a column, into the first free one of ``<file_column>.1`` to ``.9``.

    ``out_dir`` gets ``tables`` (each dataset's kept rows as CSV with all columns
    and the file column), ``accepted`` and ``rejected`` (the files to stage,
    rejected for datasets in which two files have one target) and ``unknown``
    (rows without a known resource).
    """
    cat = Catalog(spark, base_dir)
    out_dir = out_dir or scratch_path(spark, "dataset-inputs")
    listed = dataset_resource_files(spark, base_dir)
    listed.where("status <> 'ok'").select("dataset_id", "row_pos", "resource_text", "status").write.parquet(f"{out_dir}/unknown")
    names = F.transform(F.coalesce("attribute", F.array().cast(ATTRIBUTE_LIST)), lambda a: a["name"])
    choices = F.array(F.lit(file_column), *[F.lit(f"{file_column}.{number}") for number in range(1, 10)])
    columns = cat.datasets.select(F.col("id").alias("dataset_id"), F.try_element_at(F.array_except(choices, names), F.lit(1)).alias("file_column"))
    located = paths.filter_globs(_located_resources(cat), "relative_path", include, exclude)
    kept = (
        listed.where("status = 'ok'")
        .select("dataset_id", "row_pos", "resource_id")
        .join(located, "resource_id")
        .join(columns, "dataset_id")
        .withColumn("target", F.concat(F.lit("dataset_"), "dataset_id", F.lit("/"), "filename"))
        .select("dataset_id", "row_pos", "resource_id", "file_column", "filename", "target", "source", "checksum")
    )
    kept.write.parquet(f"{out_dir}/rows")
    kept = spark.read.parquet(f"{out_dir}/rows")

    files = kept.select("dataset_id", "resource_id", "target", "source", "checksum").distinct()
    clashes = target_conflicts(files, "dataset_id").select("dataset_id").distinct()
    files.join(clashes, "dataset_id", "left_anti").write.parquet(f"{out_dir}/accepted")
    files.join(clashes, "dataset_id", "left_semi").write.parquet(f"{out_dir}/rejected")
    lines = D.csv_lines(cat.datasets.join(kept.select(F.col("dataset_id").alias("id")), "id", "left_semi"))
    extra = kept.select("dataset_id", (F.col("row_pos") + 1).alias("line_no"), D.csv_field(F.col("filename")).alias("_cell")).unionByName(
        kept.select("dataset_id", F.lit(1).alias("line_no"), D.csv_field(F.col("file_column")).alias("_cell")).distinct()
    )
    widened = lines.join(extra, ["dataset_id", "line_no"]).withColumn("line", F.concat_ws(",", "line", "_cell"))
    D.write_csv_files(widened, f"{out_dir}/tables")
    return kept




RESOURCE_DATASET_INPUTS_SQL = f"""
WITH f AS ({DATASET_RESOURCE_FILES_SQL}), l AS ({_LOCATED_SQL}), n AS (
  SELECT id, list_transform(attribute, lambda a: struct_extract(a, 'name')) AS names FROM datasets
), free AS (
  SELECT id, arg_min(choice, place) AS file_column
  FROM n, (SELECT place, CASE WHEN place = 0 THEN 'Name' ELSE 'Name.' || place END AS choice FROM range(10) t(place))
  WHERE NOT coalesce(list_contains(names, choice), false) GROUP BY id
)
SELECT f.dataset_id, f.row_pos, f.resource_id, free.file_column, l.filename,
       'dataset_' || f.dataset_id || '/' || l.filename AS target, l.source, l.checksum
FROM f JOIN l ON l.resource_id = f.resource_id JOIN free ON free.id = f.dataset_id
WHERE f.status = 'ok' AND (ends_with(l.relative_path, '.raw') OR ends_with(l.relative_path, '.zip')) AND NOT starts_with(l.relative_path, 'scratch/')
"""
