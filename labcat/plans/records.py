"""Jobs on records as exported from the catalog: projections, cleaning,
export, users, sample attributes and pasted links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.functions.attributes import attribute_map
from labcat.functions.links import canonicalize_links
from labcat.functions.text import strip_ws
from labcat.operators import nested
from labcat.session import scratch_path
from labcat.sources import tables

# --------------------------------------------------------------------------
# Projections and cleaning.


def select_workunit_fields(
    spark: SparkSession, base_dir: str, fields: tuple[str, ...] = ("id", "name", "status", "container_id", "parent_id")
) -> DataFrame:
    """The requested workunit fields in order; unknown fields are null."""
    return nested.select_fields(Catalog(spark, base_dir).workunits, fields)


SELECT_WORKUNIT_FIELDS_SQL = """
SELECT id, name, status, container_id, CAST(NULL AS VARCHAR) AS parent_id FROM workunits
"""


def drop_empty_sample_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples with null and empty-list fields removed; optional columns that
    are empty in every row are dropped."""
    samples = Catalog(spark, base_dir).samples.select(
        "id", "name", "container_id", "type", "created", "groupingvar", "customattribute"
    )
    return nested.drop_empty_fields(samples, keep=("id", "name", "container_id", "type", "created"))


DROP_EMPTY_SAMPLE_FIELDS_SQL = """
SELECT id, name, container_id, type, created, groupingvar,
       CASE WHEN len(customattribute) > 0 THEN customattribute END AS customattribute
FROM samples
"""


def strip_workunit_audit_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workunits made re-importable: no id, no audit fields at any depth."""
    return nested.strip_audit_fields(Catalog(spark, base_dir).workunits)


STRIP_WORKUNIT_AUDIT_FIELDS_SQL = """
SELECT name, status, container_id, container_classname, application_id, inputdataset_id, inputresource, description
FROM workunits
"""


# Field order of an exported workunit record.
EXPORT_FIELDS = (
    "id",
    "name",
    "status",
    "created",
    "createdby",
    "container_id",
    "container_classname",
    "application_id",
    "inputdataset_id",
    "inputresource",
    "description",
)


def export_workunit_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workunits as compact JSON objects, one per line, nulls omitted, written
    as text files to ``out_dir``.  Returns ``(id, json)``."""
    wu = Catalog(spark, base_dir).workunits
    records = wu.select("id", F.to_json(F.struct(*EXPORT_FIELDS), {"ignoreNullFields": "true"}).alias("json"))
    out_dir = out_dir or scratch_path(spark, "workunit-records")
    records.select("json").write.mode("errorifexists").text(out_dir)
    return records


# --------------------------------------------------------------------------
# Users and attributes.


# Accepted employment-degree text: sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def flag_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose employment degree is a finite number above zero."""
    users = Catalog(spark, base_dir).app_users
    text = strip_ws("empdegree")
    number = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
    return users.select("id", "login", F.coalesce(finite & (number > 0), F.lit(False)).alias("is_employee"))


FLAG_EMPLOYEES_SQL = """
SELECT id, login, coalesce(
  CASE WHEN regexp_full_match(regexp_replace(empdegree, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN isfinite(TRY_CAST(regexp_replace(empdegree, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
            AND TRY_CAST(regexp_replace(empdegree, '^\\s+|\\s+$', '', 'g') AS DOUBLE) > 0 END, false) AS is_employee
FROM app_users
"""


def attribute_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sample's custom attributes as a map; ``missing`` flags samples
    without the field."""
    samples = Catalog(spark, base_dir).samples
    return samples.select(
        "id",
        F.when(F.col("customattribute").isNotNull(), attribute_map(F.col("customattribute"))).alias("attributes"),
        F.col("customattribute").isNull().alias("missing"),
    )


ATTRIBUTE_MAPS_SQL = """
SELECT s.id,
  CASE WHEN s.customattribute IS NOT NULL THEN coalesce((
    SELECT map_from_entries(list(struct_pack(k := n, v := v)))
    FROM (SELECT n, arg_max_null(v, i) AS v FROM (
      SELECT struct_extract(e, 'name') AS n, struct_extract(e, 'value') AS v, i
      FROM (SELECT unnest(s.customattribute) AS e, generate_subscripts(s.customattribute, 1) AS i))
      WHERE n IS NOT NULL GROUP BY n)), MAP {}) END AS attributes,
  s.customattribute IS NULL AS missing
FROM samples s
"""


# --------------------------------------------------------------------------
# Links.


def canonical_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pasted catalog links split into instance, type and id, with a
    canonical URI, or the reason for rejecting them."""
    return canonicalize_links(Catalog(spark, base_dir).entity_links)


# Tables a link may point to, by entity type.
LINK_TARGETS = {"workunit": "workunits", "sample": "samples", "resource": "resources"}


def lookup_links(
    spark: SparkSession, base_dir: str, expected_instance: str = "https://catalog.lab.invalid/catalog"
) -> DataFrame:
    """Resolve canonical links of mixed types to their catalog rows.

    Each entity table is first semi-joined to the linked ids (the link side
    is the small one), then the reduced union is joined back once.
    """
    cat = Catalog(spark, base_dir)
    links = canonicalize_links(cat.entity_links)
    wanted = links.where(F.col("reason").isNull()).select("entity_type", "entity_id").distinct()
    targets = None
    for entity_type, table in LINK_TARGETS.items():
        rows = cat.table(table).select(
            F.lit(entity_type).alias("entity_type"), F.col("id").alias("entity_id"), F.col("name").alias("target_name")
        )
        rows = rows.join(wanted, ["entity_type", "entity_id"], "left_semi")
        targets = rows if targets is None else targets.unionByName(rows)
    joined = links.join(targets.withColumn("_found", F.lit(True)), ["entity_type", "entity_id"], "left")
    found = F.coalesce("_found", F.lit(False))
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("instance") != expected_instance, F.lit("other_instance"))
        .when(~found, F.lit("not_found"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("id", "entity_type", "entity_id", found.alias("found"), "target_name", status.alias("status"))


# --------------------------------------------------------------------------
# Record exports read back.

ROUND_TRIP_FIELDS = ("name", "status", "createdby", "container_id", "application_id", "inputresource", "description")


def records_xml_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workunit records written as XML and read back with their schema:
    per workunit, whether each exported field came back equal.  XML has no
    empty list (no elements), so an empty and a missing list compare equal."""
    wu = Catalog(spark, base_dir).workunits.select("id", *ROUND_TRIP_FIELDS)
    out_dir = out_dir or scratch_path(spark, "workunit-xml")
    tables.write_records(wu, out_dir, "xml", row_tag="workunit", root_tag="workunits")
    back = tables.read_records(spark, out_dir, "xml", row_tag="workunit", schema=wu.schema)
    joined = wu.alias("a").join(back.alias("b"), "id", "left")
    def side(alias: str, name: str):
        col = F.col(f"{alias}.{name}")
        dtype = wu.schema[name].dataType
        return F.coalesce(col, F.array().cast(dtype)) if dtype.typeName() == "array" else col

    same = [side("a", c).eqNullSafe(side("b", c)).alias(f"same_{c}") for c in ROUND_TRIP_FIELDS]
    return joined.select("id", F.col("b.id").isNotNull().alias("read_back"), *same)


RECORDS_XML_ROUND_TRIP_SQL = (
    "SELECT id, true AS read_back, "
    + ", ".join(f"true AS same_{c}" for c in ROUND_TRIP_FIELDS)
    + " FROM workunits"
)


SCANNED_FIELDS = (
    "id", "name", "status", "created", "createdby", "container_id", "application_id", "inputdataset_id", "inputresource",
)


def scan_exported_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Workunits exported as JSON lines (nulls omitted) and scanned back with
    a schema inferred from every record; fields no record has come back as
    null columns."""
    out_dir = out_dir or scratch_path(spark, "workunit-json")
    tables.write_records(Catalog(spark, base_dir).workunits.select(*EXPORT_FIELDS), out_dir, "json")
    scanned = tables.read_records(spark, out_dir, "json")
    return nested.select_fields(scanned, SCANNED_FIELDS).select(
        *[F.col(c).cast("bigint").alias(c) if c.endswith("id") else F.col(c) for c in SCANNED_FIELDS]
    )


SCAN_EXPORTED_RECORDS_SQL = "SELECT " + ", ".join(SCANNED_FIELDS) + " FROM workunits"
