"""Jobs over user datasets: long form, types, lint, CSV export, resource
and sample lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.functions.text import file_name
from labcat.operators import datasets as D
from labcat.session import scratch_path

# Cells of every dataset as DuckDB SQL: columns by integer position, the last
# field of a repeated position wins, absent or null cells are null here.
DATASET_CELLS_SQL = """
WITH a AS (
  SELECT id AS dataset_id, TRY_CAST(struct_extract(e, 'position') AS INTEGER) AS position,
         struct_extract(e, 'name') AS column_name
  FROM (SELECT id, unnest(attribute) AS e FROM datasets)
), r AS (
  SELECT id AS dataset_id, unnest(item) AS it, generate_subscripts(item, 1) AS row_pos FROM datasets
), f AS (
  SELECT dataset_id, row_pos, TRY_CAST(struct_extract(fe, 'attributeposition') AS INTEGER) AS position,
         struct_extract(fe, 'value') AS value, fi
  FROM (SELECT dataset_id, row_pos, unnest(struct_extract(it, 'field')) AS fe,
               generate_subscripts(struct_extract(it, 'field'), 1) AS fi FROM r)
), lastf AS (
  SELECT dataset_id, row_pos, position, arg_max_null(value, fi) AS value FROM f GROUP BY ALL
)
SELECT r.dataset_id, CAST(r.row_pos AS INTEGER) AS row_pos, a.position, a.column_name, lastf.value AS raw_value
FROM r JOIN a ON a.dataset_id = r.dataset_id AND a.position IS NOT NULL
LEFT JOIN lastf ON lastf.dataset_id = r.dataset_id AND lastf.row_pos = r.row_pos AND lastf.position = a.position
"""


def dataset_to_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored dataset in long wide-table form: one text value per row
    and column position (``''`` for absent or null cells)."""
    cells = D.dataset_cells(Catalog(spark, base_dir).datasets)
    return cells.select("dataset_id", "row_pos", "position", "column_name", "value")


DATASET_TO_TABLE_SQL = f"""
SELECT dataset_id, row_pos, position, column_name, coalesce(raw_value, '') AS value FROM ({DATASET_CELLS_SQL})
"""

_COLUMN_TYPES_SQL = f"""
WITH a AS (
  SELECT id AS dataset_id, TRY_CAST(struct_extract(e, 'position') AS INTEGER) AS position,
         struct_extract(e, 'name') AS column_name
  FROM (SELECT id, unnest(attribute) AS e FROM datasets)
), c AS ({DATASET_CELLS_SQL}), t AS (
  SELECT dataset_id, position, bool_and(coalesce(regexp_full_match(raw_value, '-?[0-9]+'), false)) AS all_int
  FROM c GROUP BY ALL
)
SELECT a.dataset_id, a.position, a.column_name,
  CASE WHEN coalesce(t.all_int, false) AND lower(a.column_name) IN
       ('resource', 'sample', 'dataset', 'workunit', 'container', 'project', 'order', 'storage', 'application')
       THEN upper(left(a.column_name, 1)) || lower(substr(a.column_name, 2)) ELSE 'String' END AS column_type
FROM a LEFT JOIN t ON t.dataset_id = a.dataset_id AND t.position = a.position
WHERE a.position IS NOT NULL
"""


def infer_dataset_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog type of every dataset column: an entity type when the name
    matches one and all its cells are integers, else ``String``."""
    datasets = Catalog(spark, base_dir).datasets
    columns = D.dataset_columns(datasets)
    return D.infer_cell_column_types(columns, D.dataset_cells(datasets))


INFER_DATASET_COLUMN_TYPES_SQL = _COLUMN_TYPES_SQL


def table_to_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dataset's wide table turned back into column metadata and cells:
    text values with 1-based row and column positions and inferred column
    types.  Reading the cells back gives the table unchanged."""
    datasets = Catalog(spark, base_dir).datasets
    cells = D.dataset_cells(datasets)
    types = D.infer_cell_column_types(D.dataset_columns(datasets), cells)
    return cells.join(types.drop("column_name"), ["dataset_id", "position"]).select(
        "dataset_id", "row_pos", "position", "column_name", "column_type", "value"
    )


TABLE_TO_DATASET_SQL = f"""
SELECT c.dataset_id, c.row_pos, c.position, c.column_name, t.column_type, coalesce(c.raw_value, '') AS value
FROM ({DATASET_CELLS_SQL}) c JOIN ({_COLUMN_TYPES_SQL}) t ON t.dataset_id = c.dataset_id AND t.position = c.position
"""


def lint_dataset_cells(spark: SparkSession, base_dir: str, forbidden=D.DEFAULT_FORBIDDEN) -> DataFrame:
    """Dataset columns with forbidden characters (errors) or cells ending in
    white space (warnings)."""
    cells = D.dataset_cells(Catalog(spark, base_dir).datasets)
    return D.lint_cells(cells, forbidden).select(
        "dataset_id", "position", "column_name", "forbidden_cells", "trailing_space_cells", "severity"
    )


LINT_DATASET_CELLS_SQL = f"""
SELECT dataset_id, position, column_name, forbidden_cells, trailing_space_cells,
       CASE WHEN forbidden_cells > 0 THEN 'error' ELSE 'warning' END AS severity
FROM (
  SELECT dataset_id, position, column_name,
         count(*) FILTER (WHERE contains(raw_value, ',') OR contains(raw_value, chr(9))) AS forbidden_cells,
         count(*) FILTER (WHERE regexp_matches(raw_value, '[ \\t\\n\\r\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]$')) AS trailing_space_cells
  FROM ({DATASET_CELLS_SQL}) WHERE raw_value IS NOT NULL GROUP BY ALL)
WHERE forbidden_cells > 0 OR trailing_space_cells > 0
"""


def export_dataset_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every dataset as one CSV file (header, then rows in order; empty
    and space-padded values quoted so they read back exactly).  Returns the
    written lines ``(dataset_id, line_no, line)``."""
    lines = D.csv_lines(Catalog(spark, base_dir).datasets)
    out_dir = out_dir or scratch_path(spark, "dataset-csv")
    D.write_csv_files(lines, out_dir)
    return lines


def import_table_files(spark: SparkSession, path: str) -> DataFrame:
    """Read dataset CSV files (as written by ``export_dataset_files``) into
    long form with a per-file column type (``Integer`` or ``String``)."""
    return D.typed_by_file(D.read_csv_tables(spark, path)).select(
        "dataset_id", "row_pos", "position", "column_name", "value", "column_type"
    )


def dataset_resource_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each dataset row's resource: the ``Resource`` column (any case, lowest
    position) read as an id, joined to resources for path and file name."""
    cat = Catalog(spark, base_dir)
    columns = D.dataset_columns(cat.datasets)
    resource_col = (
        columns.where(F.lower("column_name") == "resource")
        .groupBy("dataset_id")
        .agg(F.min("position").alias("position"))
    )
    cells = D.dataset_cells(cat.datasets).join(resource_col, ["dataset_id", "position"], "left_semi")
    text = F.col("raw_value")
    ids = cells.select(
        "dataset_id",
        "row_pos",
        text.alias("resource_text"),
        F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")).alias("resource_id"),
    )
    res = cat.resources.select(F.col("id").alias("resource_id"), "relativepath", F.lit(True).alias("_hit"))
    joined = ids.join(res, "resource_id", "left")
    status = (
        F.when(F.col("resource_id").isNull(), F.lit("bad_id"))
        .when(F.col("_hit").isNull(), F.lit("unknown_resource"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "dataset_id", "row_pos", "resource_text", "resource_id", "relativepath",
        file_name("relativepath").alias("file"), status.alias("status"),
    )


DATASET_RESOURCE_FILES_SQL = f"""
WITH c AS ({DATASET_CELLS_SQL}),
rc AS (SELECT dataset_id, min(position) AS position FROM c WHERE lower(column_name) = 'resource' GROUP BY dataset_id),
i AS (
  SELECT c.dataset_id, c.row_pos, c.raw_value AS resource_text,
         CASE WHEN regexp_full_match(c.raw_value, '[0-9]+') THEN TRY_CAST(c.raw_value AS BIGINT) END AS resource_id
  FROM c JOIN rc ON rc.dataset_id = c.dataset_id AND rc.position = c.position
)
SELECT i.dataset_id, i.row_pos, i.resource_text, i.resource_id, r.relativepath,
       regexp_extract(r.relativepath, '[^/]*$') AS file,
       CASE WHEN i.resource_id IS NULL THEN 'bad_id' WHEN r.id IS NULL THEN 'unknown_resource' ELSE 'ok' END AS status
FROM i LEFT JOIN resources r ON r.id = i.resource_id
"""


def samples_of_dataset(spark: SparkSession, base_dir: str, path_column: str = "Relative Path") -> DataFrame:
    """For each ``Relative Path`` cell: the first resource with that path
    (lowest id), its workunit, and its sample's name and grouping variable.

    Resources are first reduced to the paths the datasets name, then to one
    row per path, so a common path never multiplies rows."""
    cat = Catalog(spark, base_dir)
    columns = D.dataset_columns(cat.datasets)
    path_col = columns.where(F.col("column_name") == path_column).groupBy("dataset_id").agg(
        F.min("position").alias("position")
    )
    cells = (
        D.dataset_cells(cat.datasets)
        .join(path_col, ["dataset_id", "position"], "left_semi")
        .where(F.col("raw_value").isNotNull())
        .select("dataset_id", "row_pos", F.col("raw_value").alias("relativepath"))
    )
    wanted = cells.select("relativepath").distinct()
    first = (
        cat.resources.select("id", "relativepath", "workunit_id", "sample_id")
        .join(wanted, "relativepath", "left_semi")
        .groupBy("relativepath")
        .agg(F.min(F.struct("id", "workunit_id", "sample_id")).alias("_r"))
        .select(
            "relativepath",
            F.col("_r.id").alias("resource_id"),
            F.col("_r.workunit_id").alias("workunit_id"),
            F.col("_r.sample_id").alias("_sample_id"),
        )
    )
    smp = cat.samples.select(F.col("id").alias("_sample_id"), F.col("name").alias("_sname"), F.col("groupingvar").alias("_g"))
    return (
        cells.join(first, "relativepath", "left")
        .join(smp, "_sample_id", "left")
        .select(
            "dataset_id", "row_pos", "relativepath", "resource_id", "workunit_id",
            F.coalesce("_sname", F.lit("")).alias("sample_name"),
            F.coalesce("_g", F.lit("")).alias("groupingvar"),
        )
    )


SAMPLES_OF_DATASET_SQL = f"""
WITH c AS ({DATASET_CELLS_SQL}),
pc AS (SELECT dataset_id, min(position) AS position FROM c WHERE column_name = 'Relative Path' GROUP BY dataset_id),
p AS (SELECT c.dataset_id, c.row_pos, c.raw_value AS relativepath FROM c
      JOIN pc ON pc.dataset_id = c.dataset_id AND pc.position = c.position WHERE c.raw_value IS NOT NULL),
fr AS (SELECT relativepath, min(id) AS id FROM resources GROUP BY relativepath)
SELECT p.dataset_id, p.row_pos, p.relativepath, r.id AS resource_id, r.workunit_id,
       coalesce(s.name, '') AS sample_name, coalesce(s.groupingvar, '') AS groupingvar
FROM p LEFT JOIN fr ON fr.relativepath = p.relativepath
LEFT JOIN resources r ON r.id = fr.id
LEFT JOIN samples s ON s.id = r.sample_id
"""


def plan_dataset_saves(
    targets: DataFrame, stored: DataFrame, proposed: DataFrame, forbidden=D.DEFAULT_FORBIDDEN
) -> DataFrame:
    """Decide per dataset whether a proposed table is rejected by lint,
    replaces the stored one, or is skipped as unchanged.

    ``targets`` lists ``(dataset_id, workunit_id)`` of the datasets being
    saved.  ``stored`` and ``proposed`` are long form ``(dataset_id, row_pos,
    position, column_name, value)``; the stored side reads nulls as ``''``.
    Columns are compared by name, values as text, and row counts must agree.
    """
    lint = D.lint_cells(proposed.withColumn("raw_value", F.col("value")), forbidden)
    lint_bad = lint.where(F.col("forbidden_cells") > 0).select("dataset_id").distinct().withColumn("_bad", F.lit(True))

    def parts(t):
        cols = t.select("dataset_id", "position", "column_name").distinct()
        rows = t.groupBy("dataset_id").agg(F.max("row_pos").cast("int").alias("n_rows"))
        return cols, t.select("dataset_id", "row_pos", "column_name", "value"), rows

    diff = D.diff_tables(*parts(stored), *parts(proposed))
    changed = diff.select(
        "dataset_id",
        (
            (F.size("added") > 0) | (F.size("removed") > 0) | (F.size("moved") > 0)
            | F.col("old_rows").isNotNull() | (F.size("changed") > 0)
        ).alias("changed"),
    )
    out = targets.select("dataset_id", "workunit_id").join(changed, "dataset_id", "left").join(lint_bad, "dataset_id", "left")
    lint_ok = F.col("_bad").isNull()
    changed_col = F.coalesce("changed", F.lit(False))
    return out.select(
        "dataset_id",
        "workunit_id",
        lint_ok.alias("lint_ok"),
        changed_col.alias("changed"),
        F.when(~lint_ok, F.lit("rejected")).when(changed_col, F.lit("replace")).otherwise(F.lit("skip")).alias("action"),
    )


def write_replaced_datasets(decisions: DataFrame, proposed: DataFrame, out_dir: str) -> None:
    """Write the cells of datasets whose action is ``replace``; skipped and
    rejected datasets are left as they are."""
    replaced = proposed.join(decisions.where(F.col("action") == "replace").select("dataset_id"), "dataset_id", "left_semi")
    replaced.write.mode("errorifexists").partitionBy("dataset_id").parquet(out_dir)
