"""User datasets stored cell by cell.

A dataset row holds ``attribute`` (columns with 1-based positions and a
type) and ``item`` (rows, each a list of ``(attributeposition, value)``
fields in any order).  The long form used throughout is

* columns: ``(dataset_id, position, column_name, stored_type)``
* cells:   ``(dataset_id, row_pos, position, column_name, raw_value, value)``
  where ``raw_value`` is null for an absent or null cell and ``value`` is the
  text a reader sees (``''`` then).

``dataset_rows`` builds each row's cells in position order inside the row
itself (higher-order functions), so turning datasets into cells needs no
shuffle; aggregations over cells are per (dataset, column) and reduce
map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcat.functions.util import quote
from labcat.sources.folders import write_folders

# Entity types a dataset column may hold, spelled as the catalog spells them.
ENTITY_COLUMN_TYPES = (
    "Resource",
    "Sample",
    "Dataset",
    "Workunit",
    "Container",
    "Project",
    "Order",
    "Storage",
    "Application",
)

INTEGER_TEXT = r"^-?[0-9]+\z"

CELL = "struct<position:int,column_name:string,raw_value:string>"


def _sorted_columns() -> Column:
    """The attribute list as ``(position int, column_name)`` sorted by position."""
    typed = F.transform(
        F.coalesce("attribute", F.array().cast("array<struct<name:string,position:string,type:string>>")),
        lambda a: F.struct(
            a.getField("position").try_cast("int").alias("position"), a.getField("name").alias("column_name")
        ),
    )
    return F.array_sort(F.filter(typed, lambda a: a.getField("position").isNotNull()))


def dataset_columns(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, position, column_name, stored_type)`` per attribute."""
    return datasets.select(
        F.col("id").alias("dataset_id"), F.explode("attribute").alias("a")
    ).select(
        "dataset_id",
        F.col("a.position").try_cast("int").alias("position"),
        F.col("a.name").alias("column_name"),
        F.col("a.type").alias("stored_type"),
    ).where(F.col("position").isNotNull())


def dataset_rows(datasets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per dataset row: ``(dataset_id, row_pos, cells)`` with
    ``cells`` the row's values in column-position order.

    A cell is the field whose ``attributeposition`` equals the column's
    position (the last one when a position repeats); fields matching no
    column are ignored.  Datasets without items give no rows.
    """
    with_cols = datasets.select(F.col("id").alias("dataset_id"), *keep, _sorted_columns().alias("_cols"), "item")
    exploded = with_cols.select(
        "dataset_id", *keep, "_cols", F.posexplode("item").alias("_i", "_row")
    )
    fields = F.coalesce(
        F.col("_row").getField("field"),
        F.array().cast("array<struct<attributeposition:string,value:string>>"),
    )

    def cell(c):
        matches = F.filter(fields, lambda f: f.getField("attributeposition").try_cast("int") == c.getField("position"))
        return F.struct(
            c.getField("position").alias("position"),
            c.getField("column_name").alias("column_name"),
            F.try_element_at(matches, F.lit(-1)).getField("value").alias("raw_value"),
        )

    return exploded.select(
        "dataset_id",
        *keep,
        (F.col("_i") + 1).cast("int").alias("row_pos"),
        F.transform("_cols", cell).alias("cells"),
    )


def dataset_cells(datasets: DataFrame) -> DataFrame:
    """Long form: one row per dataset, row and column."""
    rows = dataset_rows(datasets)
    return rows.select("dataset_id", "row_pos", F.inline("cells")).withColumn(
        "value", F.coalesce("raw_value", F.lit(""))
    )


def row_counts(datasets: DataFrame) -> DataFrame:
    return datasets.select(F.col("id").alias("dataset_id"), F.coalesce(F.size("item"), F.lit(0)).cast("int").alias("n_rows")).withColumn(
        "n_rows", F.greatest("n_rows", F.lit(0))
    )


def entity_type_of(name: Column, entities: Sequence[str] = ENTITY_COLUMN_TYPES) -> Column:
    """The entity type of ``entities`` that a column name denotes (any case), else null."""
    spelled = {entity.lower(): entity for entity in entities}
    pairs = [F.lit(text) for pair in spelled.items() for text in pair]
    return F.try_element_at(F.create_map(*pairs), F.lower(name)) if pairs else F.lit(None).cast("string")


def infer_cell_column_types(columns: DataFrame, cells: DataFrame, entities: Sequence[str] = ENTITY_COLUMN_TYPES) -> DataFrame:
    """Catalog type of each stored column: the entity type when the name
    matches one and every cell is integer text (absent and null cells count
    as non-integers), else ``String``.  Columns of datasets without rows are
    ``String``."""
    per_column = cells.groupBy("dataset_id", "position").agg(
        F.bool_and(F.coalesce(F.col("raw_value").rlike(INTEGER_TEXT), F.lit(False))).alias("_all_int")
    )
    joined = columns.join(per_column, ["dataset_id", "position"], "left")
    entity = entity_type_of(F.col("column_name"), entities)
    return joined.select(
        "dataset_id",
        "position",
        "column_name",
        F.when(entity.isNotNull() & F.coalesce("_all_int", F.lit(False)), entity)
        .otherwise(F.lit("String"))
        .alias("column_type"),
    )


def infer_column_types(table: DataFrame, entities: Sequence[str] = ENTITY_COLUMN_TYPES) -> dict[str, str]:
    """Catalog types of the columns of one wide table (a single aggregation).

    Integer columns are ``Integer``, or the entity type when the name matches
    one.  Text columns are the entity type when the name matches and every
    value is integer text with no nulls; everything else is ``String``
    (floats and digit strings included).
    """
    checks = []
    for f in table.schema.fields:
        c = F.col(quote(f.name))
        if isinstance(f.dataType, T.StringType):
            checks.append(F.bool_and(F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))).alias(f.name))
        else:
            checks.append(F.lit(None).alias(f.name))
    summary = table.agg(*checks).first() if checks else None
    out = {}
    for i, f in enumerate(table.schema.fields):
        entity = next((e for e in entities if e.lower() == f.name.lower()), None)
        if isinstance(f.dataType, T.IntegralType):
            out[f.name] = entity or "Integer"
        elif isinstance(f.dataType, T.StringType) and entity and summary[i]:
            out[f.name] = entity
        else:
            out[f.name] = "String"
    return out


def table_to_cells(table: DataFrame, order_by: Sequence[str], dataset_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """A wide table to dataset columns and cells.

    Row positions follow ``order_by`` (a total order) and are computed
    without a single global window.  Every value becomes text; the column
    types come from ``infer_column_types``.
    """
    from labcat.operators.ordering import dense_positions

    names = table.columns
    types = infer_column_types(table)
    spark = table.sparkSession
    columns = spark.createDataFrame(
        [(dataset_id, i + 1, n, types[n]) for i, n in enumerate(names)],
        "dataset_id long, position int, column_name string, column_type string",
    )
    numbered = dense_positions(table, order_by, "_row")
    cells = numbered.select(
        F.lit(dataset_id).cast("long").alias("dataset_id"),
        F.col("_row").cast("int").alias("row_pos"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(n).alias("column_name"),
                        F.col(quote(n)).cast("string").alias("value"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ),
    )
    return columns, cells


# Characters that make a dataset cell unsafe to store (the default lint).
DEFAULT_FORBIDDEN = (",", "\t")
# White space at the end of a cell: space, tab, line ends, Unicode spaces.
TRAILING_SPACE = r"[ \t\n\r\p{Zs}]\z"


def lint_cells(cells: DataFrame, forbidden: Iterable[str] = DEFAULT_FORBIDDEN) -> DataFrame:
    """Per dataset column, cells holding a forbidden character (errors) and
    cells ending in white space (warnings); only columns with findings."""
    forbidden = list(forbidden)
    present = cells.where(F.col("raw_value").isNotNull())
    has_forbidden = F.lit(False)
    for ch in forbidden:
        has_forbidden = has_forbidden | F.col("raw_value").contains(ch)
    agg = present.groupBy("dataset_id", "position", "column_name").agg(
        F.count_if(has_forbidden).alias("forbidden_cells"),
        F.count_if(F.col("raw_value").rlike(TRAILING_SPACE)).alias("trailing_space_cells"),
    )
    return agg.where((F.col("forbidden_cells") > 0) | (F.col("trailing_space_cells") > 0)).withColumn(
        "severity", F.when(F.col("forbidden_cells") > 0, F.lit("error")).otherwise(F.lit("warning"))
    )


def csv_field(value: Column) -> Column:
    """A value as a CSV field: quoted when it holds a comma, a quote, a line
    break, leading or trailing white space, or is empty; quotes doubled."""
    needs = value.rlike(r"(?U)[,\"\r\n]|^\s|\s\z") | (value == "")
    return F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def csv_lines(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, line_no, line)``: a header of column names in position
    order, then one record per row in row order (line 1 is the header)."""
    header = datasets.select(
        F.col("id").alias("dataset_id"),
        F.lit(1).alias("line_no"),
        F.array_join(F.transform(_sorted_columns(), lambda c: csv_field(c.getField("column_name"))), ",").alias("line"),
    )
    rows = dataset_rows(datasets).select(
        "dataset_id",
        (F.col("row_pos") + 1).alias("line_no"),
        F.array_join(
            F.transform("cells", lambda c: csv_field(F.coalesce(c.getField("raw_value"), F.lit("")))), ","
        ).alias("line"),
    )
    return header.unionByName(rows)


def csv_contents(datasets: DataFrame) -> DataFrame:
    """``(dataset_id, content)``: each dataset's CSV lines as one text, every line ended by a line feed."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return csv_lines(datasets).groupBy("dataset_id").agg(
        F.concat(F.array_join(F.transform(in_order, lambda x: x["line"]), "\n"), F.lit("\n")).alias("content")
    )


def write_csv_files(lines: DataFrame, out_dir: str, key: str = "dataset_id") -> None:
    """Write one CSV file per dataset under ``out_dir/dataset_id=<id>/``, or per other ``key``.

    Each file's lines go to one task and are written in line order; a
    file has to be written sequentially anyway, and others proceed
    in parallel, on all executors however short the lines are.
    """
    spark = lines.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    placed = lines.repartition(tasks, key).sortWithinPartitions(key, "line_no")
    write_folders(placed.select(key, "line"), out_dir, [key], text=True)


def _parse_csv_files(batches):
    import csv
    import io
    import re

    import pandas as pd

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            match = re.search(r"dataset_id=(-?[0-9]+)", path)
            if match is None:
                continue
            dataset_id = int(match.group(1))
            reader = csv.reader(io.StringIO(content.decode("utf-8"), newline=""))
            header = next(reader, None)
            if header is None:
                continue
            for row_pos, record in enumerate(reader, start=1):
                for position, name in enumerate(header, start=1):
                    value = record[position - 1] if position - 1 < len(record) else None
                    out.append((dataset_id, row_pos, position, name, value))
        yield pd.DataFrame(out, columns=["dataset_id", "row_pos", "position", "column_name", "value"])


def read_csv_tables(spark, path: str) -> DataFrame:
    """Read dataset CSV files (header first) into long form, values exactly
    as written.  Files are spread over tasks; each task parses whole files
    with the standard CSV reader, since a file with quoted line breaks cannot
    be split."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.where(~F.col("path").rlike(r"/[._][^/]*\z")).select("path", "content")
    return files.mapInPandas(
        _parse_csv_files, "dataset_id long, row_pos int, position int, column_name string, value string"
    )


def typed_by_file(cells: DataFrame) -> DataFrame:
    """Add ``column_type``: ``Integer`` when every value of the column in its
    file is integer text, else ``String``."""
    types = cells.groupBy("dataset_id", "position").agg(
        F.bool_and(F.coalesce(F.col("value").rlike(INTEGER_TEXT), F.lit(False))).alias("_int")
    )
    return cells.join(types, ["dataset_id", "position"]).withColumn(
        "column_type", F.when(F.col("_int"), F.lit("Integer")).otherwise(F.lit("String"))
    ).drop("_int")


def diff_tables(
    old_columns: DataFrame,
    old_cells: DataFrame,
    old_rows: DataFrame,
    new_columns: DataFrame,
    new_cells: DataFrame,
    new_rows: DataFrame,
) -> DataFrame:
    """Compare two versions of each dataset (columns matched by name).

    ``*_columns``: ``(dataset_id, position, column_name)``; ``*_cells``:
    ``(dataset_id, row_pos, column_name, value)``; ``*_rows``:
    ``(dataset_id, n_rows)``.  Returns added, removed and moved column names
    (sorted), both row counts when they differ, and the shared columns whose
    values differ at some row (all shared columns when the counts differ).
    """

    def indexed(cols):
        from pyspark.sql import Window

        w = Window.partitionBy("dataset_id").orderBy("position")
        return cols.select("dataset_id", "column_name", F.row_number().over(w).alias("idx"))

    o = indexed(old_columns).withColumnRenamed("idx", "_old_idx")
    n = indexed(new_columns).withColumnRenamed("idx", "_new_idx")
    both = o.join(n, ["dataset_id", "column_name"], "full_outer")
    col_summary = both.groupBy("dataset_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_old_idx").isNull(), F.col("column_name")))).alias("added"),
        F.array_sort(F.collect_list(F.when(F.col("_new_idx").isNull(), F.col("column_name")))).alias("removed"),
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("_old_idx").isNotNull() & F.col("_new_idx").isNotNull() & (F.col("_old_idx") != F.col("_new_idx")),
                    F.col("column_name"),
                )
            )
        ).alias("moved"),
        F.collect_list(
            F.when(F.col("_old_idx").isNotNull() & F.col("_new_idx").isNotNull(), F.col("column_name"))
        ).alias("_shared"),
    )
    shared = both.where(F.col("_old_idx").isNotNull() & F.col("_new_idx").isNotNull()).select("dataset_id", "column_name")
    oc = old_cells.join(shared, ["dataset_id", "column_name"], "left_semi").select(
        "dataset_id", "row_pos", "column_name", F.col("value").alias("_ov")
    )
    nc = new_cells.join(shared, ["dataset_id", "column_name"], "left_semi").select(
        "dataset_id", "row_pos", "column_name", F.col("value").alias("_nv")
    )
    differing = (
        oc.join(nc, ["dataset_id", "row_pos", "column_name"], "full_outer")
        .where(~F.col("_ov").eqNullSafe(F.col("_nv")))
        .select("dataset_id", "column_name")
        .distinct()
        .groupBy("dataset_id")
        .agg(F.collect_list("column_name").alias("_differ"))
    )
    counts = old_rows.select("dataset_id", F.col("n_rows").alias("_old_n")).join(
        new_rows.select("dataset_id", F.col("n_rows").alias("_new_n")), "dataset_id", "full_outer"
    )
    out = counts.join(col_summary, "dataset_id", "left").join(differing, "dataset_id", "left")
    rows_differ = ~F.col("_old_n").eqNullSafe(F.col("_new_n"))
    empty = F.array().cast("array<string>")
    return out.select(
        "dataset_id",
        F.coalesce("added", empty).alias("added"),
        F.coalesce("removed", empty).alias("removed"),
        F.coalesce("moved", empty).alias("moved"),
        F.when(rows_differ, F.col("_old_n")).cast("int").alias("old_rows"),
        F.when(rows_differ, F.col("_new_n")).cast("int").alias("new_rows"),
        F.array_sort(
            F.when(rows_differ, F.coalesce("_shared", empty)).otherwise(F.coalesce("_differ", empty))
        ).alias("changed"),
    )
