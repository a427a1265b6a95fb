"""Reading and writing exported records and user tables.

* Records (nested entity rows) as JSON lines, XML or TSV.  JSON and XML
  schemas are inferred from every row (``samplingRatio`` 1), so a field seen
  in any record is a column; Parquet exports with differing columns are
  read with merged schemas.  TSV output flattens structs to
  ``parent_child`` columns first and writes arrays as JSON text.
* Tables (user data) as CSV, TSV or Parquet, the format taken from the
  file suffix unless given.  CSV and TSV keep text exactly: no trimming,
  quotes doubled, empty strings written as ``""`` and read back as empty
  strings, nulls as empty fields.  Column types are inferred from every
  row.

Writers never replace an existing location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcat.operators.nested import flatten_structs

SUFFIX_FORMATS = {
    ".csv": "csv",
    ".tsv": "tsv",
    ".txt": "tsv",
    ".parquet": "parquet",
    ".json": "json",
    ".jsonl": "json",
    ".xml": "xml",
}
SEPARATORS = {"csv": ",", "tsv": "\t"}
# Text kept exactly: no trimming, quotes doubled.
EXACT_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}
# Writing: null as an empty field, an empty string as a quoted empty field.
WRITE_NULLS = {"nullValue": "", "emptyValue": '""'}
# Reading: an unquoted empty field is null and a quoted one is ''.  The
# reader turns both into null when nullValue is '', so nullValue is a
# character that never occurs in text.
READ_NULLS = {"nullValue": "\u0000"}


def format_of(path: str, default: str = "parquet") -> str:
    """The format named by the path's suffix (``x.tsv`` -> ``tsv``)."""
    lower = path.rstrip("/").lower()
    for suffix, fmt in SUFFIX_FORMATS.items():
        if lower.endswith(suffix):
            return fmt
    return default


def read_records(spark: SparkSession, path: str, fmt: str | None = None, row_tag: str = "record", schema=None) -> DataFrame:
    """Exported records at ``path`` as a DataFrame.  In XML an empty list
    has no elements, so it reads back as a missing (null) list."""
    fmt = fmt or format_of(path)
    if fmt == "json":
        reader = spark.read.option("samplingRatio", "1.0")
        return (reader.schema(schema) if schema is not None else reader).json(path)
    if fmt == "xml":
        reader = spark.read.option("rowTag", row_tag).option("samplingRatio", "1.0").option("ignoreSurroundingSpaces", "false")
        return (reader.schema(schema) if schema is not None else reader).xml(path)
    if fmt == "parquet":
        return spark.read.option("mergeSchema", "true").parquet(path)
    raise ValueError(f"records cannot be read from format {fmt!r}")


def _arrays_as_json(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_records(df: DataFrame, path: str, fmt: str | None = None, row_tag: str = "record", root_tag: str = "records") -> None:
    """Write records as JSON lines (nulls omitted), XML or flattened TSV."""
    fmt = fmt or format_of(path, "json")
    writer_df = df
    if fmt == "json":
        writer_df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    elif fmt == "xml":
        writer_df.write.mode("errorifexists").option("rowTag", row_tag).option("rootTag", root_tag).xml(path)
    elif fmt == "tsv":
        write_table(_arrays_as_json(flatten_structs(df)), path, "tsv")
    else:
        raise ValueError(f"records cannot be written as {fmt!r}")


def write_table(df: DataFrame, path: str, fmt: str | None = None, separator: str | None = None) -> None:
    """Write a user table as CSV, TSV (with a header) or Parquet."""
    fmt = fmt or format_of(path)
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(path)
        return
    if fmt not in SEPARATORS:
        raise ValueError(f"tables cannot be written as {fmt!r}")
    writer = df.write.mode("errorifexists").option("header", "true").option("sep", separator or SEPARATORS[fmt])
    for key, value in {**EXACT_TEXT, **WRITE_NULLS}.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_table(
    spark: SparkSession, path: str, fmt: str | None = None, separator: str | None = None, header: bool = True
) -> DataFrame:
    """A user table from CSV, TSV or Parquet, column types inferred from every row."""
    fmt = fmt or format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt not in SEPARATORS:
        raise ValueError(f"tables cannot be read from {fmt!r}")
    reader = (
        spark.read.option("header", str(header).lower())
        .option("sep", separator or SEPARATORS[fmt])
        .option("inferSchema", "true")
        .option("samplingRatio", "1.0")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
    )
    for key, value in {**EXACT_TEXT, **READ_NULLS}.items():
        reader = reader.option(key, value)
    return reader.csv(path)
