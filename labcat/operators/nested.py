"""Operators on nested records: flatten, drop empty fields, strip and rename.

All of them rebuild one ``select`` from the schema, so they stay JVM-side and
cost one projection.  Only ``drop_empty_fields`` runs a job, a single
aggregation of non-empty counts that decides which columns survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labcat.functions.util import quote


class NameClashError(ValueError):
    """Flattening produced a column name that already exists."""


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten struct columns into ``parent_child`` columns, level by level.

    Each level keeps the plain (non-struct) columns first, in their order, then
    the fields of each struct column as ``parent_child``.  Arrays stay arrays.
    A produced name equal to an existing column raises ``NameClashError``.
    """
    while any(isinstance(f.dataType, T.StructType) for f in df.schema.fields):
        plain = [f for f in df.schema.fields if not isinstance(f.dataType, T.StructType)]
        nested = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
        seen = {f.name for f in df.schema.fields}
        cols: list[Column] = [F.col(quote(f.name)) for f in plain]
        for parent in nested:
            for child in parent.dataType.fields:
                name = f"{parent.name}{separator}{child.name}"
                if name in seen:
                    raise NameClashError(f"flattened column {name!r} already exists")
                seen.add(name)
                cols.append(F.col(quote(parent.name)).getField(child.name).alias(name))
        df = df.select(*cols)
    return df


def _is_empty(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def _clear_empty(c: Column, dtype: T.DataType) -> Column:
    """Null out empty lists at any struct depth; list elements are left as they are."""
    if isinstance(dtype, T.StructType):
        fields = [_clear_empty(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.when(F.size(c) > 0, c)
    return c


def drop_empty_fields(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Null out null and empty-list fields, and drop top-level columns that are
    empty in every row (columns in ``keep`` always stay).

    ``''`` and empty structs are values, not empties.  The decision needs one
    aggregation pass: one count per column, a single row to the driver.
    """
    keep = set(keep)
    fields = df.schema.fields
    counts = df.agg(
        *[F.count_if(~_is_empty(F.col(quote(f.name)), f.dataType)).alias(f"c{i}") for i, f in enumerate(fields)]
    ).first()
    cols = []
    for i, f in enumerate(fields):
        if f.name in keep or counts[f"c{i}"] > 0:
            cols.append(_clear_empty(F.col(quote(f.name)), f.dataType).alias(f.name))
    return df.select(*cols)


def _drop_nested(c: Column, dtype: T.DataType, names: set[str]) -> tuple[Column, bool]:
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            if f.name in names:
                continue
            sub, _ = _drop_nested(c.getField(f.name), f.dataType, names)
            fields.append(sub.alias(f.name))
        return F.when(c.isNotNull(), F.struct(*fields)), True
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
        return F.transform(c, lambda e: _drop_nested(e, dtype.elementType, names)[0]), True
    return c, False


def strip_fields(df: DataFrame, nested_names: Iterable[str], top_level: Iterable[str] = ()) -> DataFrame:
    """Drop ``top_level`` columns, and ``nested_names`` at every depth
    (top level, inside structs, inside lists of structs)."""
    names = set(nested_names)
    drop_top = set(top_level) | names
    cols = []
    for f in df.schema.fields:
        if f.name in drop_top:
            continue
        c, rebuilt = _drop_nested(F.col(quote(f.name)), f.dataType, names)
        cols.append(c.alias(f.name) if rebuilt else F.col(quote(f.name)))
    return df.select(*cols)


# Audit fields a record carries; they are assigned by the catalog on save.
AUDIT_FIELDS = ("created", "createdby", "modified", "modifiedby")
# All fields that a catalog server sets itself and refuses in an uploaded application definition.
SERVER_FIELDS = (
    "created",
    "createdby",
    "modified",
    "modifiedby",
    "statusmodified",
    "statusmodifiedby",
    "supervisor",
    "classname",
    "filechecksum",
    "size",
    "inUse",
    "parentAllowsModification",
)


def strip_audit_fields(df: DataFrame, parent_link: str | None = None, fields: Iterable[str] = AUDIT_FIELDS) -> DataFrame:
    """Make records re-importable: drop the top-level id, ``fields`` at any
    depth and, when given, the field by which children point to the parent.
    Nested references need their class names, so those go only with ``SERVER_FIELDS``."""
    nested = list(fields) + ([parent_link] if parent_link else [])
    return strip_fields(df, nested, top_level=("id",))


# Default renames of fields as the catalog's web service spells them.
DEFAULT_KEYMAP = {"_id": "id", "_classname": "classname", "_projectid": "projectid"}


def _rename(c: Column, dtype: T.DataType, keymap: Mapping[str, str], sort_keys: bool) -> tuple[Column, T.DataType]:
    if isinstance(dtype, T.StructType):
        parts = []
        for f in dtype.fields:
            sub, _ = _rename(c.getField(f.name), f.dataType, keymap, sort_keys)
            parts.append((keymap.get(f.name, f.name), sub))
        if sort_keys:
            parts.sort(key=lambda p: p[0])
        return F.when(c.isNotNull(), F.struct(*[s.alias(n) for n, s in parts])), dtype
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
        return F.transform(c, lambda e: _rename(e, dtype.elementType, keymap, sort_keys)[0]), dtype
    return c, dtype


def normalize_keys(df: DataFrame, keymap: Mapping[str, str] | None = None, sort_keys: bool = True) -> DataFrame:
    """Rename fields at any depth by ``keymap`` and, with ``sort_keys``, order
    the fields of every struct (and the top-level columns) by name."""
    keymap = DEFAULT_KEYMAP if keymap is None else keymap
    cols = []
    for f in df.schema.fields:
        c, _ = _rename(F.col(quote(f.name)), f.dataType, keymap, sort_keys)
        cols.append((keymap.get(f.name, f.name), c))
    if sort_keys:
        cols.sort(key=lambda p: p[0])
    return df.select(*[c.alias(n) for n, c in cols])


def select_fields(df: DataFrame, fields: Iterable[str], missing_type: str = "string") -> DataFrame:
    """The requested fields in order; a field the records lack is null."""
    have = set(df.columns)
    return df.select(
        *[F.col(quote(f)) if f in have else F.lit(None).cast(missing_type).alias(f) for f in fields]
    )


def ids_only(df: DataFrame) -> DataFrame:
    return df.select("id")
