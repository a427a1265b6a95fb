"""References in nested records of any entity type, found from the schema alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EDGE = (
    "struct<source_class:string,source_id:bigint,field:string,pos:int,target_class:string,target_id:bigint,"
    "is_singular:boolean,is_loaded:boolean>"
)
KEYS = ("classname", "id")


def _is_record(kind: T.DataType) -> bool:
    return isinstance(kind, T.StructType) and set(KEYS) <= set(kind.names)


def _known(record: Column) -> Column:
    """A struct with both a class name and an id; a null field counts as absent."""
    return F.coalesce(record["classname"].isNotNull() & record["id"].isNotNull(), F.lit(False))


def _loaded(record: Column, kind: T.StructType) -> Column:
    further = [record[name].isNotNull() for name in kind.names if name not in KEYS]
    return reduce(lambda a, b: a | b, further, F.lit(False))


def _edge(source_class: Column, source_id: Column, field: str, pos: Column, target: Column, singular: bool, loaded: Column) -> Column:
    return F.struct(
        source_class.alias("source_class"),
        source_id.cast("bigint").alias("source_id"),
        F.lit(field).alias("field"),
        pos.cast("int").alias("pos"),
        target["classname"].cast("string").alias("target_class"),
        target["id"].cast("bigint").alias("target_id"),
        F.lit(singular).alias("is_singular"),
        loaded.alias("is_loaded"),
    ).cast(EDGE)


def _of_one(field: T.StructField, value: Column, source_class: Column, source_id: Column) -> Column:
    own = _edge(source_class, source_id, field.name, F.lit(1), value, True, _loaded(value, field.dataType))
    return F.when(_known(value), F.concat(F.array(own), _edges(field.dataType, value)))


def _of_list(field: T.StructField, value: Column, source_class: Column, source_id: Column) -> Column:
    kind = field.dataType.elementType
    loaded = F.forall(value, lambda e: _loaded(e, kind))
    own = F.transform(value, lambda e, i: _edge(source_class, source_id, field.name, i + 1, e, False, loaded))
    inner = F.flatten(F.transform(value, lambda e: _edges(kind, e)))
    return F.when(F.forall(value, _known), F.concat(own, inner))


def _edges(kind: T.StructType, record: Column | None, classname: str = "") -> Column:
    """All edges of a record and of the records it holds, as one array; ``record`` is None for a whole row."""
    source_class, source_id = (F.lit(classname), F.col("id")) if record is None else (record["classname"], record["id"])
    nothing = F.array().cast(f"array<{EDGE}>")
    found = [nothing]
    for field in kind:
        value = F.col(f"`{field.name}`") if record is None else record[field.name]
        if _is_record(field.dataType):
            found.append(F.coalesce(_of_one(field, value, source_class, source_id), nothing))
        elif isinstance(field.dataType, T.ArrayType) and _is_record(field.dataType.elementType):
            found.append(F.coalesce(_of_list(field, value, source_class, source_id), nothing))
    return F.concat(*found)


def discover_references(records: DataFrame, classname: str) -> DataFrame:
    """Every reference that ``records`` of one class and the records within them hold.

    A reference is a field with a struct that has ``classname`` and ``id``, or a
    list of only such structs; other structs aren't searched.  The schema is
    walked once, whatever its fields and depth, and becomes a single array
    expression, so the records are read in one pass.  Returns ``source_class``,
    ``source_id``, ``field``, ``pos`` (from 1), ``target_class``, ``target_id``,
    ``is_singular`` and ``is_loaded``: whether the struct, or every struct of the
    list, has further fields.  A record met in several places counts once.
    """
    return records.select(F.inline(_edges(records.schema, None, classname))).distinct()
