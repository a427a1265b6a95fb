"""Entity filters: field equality, to-many reference membership, time windows.

Filters stay plain Column expressions so Catalyst pushes them into the
Parquet scan; membership in a large id set is a semi-join, never a driver-side
``isin`` list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.functions.text import strip_ws
from labcat.functions.timestamps import within_last_days
from labcat.functions.util import quote

# Fields compared after trimming and ignoring case; the catalog accepts
# ``Pending`` and stores ``PENDING``.
CASE_INSENSITIVE_FIELDS = ("status",)


def field_predicate(field: str, values, ignore_case: bool = False) -> Column:
    """``field`` equals one of ``values`` (a scalar is a one-element list);
    an empty list matches nothing."""
    if not isinstance(values, (list, tuple, set, frozenset)):
        values = [values]
    values = list(values)
    if not values:
        return F.lit(False)
    col = F.col(quote(field))
    if ignore_case:
        return F.upper(strip_ws(col)).isin([str(v).strip().upper() for v in values])
    return col.isin(values)


def filter_entities(
    df: DataFrame,
    filters: Mapping[str, object],
    ignore_case: Sequence[str] = CASE_INSENSITIVE_FIELDS,
) -> DataFrame:
    """Keep rows matching every field of ``filters`` (fields ANDed, a list of
    values ORed).  A ``<ref>id`` key matches a flattened ``<ref>_id`` column.
    An empty filter keeps every row."""
    predicate = F.lit(True)
    for field, values in filters.items():
        column = field
        if column not in df.columns and field.endswith("id") and f"{field[:-2]}_id" in df.columns:
            column = f"{field[:-2]}_id"
        predicate = predicate & field_predicate(column, values, column in ignore_case)
    return df.where(predicate)


def has_any_reference(
    df: DataFrame,
    field: str,
    targets: DataFrame,
    target_id: str = "id",
    key: str = "id",
) -> DataFrame:
    """Rows whose to-many reference list ``field`` holds at least one element
    whose ``id`` is in ``targets``.  Exploded ids are semi-joined to the targets
    and the matching keys semi-joined back, so the id set never reaches the
    driver."""
    refs = df.select(F.col(key).alias("_key"), F.explode(F.col(field).getField("id")).alias("_ref"))
    hits = refs.join(targets.select(F.col(target_id).alias("_ref")), "_ref", "left_semi").select("_key").distinct()
    return df.join(hits.withColumnRenamed("_key", key), key, "left_semi")


def filter_time_range(df: DataFrame, column: str, as_of: str | datetime, days: float) -> DataFrame:
    """Rows with ``column`` in ``[as_of - days, as_of)``; nulls are dropped."""
    return df.where(within_last_days(column, as_of, days))
