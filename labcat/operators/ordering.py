"""Ordering operators: global positions, pages and stable status sorts.

A single global window (``row_number() OVER (ORDER BY ...)``) moves every
row into one task.  ``dense_positions`` instead range-partitions the rows,
numbers them inside each range and adds the row counts of the earlier ranges,
so numbering stays parallel at any size.  The partitioned rows are written once
and read for both steps: range borders are sampled, so a second shuffle of the
same rows could draw them elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labcat.functions.util import as_col
from labcat.session import scratch_path


def _ranged(df: DataFrame, cols: list, num_partitions: int | None) -> DataFrame:
    """``df`` with ``_range``, the number of its range in ``cols`` order, as a written table."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ranges")
    ranged = df.repartitionByRange(n, *cols).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def dense_positions(
    df: DataFrame,
    order_by: Sequence,
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) so positions
    do not depend on partitioning.
    """
    cols = [as_col(c) for c in order_by]
    ranged = _ranged(df, cols, num_partitions)
    in_range = Window.partitionBy("_range").orderBy(*cols)
    numbered = ranged.withColumn("_rn", F.row_number().over(in_range))
    sizes = numbered.groupBy("_range").agg(F.max("_rn").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    # One row per range partition: bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_range", "_rn", "_offset")
    )


def page(df: DataFrame, order_by: Sequence[str], offset: int, limit: int | None, name: str = "page_pos") -> DataFrame:
    """Skip ``offset`` rows in ``order_by`` order and keep at most ``limit``
    (``None`` keeps the rest); ``name`` numbers the rows of the page from 1."""
    ordered = df.orderBy(*order_by)
    if limit is None:
        rest = dense_positions(df, order_by, "_global")
        return rest.where(F.col("_global") > offset).withColumn(name, (F.col("_global") - offset).cast("int")).drop("_global")
    kept = ordered.offset(offset).limit(limit) if offset else ordered.limit(limit)
    return kept.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


# Rank of the unfinished statuses when sorting by status.
STATUS_RANK = {"PENDING": 1, "PROCESSING": 2, "FAILED": 3}


def status_rank(status_col) -> F.Column:
    """1, 2, 3 for PENDING, PROCESSING, FAILED (upper-case input); else null."""
    c = as_col(status_col)
    expr = None
    for status, rank in STATUS_RANK.items():
        expr = (F.when(c == status, F.lit(rank)) if expr is None else expr.when(c == status, F.lit(rank)))
    return expr.cast("int")


def sort_key_columns(sort_by: str) -> list:
    """Sort keys for workunit listings: ``status`` (by rank), ``application``
    (by application id), or any column name; ties by id."""
    if sort_by == "status":
        return [status_rank("status"), F.col("id")]
    if sort_by == "application":
        return [F.col("application_id"), F.col("id")]
    return [F.col(sort_by), F.col("id")]


def preceding_sum(
    df: DataFrame,
    order_by: Sequence,
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in
    ``order_by`` order (a total order).  Same range-partition scheme as
    ``dense_positions``: running sums inside each range plus the totals of
    earlier ranges, so no step holds all rows."""
    cols = [as_col(c) for c in order_by]
    ranged = _ranged(df, cols, num_partitions)
    in_range = Window.partitionBy("_range").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_before", F.coalesce(F.sum(value).over(in_range), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        summed.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_before")).cast("bigint"))
        .drop("_range", "_before", "_offset")
    )
