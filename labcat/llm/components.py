"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labcat.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder: lineage ends there, and executors may be lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _centre(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``, itself included."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("centre"))


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Give each linked id the smallest id it can reach: ``node``, ``component``.

    A large-star step ties each node's larger neighbours to its smallest one, a
    small-star step does the same with its smaller neighbours and itself; both
    keep components as they are and end in one star for each.  Neighbours are
    reduced to their minimum and joined back, never collected.  Null ids and
    links of an id to itself are dropped; an id without links isn't returned.
    """
    pairs = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    edges = written(pairs.where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_centre(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("centre").alias("v"))
            .where("u <> v")
            .distinct()
        )
        small = large.join(_centre(large), "u").select("u", "v", "centre")
        tied = small.select(F.col("v").alias("u"), F.col("centre").alias("v")).union(
            small.select("u", F.col("centre").alias("v"))
        )
        edges = written(tied.where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
