"""Staging manifests: which entries of a working folder get in each other's way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_conflicts(entries: DataFrame, key: str = "workunit_id") -> DataFrame:
    """``(key, target, reason)`` for every target that can't be staged.

    Reasons: ``repeated`` (several entries of the folder have it), ``nested`` (it
    lies under another entry), ``empty``, ``absolute`` and ``colon``.  Parents are
    looked up by an equi-join of each target's leading folders, so no pairs of
    entries are formed, however many a folder has.
    """
    targets = entries.select(key, F.coalesce("target", F.lit("")).alias("target")).groupBy(key, "target").agg(F.count("*").alias("_n"))
    parts = F.split("target", "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    parents = targets.where(F.col("target").contains("/")).select(key, "target", F.explode(above).alias("_parent"))
    nested = parents.join(targets.select(key, F.col("target").alias("_parent")), [key, "_parent"], "left_semi")
    reasons = F.array(
        F.when(F.col("_n") > 1, F.lit("repeated")),
        F.when(F.col("target") == "", F.lit("empty")),
        F.when(F.col("target").startswith("/"), F.lit("absolute")),
        F.when(F.col("target").contains(":"), F.lit("colon")),
    )
    alone = targets.select(key, "target", F.explode(F.array_compact(reasons)).alias("reason"))
    return alone.unionByName(nested.select(key, "target", F.lit("nested").alias("reason")).distinct())
