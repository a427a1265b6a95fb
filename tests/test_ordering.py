"""Global positions on a table far larger than one range."""

from __future__ import annotations

from pyspark.sql import functions as F

from labcat.operators.ordering import dense_positions, preceding_sum


def test_positions_are_exact_on_a_million_rows(spark):
    rows = spark.range(0, 1_000_000, 1, 40).select((F.col("id") * 7919 % 1_000_000).alias("id"), F.lit("x" * 40).alias("pad"))
    found = dense_positions(rows, ["id"], "pos")
    assert found.where("pos <> id + 1").count() == 0 and found.count() == 1_000_000
    sums = preceding_sum(rows.withColumn("one", F.lit(1)), ["id"], "one", "before")
    assert sums.where("before <> id").count() == 0
