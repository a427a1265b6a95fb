"""Exact search for the highest inner products with two cover trees.

Queries and candidates are dealt into blocks, and each pair of blocks is one
unit of work.  In it both sides are indexed by a cover tree, and pairs of nodes
are walked together: a pair is left out when its centres and covering radii show
that no product in it can reach the worst of the best scores found so far for
any query of the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Points that are compared at once, by one matrix product, instead of being split further.
LEAF = 512


class Node:
    """Points around a centre: all lie within ``radius``; ``norm`` is the centre's length."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.centre = points[rows[0]]
        far = np.sqrt(((points[rows] - self.centre) ** 2).sum(axis=1))
        self.radius, self.norm = float(far.max()), float(np.sqrt((self.centre**2).sum()))
        self.children: list[Node] = []
        if len(rows) > LEAF and self.radius > 0:
            self.children = [Node(points, part) for part in self._cover(points, far)]

    def _cover(self, points: np.ndarray, far: np.ndarray) -> Iterator[np.ndarray]:
        """Split into balls of a smaller radius whose centres lie apart; what is left over stays together."""
        reach, left = self.radius / 1.3, self.rows
        for _ in range(8):
            near = far <= reach
            yield left[near]
            left = left[~near]
            if not len(left):
                return
            far = np.sqrt(((points[left] - points[left[0]]) ** 2).sum(axis=1))
        yield left


def block_top(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query of another, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(a: Node, b: Node) -> float:
        reach = a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return float(a.centre @ b.centre) + reach * (1 + 1e-9) + 1e-6

    def compare(a: Node, b: Node) -> None:
        new = queries[a.rows] @ points[b.rows].T
        new[query_ids[a.rows][:, None] == ids[b.rows][None, :]] = -np.inf
        # Only scores that reach the k-th best, old or new, can change a query's list; ties stay in.
        least = scores[a.rows, -1]
        if new.shape[1] > k:
            least = np.maximum(least, np.partition(new, -k, axis=1)[:, -k])
        row, column = np.nonzero((new >= least[:, None]) & (new > -np.inf))
        if not len(row):
            return
        row = np.concatenate([np.repeat(np.arange(len(a.rows)), k), row])
        every = np.concatenate([scores[a.rows].ravel(), new[row[len(a.rows) * k :], column]])
        names = np.concatenate([found[a.rows].ravel(), ids[b.rows[column]]])
        best = np.lexsort((names, -every, row))
        place = np.arange(len(row)) - np.searchsorted(row[best], row[best])
        best = best[place < k]
        scores[a.rows], found[a.rows] = every[best].reshape(-1, k), names[best].reshape(-1, k)

    def walk(a: Node, b: Node) -> None:
        if bound(a, b) < scores[a.rows, -1].min():
            return
        if not a.children and not b.children:
            compare(a, b)
        elif a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                walk(child, b)
        else:
            for child in sorted(b.children, key=lambda child: -bound(a, child)):
                walk(a, child)

    if len(queries) and len(points):
        walk(Node(queries, np.arange(len(queries))), Node(points, np.arange(len(points))))
    rows, places = np.nonzero(np.isfinite(scores))
    return pd.DataFrame(
        {"query_id": query_ids[rows], "vec_id": found[rows, places], "score": scores[rows, places].astype(np.int64)}
    )


def top_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    rows_per_block: int = 4096,
) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner product.

    Both sides hold whole-number vectors (``array<long>``) with 64-bit ids.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id, a row with the query's own id is left out, and there are
    fewer rows where there are fewer candidates.  Repeated rows count once.
    Vectors that are null, empty or of another length than the query's take no part.
    Products must stay below 2 ** 53.
    """

    def dealt(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        blocks = max(1, math.ceil(df.count() / rows_per_block))
        usable = df.where(F.size(vector_col) > 0).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        return usable.distinct().withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks))), blocks

    asked, query_blocks = dealt(queries, "query_block")
    others, blocks = dealt(vectors, "block")
    # Every block of queries meets every block of candidates once.
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    others = others.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    keys = [F.col("query_block").cast("long"), F.col("block").cast("long"), F.size("vector").alias("length")]

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        sides = [(np.stack(side["vector"]).astype(np.float64), side["id"].to_numpy()) for side in (mine, theirs)]
        return block_top(*sides[0], *sides[1], k)

    found = (
        asked.select(*keys, "id", "vector")
        .groupBy("query_block", "block", "length")
        .cogroup(others.select(*keys, "id", "vector").groupBy("query_block", "block", "length"))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
