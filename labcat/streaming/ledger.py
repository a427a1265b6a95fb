"""Per-batch ledger tables for ``foreachBatch`` streams.

A micro-batch may be replayed after a failure (Structured Streaming's
``foreachBatch`` is at-least-once), and an executor may be lost while a batch
is being written.  A ledger makes both harmless:

* every table of batch ``N`` is written under
  ``<root>/<table>/batch_id=N/attempt=<id>`` with a fresh attempt id, so an
  unfinished attempt never mixes with a finished one;
* after all tables of the batch are written, one row ``(batch_id, attempt)``
  is appended under ``<root>/commits``; only committed attempts are read;
* a replayed batch whose commit exists is skipped, so its rows are never
  written twice.

Nothing is deleted: an abandoned attempt stays on storage, unread.  Reads
filter on ``batch_id`` (a partition column) so earlier batches are pruned at
listing time.

``compact`` folds the committed batches of a table up to some batch into one
snapshot (optionally reduced by the caller, e.g. to drop rows that are no
longer needed), committed the same way; later reads start from the newest
snapshot and add only the batches after it, so a long-running stream does
not read ever more small per-batch files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


COMMITS = "commits"
SNAPSHOTS = "snapshots"


class BatchLedger:
    """Tables written once per micro-batch under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def commits(self) -> DataFrame | None:
        """``(batch_id, attempt)`` of every committed batch, first attempt only."""
        done = self._read(COMMITS)
        if done is None:
            return None
        return done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def committed(self, batch_id: int) -> bool:
        done = self._read(COMMITS)
        return done is not None and done.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write_batch(
        self, batch_id: int, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None
    ) -> bool:
        """Write every table of ``batch_id`` and commit them together;
        ``partition_by`` names partition columns per table, so later reads
        can prune by them.

        Returns ``False`` (and writes nothing) when the batch is already
        committed, as on a replay.
        """
        if self.committed(batch_id):
            return False
        attempt = f"a{uuid.uuid4().hex[:16]}"
        for name, df in tables.items():
            cols = (partition_by or {}).get(name)
            if cols:
                # One file per partition value and batch, not one per task.
                df = df.repartition(*cols)
            writer = df.write.mode("errorifexists")
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}")
        commit = self.spark.createDataFrame([(True,)], "done boolean")
        commit.write.mode("errorifexists").parquet(f"{self.root}/{COMMITS}/batch_id={batch_id}/attempt={attempt}")
        return True

    def _snapshot(self, name: str, before: int | None) -> tuple[int, str] | None:
        """``(upto, attempt)`` of the newest committed snapshot usable before ``before``."""
        done = self._read(SNAPSHOTS)
        if done is None:
            return None
        done = done.where(F.col("name") == name)
        if before is not None:
            done = done.where(F.col("upto") < before)
        best = done.groupBy("upto").agg(F.min("attempt").alias("attempt")).orderBy(F.col("upto").desc()).limit(1).collect()
        return (int(best[0]["upto"]), best[0]["attempt"]) if best else None

    def read(self, name: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
        """Committed rows of table ``name`` (batches before ``before`` when
        given), with the ledger's ``batch_id`` column; empty with ``schema``
        when nothing was committed yet.  Rows of a snapshot carry the last
        batch id it covers."""
        empty = self.spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
        parts = []
        snap = self._snapshot(name, before)
        if snap is not None:
            upto, attempt = snap
            try:
                base = self.spark.read.parquet(f"{self.root}/snapshot_{name}/upto={upto}/attempt={attempt}")
            except AnalysisException:
                # A snapshot with no rows wrote no data files.
                base = self.spark.createDataFrame([], schema)
            parts.append(base.withColumn("batch_id", F.lit(upto).cast("int")).select(*empty.columns))
        rows, done = self._read(name), self.commits()
        if rows is not None and done is not None:
            if before is not None:
                rows, done = rows.where(F.col("batch_id") < before), done.where(F.col("batch_id") < before)
            if snap is not None:
                rows, done = rows.where(F.col("batch_id") > snap[0]), done.where(F.col("batch_id") > snap[0])
            # One commit row per batch: bounded by the number of micro-batches.
            kept = rows.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")
            parts.append(kept.select(*empty.columns))
        if not parts:
            return empty
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def last_committed(self) -> int | None:
        done = self._read(COMMITS)
        if done is None:
            return None
        value = done.agg(F.max("batch_id")).first()[0]
        return int(value) if value is not None else None

    def compact(
        self,
        name: str,
        schema: T.StructType | str,
        upto: int,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Fold the committed batches of ``name`` up to ``upto`` into one
        snapshot, passed through ``reduce`` first when given."""
        rows = self.read(name, schema, before=upto + 1).drop("batch_id")
        if reduce is not None:
            rows = reduce(rows)
        attempt = f"a{uuid.uuid4().hex[:16]}"
        writer = (rows.repartition(*partition_by) if partition_by else rows).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/snapshot_{name}/upto={upto}/attempt={attempt}")
        commit = self.spark.createDataFrame([(True,)], "done boolean")
        commit.write.mode("errorifexists").parquet(f"{self.root}/{SNAPSHOTS}/name={name}/upto={upto}/attempt={attempt}")
