"""Complete instrument run folders, from a stream of file events.

A run folder is complete when it holds the run marker (``.done``) and at
least one other file, and its newest other file is recent: modified within
the last ``recency_days`` before ``as_of``, both ends included.  A newer file
than ``as_of`` means the run is still being written.

The stream keeps one running aggregate per ``(folder, name)`` (the newest
modification time) in Spark's checkpointed state store, so redelivered events
and late files are absorbed without a watermark and no row is dropped.  Each
micro-batch appends the updated aggregates to a ledger; the folder rollup is
a batch aggregation over the ledger, combined map-side, so one very large
folder is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.functions.timestamps import time_window
from labcat.operators.files import RUN_MARKER
from labcat.streaming.ledger import BatchLedger
from labcat.streaming.source import run_until_caught_up, stream_table

FILE_STATE_SCHEMA = "folder string, name string, newest_mtime timestamp"


class ReadyRunsStream:
    """State of run folders, kept under ``state_dir`` across runs."""

    def __init__(self, spark: SparkSession, state_dir: str, marker: str = RUN_MARKER):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.marker = marker
        self.ledger = BatchLedger(spark, f"{self.state_dir}/ledger")

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        self.ledger.write_batch(batch_id, {"files": updates})

    def run(self, events_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file event now available at ``events_path``, at most
        ``max_files_per_trigger`` new files per micro-batch when given."""
        events = stream_table(self.spark, events_path, max_files_per_trigger)
        per_file = events.groupBy("folder", "name").agg(F.max("mtime").alias("newest_mtime"))
        writer = per_file.writeStream.outputMode("update").foreachBatch(self._write)
        run_until_caught_up(writer, f"{self.state_dir}/checkpoint")

    def folders(self) -> DataFrame:
        """Per folder: marker seen, newest non-marker mtime, distinct non-marker names."""
        files = (
            self.ledger.read("files", FILE_STATE_SCHEMA)
            .groupBy("folder", "name")
            .agg(F.max("newest_mtime").alias("newest_mtime"))
        )
        is_marker = F.col("name") == self.marker
        return files.groupBy("folder").agg(
            F.bool_or(is_marker).alias("has_marker"),
            F.max(F.when(~is_marker, F.col("newest_mtime"))).alias("newest_mtime"),
            F.count_if(~is_marker).alias("n_files"),
        )

    def ready(self, as_of: str | datetime, recency_days: float = 7) -> DataFrame:
        """Folders complete at ``as_of``: ``(folder, newest_mtime, n_files)``."""
        start, end = time_window(as_of, recency_days)
        newest = F.col("newest_mtime")
        return (
            self.folders()
            .where(F.col("has_marker") & (F.col("n_files") > 0) & (newest >= start) & (newest <= end))
            .select("folder", "newest_mtime", "n_files")
        )


def ready_runs(
    spark: SparkSession,
    events_path: str,
    state_dir: str,
    as_of: str | datetime,
    recency_days: float = 7,
    marker: str = RUN_MARKER,
) -> DataFrame:
    """Run the folder-state stream over ``events_path`` and report the folders
    complete at ``as_of``."""
    stream = ReadyRunsStream(spark, state_dir, marker)
    stream.run(events_path)
    return stream.ready(as_of, recency_days)
