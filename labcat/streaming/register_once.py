"""Register each file path exactly once, from a stream of file events.

A path (``folder/name``) is registrable when its name has the chosen suffix
(case-sensitive) and its event carries a checksum.  The first registrable
event of a path (by arrival, then ``event_id``) registers it with that event's
checksum, size and arrival time; later or redelivered events never add or
change a row, across restarts too.  An event that arrived first but is delivered
in a later batch takes over the row, so the order of batches doesn't matter.

Per micro-batch the job writes two ledger tables in one commit:

* ``parsed``: every event with the suffix, registrable or not;
* ``registered``: paths registered by this batch.

A batch that fails before its commit is replayed from the checkpoint, so
paths that were parsed but not registered are retried, and a replay of a
committed batch writes nothing.  Paths seen only without a checksum stay
pending (``pending()``) and are registered when a registrable event arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.streaming.ledger import BatchLedger
from labcat.streaming.source import run_until_caught_up, stream_table

PARSED_SCHEMA = "path string, event_id bigint, checksum string, size bigint, observed_at timestamp"
REGISTERED_SCHEMA = "path string, first_event_id bigint, checksum string, size bigint, registered_at timestamp"


def _first_of_each(rows: DataFrame) -> DataFrame:
    """Of the rows that batches wrote for a path, the one with the earliest event."""
    columns = ["path", "first_event_id", "checksum", "size", "registered_at"]
    earliest = F.min_by(F.struct(*columns), F.struct("registered_at", "first_event_id"))
    return rows.groupBy("path").agg(earliest.alias("_r")).select("_r.*")


class PathRegistry:
    """Registered paths, kept under ``state_dir`` across runs."""

    def __init__(self, spark: SparkSession, state_dir: str, suffix: str = ".raw"):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.suffix = suffix
        self.ledger = BatchLedger(spark, f"{self.state_dir}/ledger")

    def _register(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.committed(batch_id):
            return
        parsed = batch.where(F.col("name").endswith(self.suffix)).select(
            F.concat_ws("/", "folder", "name").alias("path"), "event_id", "checksum", "size", "observed_at"
        )
        first = (
            parsed.where(F.col("checksum").isNotNull())
            .groupBy("path")
            .agg(F.min_by(F.struct("event_id", "checksum", "size", "observed_at"), F.struct("observed_at", "event_id")).alias("_e"))
        )
        own = self.ledger.read("registered", REGISTERED_SCHEMA, before=batch_id).join(first.select("path"), "path", "left_semi")
        known = _first_of_each(own).select("path", F.struct("registered_at", "first_event_id").alias("_known"))
        new = (
            first.join(known, "path", "left")
            .where(F.col("_known").isNull() | (F.struct("_e.observed_at", "_e.event_id") < F.col("_known")))
            .select(
                "path",
                F.col("_e.event_id").alias("first_event_id"),
                F.col("_e.checksum").alias("checksum"),
                F.col("_e.size").alias("size"),
                F.col("_e.observed_at").alias("registered_at"),
            )
        )
        self.ledger.write_batch(batch_id, {"parsed": parsed, "registered": new})

    def run(self, events_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file event now available at ``events_path``, at most
        ``max_files_per_trigger`` new files per micro-batch when given."""
        events = stream_table(self.spark, events_path, max_files_per_trigger)
        run_until_caught_up(events.writeStream.foreachBatch(self._register), f"{self.state_dir}/checkpoint")

    def registered(self) -> DataFrame:
        """``(path, first_event_id, checksum, size, registered_at)``, one row per path."""
        return _first_of_each(self.ledger.read("registered", REGISTERED_SCHEMA))

    def pending(self) -> DataFrame:
        """Paths parsed so far that are not registered (no checksum seen yet)."""
        parsed = self.ledger.read("parsed", PARSED_SCHEMA).groupBy("path").agg(F.min("event_id").alias("first_seen_event_id"))
        return parsed.join(self.registered().select("path"), "path", "left_anti")


def register_paths_once(spark: SparkSession, events_path: str, state_dir: str, suffix: str = ".raw") -> DataFrame:
    """Run the registration stream over ``events_path``; the registered paths."""
    registry = PathRegistry(spark, state_dir, suffix)
    registry.run(events_path)
    return registry.registered()
