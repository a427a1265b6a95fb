"""Ingest instrument run folders from a stream of file events.

Events arrive in ``observed_at`` order; a redelivered event (same
``event_id``) counts once.  Only folders of the ``p<container>/...`` layout
take part.  A folder becomes *ready* at ``R``: the earliest arrival by which
it has shown both the run marker and another file.  Then:

* **first pass** (when the folder becomes ready): one new workunit for the
  folder, and for each non-marker name that arrived at or before ``R`` its
  latest version so far (greatest ``mtime``, then ``event_id``) is ingested,
  even when the container already holds that content;
* **later passes**: a non-marker event of a ready folder arriving after
  ``R`` is ingested only when its checksum is held neither by a resource of
  the container nor by any file of the container ingested before it (a
  first pass counts from its ``R``).  A missing checksum matches nothing.

Events may be delivered in any order.  As long as a container's events come in
order, a micro-batch only adds to what earlier ones ingested.  When one comes
late, for a moment that the container has passed, it may change the ready time of
its folder and what counted as new content since; the container is then worked
out anew from all its events, and the result replaces its earlier rows.  So every
split of a feed into batches ends in the same result.

Files of folders that are not ready yet are held in a ``pending`` table.
Every micro-batch writes its folder deltas, held files, ingested files and
new workunits to a ledger in one commit, so a restart continues from the
checkpoint and a replayed batch writes nothing twice.

Skew: a container holding a large share of all files only appears as a join
key against pre-reduced sides (one row per ``(container, checksum)``), and
the "first later copy" of a checksum is a map-side-combined ``min_by``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.functions.text import container_from_folder
from labcat.operators.files import RUN_MARKER
from labcat.operators.writes import assign_new_ids
from labcat.streaming.ledger import BatchLedger
from labcat.streaming.source import run_until_caught_up, stream_table

EVENT_FIELDS = ("event_id", "folder", "name", "size", "mtime", "checksum", "observed_at", "container_id")
PENDING_SCHEMA = (
    "event_id bigint, folder string, name string, size bigint, mtime timestamp, checksum string, "
    "observed_at timestamp, container_id bigint, bucket int"
)
FOLDER_SCHEMA = "folder string, container_id bigint, first_marker_at timestamp, first_file_at timestamp, bucket int"
# Folder ledgers (deltas, held files) are partitioned by a hash bucket of the
# folder, so a batch reads only the buckets of the folders it touches.
FOLDER_BUCKETS = 64
BY_BUCKET = {"folders": ["bucket"], "pending": ["bucket"], "events": ["bucket"]}
# The latest arrival seen in each container, and the batches that worked one out anew.
MARK_SCHEMA = "container_id bigint, last_at timestamp"
ANEW_SCHEMA = "container_id bigint"
WORKUNIT_SCHEMA = "workunit_id bigint, folder string, container_id bigint, ready_at timestamp"
INGESTED_SCHEMA = (
    "workunit_id bigint, folder string, name string, checksum string, size bigint, mtime timestamp, "
    "container_id bigint, event_id bigint, observed_at timestamp, pass string"
)
INGESTED_COLUMNS = tuple(field.split(" ")[0] for field in INGESTED_SCHEMA.split(", "))
RESULT_COLUMNS = ("folder", "name", "checksum", "size", "mtime", "container_id")


def folder_bucket(folder="folder"):
    return F.pmod(F.xxhash64(F.col(folder)), F.lit(FOLDER_BUCKETS)).cast("int")


def _buckets_of(rows: DataFrame, key: str = "folder") -> list[int]:
    """The distinct buckets of ``rows``: at most ``FOLDER_BUCKETS`` values."""
    return [r[0] for r in rows.select(folder_bucket(key).alias("b")).distinct().collect()]


def _latest_versions(files: DataFrame) -> DataFrame:
    """The version of each file with the greatest ``mtime``, then ``event_id``."""
    version = F.max_by(F.struct(*files.columns), F.struct("mtime", "event_id"))
    return files.groupBy("folder", "name").agg(version.alias("_e")).select("_e.*")


def _ready_time(first_marker_at, first_file_at):
    both = first_marker_at.isNotNull() & first_file_at.isNotNull()
    return F.when(both, F.greatest(first_marker_at, first_file_at))


class InstrumentRunIngest:
    """Run-folder ingestion state kept under ``state_dir`` across runs.

    ``held_content``: ``(container_id, checksum)`` of the files the catalog
    already holds (the resources table).  New workunit ids continue after
    ``last_workunit_id``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        held_content: DataFrame,
        last_workunit_id: int,
        marker: str = RUN_MARKER,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.held_content = held_content.select("container_id", "checksum").where(F.col("checksum").isNotNull())
        self.last_workunit_id = last_workunit_id
        self.marker = marker
        self.ledger = BatchLedger(spark, f"{self.state_dir}/ledger")

    # -- one micro-batch -------------------------------------------------
    def _split_late(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """New events, the containers that some of them come late for, and all earlier events of those."""
        marks = self.ledger.read("marks", MARK_SCHEMA, before=batch_id).groupBy("container_id").agg(F.max("last_at").alias("last_at"))
        late = batch.join(marks, "container_id").where("observed_at <= last_at").select("event_id", "container_id").persist()
        earlier = (
            self.ledger.read("events", PENDING_SCHEMA, before=batch_id)
            .where(F.col("bucket").isin(_buckets_of(late, "container_id")))
            .select(*EVENT_FIELDS)
        )
        again = late.join(earlier.select("event_id"), "event_id", "left_semi").select("event_id").persist()
        new = batch.join(again, "event_id", "left_anti")
        anew = late.join(again, "event_id", "left_anti").select("container_id").distinct().persist()
        return new, anew, earlier.join(anew, "container_id", "left_semi")

    def _ingested(self, before: int | None = None) -> DataFrame:
        """Ingested files without those that a container's later result replaces."""
        anew = self.ledger.read("anew", ANEW_SCHEMA, before=before).groupBy("container_id").agg(F.max("batch_id").alias("_since"))
        rows = self.ledger.read("ingested", INGESTED_SCHEMA, before=before).join(anew, "container_id", "left")
        return rows.where("_since IS NULL OR batch_id >= _since").select(*INGESTED_COLUMNS)

    def _folder_states(self, events: DataFrame, anew: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        is_marker = F.col("name") == self.marker
        deltas = events.groupBy("folder", "container_id").agg(
            F.min(F.when(is_marker, F.col("observed_at"))).alias("first_marker_at"),
            F.min(F.when(~is_marker, F.col("observed_at"))).alias("first_file_at"),
        ).withColumn("bucket", folder_bucket())
        prior = (
            self.ledger.read("folders", FOLDER_SCHEMA, before=batch_id)
            .where(F.col("bucket").isin(_buckets_of(events)))
            .join(deltas.select("folder"), "folder", "left_semi")
            .join(anew, "container_id", "left_anti")
            .groupBy("folder")
            .agg(F.min("first_marker_at").alias("_pm"), F.min("first_file_at").alias("_pf"))
        )
        states = deltas.join(prior, "folder", "left").select(
            "folder",
            "container_id",
            _ready_time(F.col("_pm"), F.col("_pf")).alias("ready_before"),
            F.coalesce(
                _ready_time(F.col("_pm"), F.col("_pf")),
                _ready_time(F.least("_pm", "first_marker_at"), F.least("_pf", "first_file_at")),
            ).alias("ready_at"),
        )
        return deltas, states

    def _workunits(self, before: int | None = None) -> DataFrame:
        """One row per workunit; a late event can only move its ready time back."""
        rows = self.ledger.read("workunits", WORKUNIT_SCHEMA, before=before)
        return rows.groupBy("workunit_id", "folder", "container_id").agg(F.min("ready_at").alias("ready_at"))

    def _ready_workunits(self, newly_ready: DataFrame, batch_id: int) -> DataFrame:
        """Workunits of the newly ready folders; a folder that had one keeps it."""
        earlier = self._workunits(before=batch_id)
        last = earlier.agg(F.max("workunit_id")).first()[0]
        start = max(self.last_workunit_id, int(last) if last is not None else 0)
        ready = newly_ready.select("folder", "container_id", "ready_at")
        kept = ready.join(earlier.select("folder", "workunit_id"), "folder")
        fresh = ready.join(earlier.select("folder"), "folder", "left_anti")
        columns = ["workunit_id", "folder", "container_id", "ready_at"]
        return kept.select(columns).unionByName(assign_new_ids(fresh, start, ["ready_at", "folder"], "workunit_id").select(columns))

    def _first_pass(self, events: DataFrame, newly_ready: DataFrame, workunits: DataFrame, batch_id: int) -> DataFrame:
        folders = newly_ready.select("folder", "ready_at")
        held = (
            self.ledger.read("pending", PENDING_SCHEMA, before=batch_id)
            .where(F.col("bucket").isin(_buckets_of(folders)))
            .drop("batch_id", "bucket")
        )
        candidates = (
            held.join(folders.select("folder"), "folder", "left_semi")
            .unionByName(events.join(folders.select("folder"), "folder", "left_semi"))
            .where(F.col("name") != self.marker)
            .join(folders, "folder")
            .where(F.col("observed_at") <= F.col("ready_at"))
            .dropDuplicates(["event_id"])
            .select(*EVENT_FIELDS)
        )
        return (
            _latest_versions(candidates)
            .join(workunits.select("folder", "workunit_id"), "folder")
            .withColumn("pass", F.lit("first"))
        )

    def _later_pass(
        self, events: DataFrame, ready: DataFrame, first: DataFrame, all_workunits: DataFrame, ingested_before: DataFrame
    ) -> DataFrame:
        later = (
            events.where(F.col("name") != self.marker)
            .join(ready.select("folder", "ready_at"), "folder")
            .where(F.col("observed_at") > F.col("ready_at"))
            .drop("ready_at")
        )
        # Only the first later copy of a checksum in a container can be new;
        # any later copy is preceded by it (ingested or blocked alike).
        first_copy = (
            later.where(F.col("checksum").isNotNull())
            .groupBy("container_id", "checksum")
            .agg(F.min_by(F.struct(*EVENT_FIELDS), F.struct("observed_at", "event_id")).alias("_e"))
            .select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_FIELDS])
        )
        keys = ["container_id", "checksum"]
        # A first pass happens at its folder's ready time.
        first_pass_at = (
            first.where(F.col("checksum").isNotNull())
            .join(ready.select("folder", "ready_at"), "folder")
            .groupBy(*keys)
            .agg(F.min("ready_at").alias("_fp_at"))
        )
        fresh = (
            first_copy.join(self.held_content, keys, "left_anti")
            .join(ingested_before.select(*keys), keys, "left_anti")
            .join(first_pass_at, keys, "left")
            .where(F.col("_fp_at").isNull() | (F.col("_fp_at") > F.col("observed_at")))
            .drop("_fp_at")
        )
        unchecked = later.where(F.col("checksum").isNull())
        return (
            fresh.unionByName(unchecked)
            .join(all_workunits.select("folder", "workunit_id"), "folder")
            .withColumn("pass", F.lit("later"))
        )

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.committed(batch_id):
            return
        batch = (
            batch.withColumn("container_id", container_from_folder("folder"))
            .where(F.col("container_id").isNotNull())
            .dropDuplicates(["event_id"])
            .select(*EVENT_FIELDS)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        new, anew, earlier = self._split_late(batch, batch_id)
        events = new.unionByName(earlier).persist(StorageLevel.MEMORY_AND_DISK)
        deltas, states = self._folder_states(events, anew, batch_id)
        states = states.persist(StorageLevel.MEMORY_AND_DISK)
        newly_ready = states.where(F.col("ready_before").isNull() & F.col("ready_at").isNotNull())
        ready = states.where(F.col("ready_at").isNotNull())
        workunits = self._ready_workunits(newly_ready, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        all_workunits = self._workunits(before=batch_id).join(workunits, "folder", "left_anti").unionByName(workunits)
        first = self._first_pass(events, newly_ready, workunits, batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        ingested_before = self._ingested(before=batch_id).join(anew, "container_id", "left_anti")
        later = self._later_pass(events, ready, first, all_workunits, ingested_before)
        pending = events.join(states.where(F.col("ready_at").isNull()).select("folder"), "folder", "left_semi")
        self.ledger.write_batch(
            batch_id,
            {
                "folders": deltas,
                "pending": pending.withColumn("bucket", folder_bucket()),
                "workunits": workunits,
                "ingested": first.unionByName(later).select(*INGESTED_COLUMNS),
                "events": new.withColumn("bucket", folder_bucket("container_id")),
                "marks": new.groupBy("container_id").agg(F.max("observed_at").alias("last_at")),
                "anew": anew,
            },
            partition_by=BY_BUCKET,
        )
        for df in (first, workunits, states, events, batch):
            df.unpersist()

    def compact(self) -> int | None:
        """Fold the ledgers up to the last committed batch: one row per folder
        for the folder deltas, and only the held files of folders not yet
        ready.  Returns the batch compacted to (None when nothing ran)."""
        upto = self.ledger.last_committed()
        if upto is None:
            return None
        ready = self.ledger.read("workunits", WORKUNIT_SCHEMA, before=upto + 1).select("folder")

        def fold_folders(df: DataFrame) -> DataFrame:
            return df.groupBy("folder", "container_id", "bucket").agg(
                F.min("first_marker_at").alias("first_marker_at"), F.min("first_file_at").alias("first_file_at")
            )

        def drop_consumed(df: DataFrame) -> DataFrame:
            return df.join(ready, "folder", "left_anti").dropDuplicates(["event_id"])

        self.ledger.compact("folders", FOLDER_SCHEMA, upto, fold_folders, ["bucket"])
        self.ledger.compact("pending", PENDING_SCHEMA, upto, drop_consumed, ["bucket"])
        return upto

    # -- running and reading ---------------------------------------------
    def run(self, events_path: str, max_files_per_trigger: int | None = None) -> None:
        """Consume every file event now available at ``events_path``, at most
        ``max_files_per_trigger`` new files per micro-batch when given."""
        events = stream_table(self.spark, events_path, max_files_per_trigger)
        run_until_caught_up(events.writeStream.foreachBatch(self.process_batch), f"{self.state_dir}/checkpoint")

    def ingested(self) -> DataFrame:
        """Every ingested file with its workunit, pass and event."""
        return self._ingested()

    def workunits(self) -> DataFrame:
        """One workunit per ready folder: ``(workunit_id, folder, container_id, ready_at)``."""
        return self._workunits()

    def pending(self) -> DataFrame:
        """Files held for folders that are not ready yet."""
        held = self.ledger.read("pending", PENDING_SCHEMA).drop("batch_id", "bucket").dropDuplicates(["event_id"])
        return held.join(self.workunits().select("folder"), "folder", "left_anti")


def ingest_instrument_runs(
    spark: SparkSession,
    events_path: str,
    state_dir: str,
    resources: DataFrame,
    workunits: DataFrame,
    marker: str = RUN_MARKER,
) -> DataFrame:
    """Run the ingestion stream over ``events_path`` against the catalog's
    ``resources`` and ``workunits``; one row per ingested file:
    ``(folder, name, checksum, size, mtime, container_id)``."""
    held = resources.select("container_id", F.col("filechecksum").alias("checksum"))
    last = workunits.agg(F.max("id")).first()[0]
    job = InstrumentRunIngest(spark, state_dir, held, int(last) if last is not None else 0, marker)
    job.run(events_path)
    return job.ingested().select(*RESULT_COLUMNS)
