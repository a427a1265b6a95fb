"""Streaming jobs over the file-event feed of instrument folders.

Each job reads ``file_events`` as a Structured Streaming source, runs until
it has caught up with every event available now, and returns its result
table.  State (checkpoint and ledger) lives under ``state_dir``; by default a
fresh folder under the session's shared checkpoint folder, so each call
consumes the feed from the start.  Passing the same ``state_dir`` again
continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labcat.catalog import Catalog
from labcat.plans.sqlparts import container_from_folder_sql
from labcat.session import scratch_path
from labcat.streaming import ingest, ready, register_once

# Reporting moment and recency of the complete-run report.
READY_AS_OF = "2025-07-01T00:00:00Z"
READY_RECENCY_DAYS = 7


def ready_runs(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run folders complete at the reporting moment: a marker, at least one
    other file, and the newest other file modified in the week before."""
    cat = Catalog(spark, base_dir)
    state_dir = state_dir or scratch_path(spark, "ready-runs")
    return ready.ready_runs(spark, cat.path("file_events"), state_dir, READY_AS_OF, READY_RECENCY_DAYS)


READY_RUNS_SQL = """
WITH f AS (
  SELECT folder, bool_or(name = '.done') AS has_marker,
         max(mtime) FILTER (WHERE name <> '.done') AS newest_mtime,
         count(DISTINCT name) FILTER (WHERE name <> '.done') AS n_files
  FROM file_events GROUP BY folder
)
SELECT folder, newest_mtime, n_files FROM f
WHERE has_marker AND n_files > 0
  AND newest_mtime >= TIMESTAMPTZ '2025-06-24 00:00:00+00' AND newest_mtime <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def register_paths_once(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Raw-file paths registered once each, from their first checksummed event."""
    cat = Catalog(spark, base_dir)
    state_dir = state_dir or scratch_path(spark, "register-paths")
    return register_once.register_paths_once(spark, cat.path("file_events"), state_dir, ".raw")


REGISTER_PATHS_ONCE_SQL = """
SELECT folder || '/' || name AS path, event_id AS first_event_id, checksum, size, observed_at AS registered_at
FROM file_events WHERE ends_with(name, '.raw') AND checksum IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder || '/' || name ORDER BY observed_at, event_id) = 1
"""


def ingest_instrument_runs(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Files ingested from completed run folders: the whole folder on the
    first pass, then only content new to the container."""
    cat = Catalog(spark, base_dir)
    state_dir = state_dir or scratch_path(spark, "ingest-runs")
    return ingest.ingest_instrument_runs(spark, cat.path("file_events"), state_dir, cat.resources, cat.workunits)


INGEST_INSTRUMENT_RUNS_SQL = f"""
WITH e AS (
  SELECT * FROM (
    SELECT *, {container_from_folder_sql('folder')} AS container_id,
           row_number() OVER (PARTITION BY event_id) AS copy
    FROM file_events
  ) WHERE copy = 1 AND container_id IS NOT NULL
),
r AS (
  SELECT folder, greatest(min(observed_at) FILTER (WHERE name = '.done'),
                          min(observed_at) FILTER (WHERE name <> '.done')) AS ready_at
  FROM e GROUP BY folder
  HAVING count(*) FILTER (WHERE name = '.done') > 0 AND count(*) FILTER (WHERE name <> '.done') > 0
),
fp AS (
  SELECT * FROM (
    SELECT e.*, r.ready_at,
           row_number() OVER (PARTITION BY e.folder, e.name ORDER BY e.mtime DESC, e.event_id DESC) AS rn
    FROM e JOIN r USING (folder)
    WHERE e.name <> '.done' AND e.observed_at <= r.ready_at
  ) WHERE rn = 1
),
later AS (
  SELECT e.* FROM e JOIN r USING (folder) WHERE e.name <> '.done' AND e.observed_at > r.ready_at
),
kept AS (
  SELECT * FROM later l
  WHERE l.checksum IS NULL OR (
    NOT EXISTS (SELECT 1 FROM resources x WHERE x.container_id = l.container_id AND x.filechecksum = l.checksum)
    AND NOT EXISTS (SELECT 1 FROM fp WHERE fp.container_id = l.container_id AND fp.checksum = l.checksum
                    AND fp.ready_at <= l.observed_at)
    AND NOT EXISTS (SELECT 1 FROM later m WHERE m.container_id = l.container_id AND m.checksum = l.checksum
                    AND (m.observed_at, m.event_id) < (l.observed_at, l.event_id))
  )
)
SELECT folder, name, checksum, size, mtime, container_id FROM fp
UNION ALL
SELECT folder, name, checksum, size, mtime, container_id FROM kept
"""
