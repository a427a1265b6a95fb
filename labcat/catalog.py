"""Access to the catalog tables of one catalog folder.

Each entity type is one Parquet table named after it (``workunits``,
``resources``, ...).  Reads are lazy, so column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Entity tables of a catalog folder.  Small fixed tables keep their size as the
# catalog grows; the others grow with it.
SMALL_TABLES = ("storages", "applications", "app_users")
ENTITY_TABLES = (
    "storages",
    "applications",
    "app_users",
    "containers",
    "samples",
    "workunits",
    "wu_parameters",
    "resources",
    "datasets",
    "file_events",
    "job_queue",
    "entity_links",
    "multiplex_kits",
    "creation_requests",
)


class Catalog:
    """Lazily opened catalog tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in ENTITY_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def dimension(self, name: str) -> DataFrame:
        """A small fixed table; Spark broadcasts it while its size is under the session's threshold."""
        return self.table(name)
