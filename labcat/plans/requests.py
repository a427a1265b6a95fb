"""Jobs over barcode kits and over the server's answers to creation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcat.catalog import Catalog
from labcat.operators import kits, writes


def enabled_barcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The barcodes of every kit that are in use, in the kit's order."""
    return kits.enabled_barcodes(Catalog(spark, base_dir).multiplex_kits)


ENABLED_BARCODES_SQL = """
SELECT kit_id, CAST(pos AS INTEGER) AS pos, m.id AS member_id, m.name, m.sequence, m.reversesequence,
       m.reversecomplementsequence, m.type
FROM (SELECT id AS kit_id, unnest(multiplexid) AS m, generate_subscripts(multiplexid, 1) AS pos FROM multiplex_kits)
WHERE m.enabled = 'true'
"""


def write_report_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every single write made for a creation request as a success or an error,
    with the id that it saved or deleted."""
    reports = Catalog(spark, base_dir).creation_requests.select(
        F.col("id").alias("request_id"), F.posexplode("reports").alias("_p", "_r")
    ).select("request_id", (F.col("_p") + 1).alias("pos"), "_r.*")
    split = writes.split_write_reports(reports, saved_col="entity_id")
    return split.select("request_id", "pos", "operation", "endpoint", "outcome", "entity_id", "deleted_id", "error")


WRITE_REPORT_OUTCOMES_SQL = r"""
WITH r AS (
  SELECT request_id, CAST(pos AS INTEGER) AS pos, unnest(r), coalesce(r.errorreport, '') <> '' AS failed,
         TRY_CAST(regexp_extract(coalesce(r.deletionreport, ''), '^\w+ ([0-9]+) removed successfully\.', 1) AS BIGINT) AS removed
  FROM (SELECT id AS request_id, unnest(reports) AS r, generate_subscripts(reports, 1) AS pos FROM creation_requests)
)
SELECT request_id, pos, operation, endpoint,
       CASE WHEN NOT failed AND (removed IS NOT NULL OR entity_id IS NOT NULL) THEN 'success' ELSE 'error' END AS outcome,
       entity_id, CASE WHEN NOT failed THEN removed END AS deleted_id,
       CASE WHEN failed THEN errorreport WHEN removed IS NULL AND entity_id IS NULL THEN deletionreport END AS error
FROM r
"""
