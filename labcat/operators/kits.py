"""Multiplex kits: the barcodes (members) a kit lists, in list order.

Each member holds its name, sequence, reverse sequence, reverse complement,
type and an ``enabled`` flag as text.  Only members whose flag is exactly
``true`` are in use; one that no longer exists keeps only its id and has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BARCODE_FIELDS = ("name", "sequence", "reversesequence", "reversecomplementsequence", "type")


def enabled_barcodes(kits: DataFrame, list_col: str = "multiplexid") -> DataFrame:
    """``(kit_id, pos, member_id, name, sequence, reversesequence,
    reversecomplementsequence, type)`` for each enabled member of each kit;
    ``pos`` is the 1-based place in the kit's list, and repeats stay."""
    listed = kits.select(F.col("id").alias("kit_id"), F.posexplode(list_col).alias("_p", "_m")).where("_m.enabled = 'true'")
    return listed.select(
        "kit_id", (F.col("_p") + 1).alias("pos"), F.col("_m.id").alias("member_id"), *[f"_m.{c}" for c in BARCODE_FIELDS]
    )
