"""Custom attributes of samples: stored lists of names and values, and maps of them."""

from __future__ import annotations

from pyspark.sql import functions as F


def attribute_map(entries) -> F.Column:
    """A name-value list as a map where the last repeat of a name wins
    (entries with a null name are skipped)."""
    named = F.filter(entries, lambda e: e.getField("name").isNotNull())
    flipped = F.reverse(named)
    names = F.transform(flipped, lambda e: e.getField("name"))
    first_of_name = F.filter(
        F.transform(flipped, lambda e, i: F.struct(e.alias("e"), i.alias("i"))),
        lambda x: F.array_position(names, x.getField("e").getField("name")) == x.getField("i") + 1,
    )
    return F.map_from_entries(
        F.transform(
            first_of_name,
            lambda x: F.struct(
                x.getField("e").getField("name").alias("key"), x.getField("e").getField("value").alias("value")
            ),
        )
    )


def attribute_list(attributes) -> F.Column:
    """A map of attributes as the name-value list that samples store."""
    return F.transform(
        F.map_entries(attributes), lambda e: F.struct(e.getField("key").alias("name"), e.getField("value").alias("value"))
    )
