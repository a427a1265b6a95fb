"""Allow and block addresses by host and path, as a sort-merge range join.

A rule for a host and a path prefix is an interval of sorted keys: the host's
labels reversed, then the path.  A sweep over the interval borders keeps a stack
of open rules and notes which one is active from each border on.  Addresses are
sorted among the borders and take the last one before them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RULE_TYPE = "array<struct<verdict string, host string, path string>>"


def address_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, UPPER.lower())


def address_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels, then the path, in bytes; a slash can't occur in a host."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def active_rules(docs: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """The borders of all rule intervals with the rule that holds from there on.

    Rules are (verdict, host, path).  Only rules of one host can nest, so each
    host's borders are swept on their own, in key order, with a stack.
    """
    listed = F.from_json(F.lit(json.dumps([dict(zip(("verdict", "host", "path"), r, strict=True)) for r in rules])), RULE_TYPE)
    table = docs.sparkSession.range(1).select(F.inline(listed))
    rule = F.struct("verdict", F.concat("host", "path").alias("rule"))
    start = _key(F.col("host"), F.col("path"))
    # No text holds the byte FF, so this end sorts behind every key with the prefix.
    borders = F.array(
        F.struct(start.alias("key"), F.lit(False).alias("closes"), rule.alias("rule")),
        F.struct(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(True).alias("closes"), rule.alias("rule")),
    )
    by_host = table.select("host", F.explode(borders).alias("border")).groupBy("host").agg(
        F.array_sort(F.collect_list("border")).alias("borders")
    )
    rule_type = "struct<verdict:string,rule:string>"
    empty = F.struct(
        F.array().cast(f"array<{rule_type}>").alias("stack"),
        F.array().cast(f"array<struct<key:binary,active:{rule_type}>>").alias("out"),
    )

    def sweep(state: Column, border: Column) -> Column:
        opened = F.concat(state["stack"], F.array(border["rule"]))
        closed = F.slice(state["stack"], F.lit(1), F.size(state["stack"]) - 1)
        stack = F.when(border["closes"], closed).otherwise(opened)
        top = F.when(F.size(stack) > 0, F.element_at(stack, -1))
        entry = F.struct(border["key"].alias("key"), top.alias("active"))
        return F.struct(stack.alias("stack"), F.concat(state["out"], F.array(entry)).alias("out"))

    # Both branches of the slice are evaluated on closing borders only, where the stack is not empty.
    swept = F.aggregate("borders", empty, sweep, lambda state: state["out"])
    return by_host.select("host", F.inline(swept))


def judge_addresses(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    url_col: str = "url",
    default: str = "allow",
    rows_per_group: int = 200_000,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule (verdict, host, path) fits its host and all subdomains where the
    address's path starts with the rule's; the longest one wins.  Without a
    fitting rule ``rule`` is null and ``verdict`` is ``default``.  Null addresses
    and those without ``://`` have an empty host and path.  Existing columns of
    the four names are replaced; repeated rows stay.
    """
    pages = pages.withColumns({"host": address_host(F.col(url_col)), "path": address_path(F.col(url_col))})
    pages = pages.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    # Groups hold a share of all addresses whatever their host, so a popular host is spread too.
    groups = max(32, math.ceil(pages.count() / rows_per_group))
    borders = active_rules(pages, rules)
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    asked = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(above).alias("domain"))
        .join(borders.select(F.col("host").alias("domain")).distinct(), "domain", "left_semi")
        .select(
            F.pmod(F.xxhash64("host", "path"), F.lit(groups)).alias("part"),
            _key(F.col("domain"), F.col("path")).alias("key"),
            F.lit(None).cast("struct<active:struct<verdict:string,rule:string>>").alias("border"),
            "host",
            "path",
        )
    )
    spread = borders.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
        "key",
        F.struct("active").alias("border"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"),
    )
    order = Window.partitionBy("part").orderBy("key", F.col("border").isNull())
    active = F.last("border", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))["active"]
    found = (
        asked.union(spread)
        .withColumn("active", active)
        .where("host IS NOT NULL AND active IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max_by("active", F.struct(F.length("active.rule"), "active.rule")).alias("_best_rule"))
    )
    return (
        pages.drop("rule", "verdict")
        .join(found, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best_rule.rule"), "verdict": F.coalesce("_best_rule.verdict", F.lit(default))})
        .drop("_best_rule")
    )
