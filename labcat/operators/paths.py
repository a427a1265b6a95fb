"""Resource path operators: storage locations, run-path parsing, path rules, globs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.functions.text import file_name, join_path, strip_leading_slashes
from labcat.functions.util import as_col

# Instrument run-path convention:
#   <prefix><container digits>/<technology letters>/<APPLICATION_n>/<user>_<yyyymmdd>_<label>/<file>
RUN_PATH_TAIL = r"([0-9]+)/([A-Za-z]+)/([A-Z0-9_]*_[0-9]+)/[a-z]+_[0-9]{8}_[A-Za-z0-9_]+/[^/]*\z"

# A sample id encoded in a raw or zip file name under a Proteomics or
# Metabolomics instrument folder ending _1 to _9.
SAMPLE_IN_PATH = (
    r"p[0-9]+/(?:Proteomics|Metabolomics)/[A-Z]+_[1-9]/.*_[0-9]{3}(?:_C[0-9]+)?_S([0-9]{6,})_.*\.(?:raw|zip)\z"
)

# Application names usable as path rules: upper-case letters, '_', digits.
RULE_APPLICATION_NAME = r"^[A-Z]+_[0-9]+\z"


def with_resource_paths(resources: DataFrame, storages: DataFrame) -> DataFrame:
    """Add ``relative_path``, ``absolute_path``, ``filename``, ``scp_prefix``
    and the storage's ``host`` and ``protocol`` (``storages`` is small)."""
    s = storages.select(
        F.col("id").alias("_sid"),
        F.col("host").alias("_host"),
        F.col("basepath").alias("_basepath"),
        F.col("protocol").alias("_protocol"),
        F.col("access_url").alias("_access_url"),
    )
    joined = resources.join(s, resources["storage_id"] == s["_sid"], "left")
    return joined.select(
        *resources.columns,
        strip_leading_slashes("relativepath").alias("relative_path"),
        F.when(F.col("_sid").isNotNull(), join_path(F.col("_basepath"), F.col("relativepath"))).alias("absolute_path"),
        file_name(strip_leading_slashes("relativepath")).alias("filename"),
        F.when(F.col("_protocol") == "scp", F.concat(F.col("_host"), F.lit(":"), F.col("_basepath"))).alias(
            "scp_prefix"
        ),
        F.col("_sid").isNotNull().alias("_storage_found"),
        F.col("_host").alias("storage_host"),
        F.col("_protocol").alias("storage_protocol"),
        F.col("_access_url").alias("storage_access_url"),
    )


def fetch_locations(with_paths: DataFrame) -> DataFrame:
    """From ``with_resource_paths`` output: ``kind`` (ssh for scp and file
    storages, http for https), ``host``/``path`` for ssh, ``url`` for http,
    and ``error`` (``no_storage``, ``no_access``) with the rest null."""
    protocol = F.col("storage_protocol")
    error = F.when(~F.col("_storage_found"), F.lit("no_storage")).when(
        (protocol == "https") & F.col("storage_access_url").isNull(), F.lit("no_access")
    )
    ssh = protocol.isin("scp", "file")
    ok = error.isNull()
    return with_paths.select(
        "id",
        F.when(ok & ssh, F.lit("ssh")).when(ok & (protocol == "https"), F.lit("http")).alias("kind"),
        F.when(ok & ssh, F.col("storage_host")).alias("host"),
        F.when(ok & ssh, F.col("absolute_path")).alias("path"),
        F.when(ok & (protocol == "https"), join_path(F.col("storage_access_url"), F.col("relativepath"))).alias("url"),
        error.alias("error"),
    )


def parse_run_path(path, prefix: str = "p") -> dict[str, Column]:
    """Columns parsed from a path by the run-path convention; all null (and
    ``ok`` false) when it does not match in full."""
    c = as_col(path)
    pattern = "^" + re.escape(prefix) + RUN_PATH_TAIL
    ok = c.rlike(pattern)

    def part(i):
        return F.when(ok, F.regexp_extract(c, pattern, i))

    return {
        "container_id": part(1).try_cast("bigint"),
        "technology": part(2),
        "application_name": part(3),
        "ok": F.coalesce(ok, F.lit(False)),
    }


def sample_id_from_path(path) -> Column:
    c = as_col(path)
    return F.when(c.rlike(SAMPLE_IN_PATH), F.regexp_extract(c, SAMPLE_IN_PATH, 1).try_cast("bigint"))


def leading_container(path) -> Column:
    digits = F.regexp_extract(as_col(path), r"^p([0-9]+)/", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def classify_paths(resources: DataFrame, applications: DataFrame, path_col: str = "relativepath") -> DataFrame:
    """Assign each path the first application rule it matches.

    A rule is an application named like ``NAME_n``; it matches when
    ``/NAME_n/`` occurs in the path, i.e. when some segment between two
    slashes equals the name.  So the rules are an equi-join of interior path
    segments with application names, and "first rule" is the lowest id.
    ``applications`` is the small fixed table (broadcast by the caller).
    """
    rules = applications.where(F.col("name").rlike(RULE_APPLICATION_NAME)).select(
        F.col("name").alias("_segment"), F.col("id").alias("_rule_id")
    )
    parts = F.split(F.col(path_col), "/", -1)
    interior = F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))
    base = resources.select(
        "id",
        leading_container(path_col).alias("container_id"),
        sample_id_from_path(path_col).alias("sample_id"),
        F.explode_outer(F.array_distinct(interior)).alias("_segment"),
    )
    matched = base.join(rules, "_segment", "left")
    out = matched.groupBy("id", "container_id", "sample_id").agg(F.min("_rule_id").alias("application_id"))
    return out.select(
        "id",
        "application_id",
        "container_id",
        "sample_id",
        F.when(F.col("application_id").isNull(), F.lit("no_application")).alias("reason"),
    )


def glob_to_regex(pattern: str) -> str:
    """Translate a glob to a Java regex body: ``*`` any run (``/`` included),
    ``?`` one character, ``[...]`` a class (``[!...]`` negated), the rest literal."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 2 if pattern[i + 1 : i + 2] in ("!", "]") else i + 1)
            if end == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append(f"[{body}]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def glob_predicate(path, patterns: Sequence[str]) -> Column:
    """True when the whole path matches any of ``patterns``."""
    if not patterns:
        return F.lit(False)
    body = "|".join(f"(?:{glob_to_regex(p)})" for p in patterns)
    return as_col(path).rlike(f"(?s)^(?:{body})\\z")


def filter_globs(df: DataFrame, column: str, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` matches some include glob (every row when there
    are none) and no exclude glob; one ``rlike`` each, no Python."""
    keep = F.lit(True) if not include else glob_predicate(column, include)
    if exclude:
        keep = keep & ~glob_predicate(column, exclude)
    return df.where(keep)
