"""Catalog links: split pasted URLs into instance, entity type and id.

A canonical catalog link is ``<scheme>://<host>[:port]/<root>/<type>/show.html?id=<n>``.
Users paste variants (host case, default ports, extra parameters,
fragments, repeated ids); those normalise.  Links that break a rule are
rejected with the first failing check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labcat.functions.text import strip_ws
from labcat.functions.util import as_col

# scheme :// authority path [?query] [#fragment]
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?\z"
# /<root>/<type>/show.html
PATH_PATTERN = r"^/([^/]+)/([^/]+)/show\.html\z"
# Reasons, in the order the checks run.
REASONS = ("scheme", "credentials", "path", "type", "id")


def canonical_link_columns(url) -> dict[str, Column]:
    """Columns ``instance``, ``entity_type``, ``entity_id``, ``uri`` and
    ``reason`` for a URL column.  Accepted links have ``reason`` null; for
    rejected ones every other column is null."""
    text = strip_ws(url)
    parsed = text.rlike(URL_PATTERN)

    def part(i):
        return F.when(parsed, F.regexp_extract(text, URL_PATTERN, i))

    scheme = F.lower(part(1))
    authority = part(2)
    path = part(3)
    query = F.when(parsed, F.regexp_extract(text, URL_PATTERN, 4))
    has_credentials = authority.contains("@")
    host_port = F.substring_index(authority, "@", -1)
    port = F.regexp_extract(host_port, r":([0-9]*)\z", 1)
    host = F.lower(F.regexp_replace(host_port, r":[0-9]*\z", ""))
    scheme_ok = (scheme == "https") | ((scheme == "http") & (host == "localhost"))
    path_ok = path.rlike(PATH_PATTERN)
    root = F.regexp_extract(path, PATH_PATTERN, 1)
    entity_type = F.regexp_extract(path, PATH_PATTERN, 2)
    type_ok = entity_type.rlike(r"^[a-z]+\z")

    params = F.split(query, "&", -1)
    id_values = F.transform(
        F.filter(params, lambda p: p.rlike(r"^id(=|\z)")),
        lambda p: F.regexp_extract(p, r"^id=?(.*)\z", 1),
    )
    ids = F.transform(id_values, lambda v: F.when(v.rlike(r"^[0-9]+\z"), v.try_cast("bigint")))
    distinct_ids = F.array_distinct(ids)
    id_ok = (
        (F.size(ids) > 0)
        & F.forall(ids, lambda v: v.isNotNull() & (v > 0))
        & (F.size(distinct_ids) == 1)
    )
    reason = (
        F.when(~F.coalesce(scheme_ok, F.lit(False)), F.lit("scheme"))
        .when(has_credentials, F.lit("credentials"))
        .when(~path_ok, F.lit("path"))
        .when(~type_ok, F.lit("type"))
        .when(~F.coalesce(id_ok, F.lit(False)), F.lit("id"))
    )
    default_port = F.when(scheme == "https", F.lit("443")).when(scheme == "http", F.lit("80"))
    keep_port = (port != "") & (port != default_port)
    instance = F.concat(
        scheme, F.lit("://"), host, F.when(keep_port, F.concat(F.lit(":"), port)).otherwise(F.lit("")), F.lit("/"), root
    )
    ok = reason.isNull()
    entity_id = distinct_ids.getItem(0)
    return {
        "instance": F.when(ok, instance),
        "entity_type": F.when(ok, entity_type),
        "entity_id": F.when(ok, entity_id),
        "uri": F.when(
            ok, F.concat(instance, F.lit("/"), entity_type, F.lit("/show.html?id="), entity_id.cast("string"))
        ),
        "reason": reason,
    }


def canonicalize_links(df, url_col: str = "url", id_col: str = "id"):
    cols = canonical_link_columns(as_col(url_col))
    return df.select(id_col, *[c.alias(n) for n, c in cols.items()])
