"""Text, name and path expressions used across catalog jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labcat.functions.util import as_col

# Characters allowed unchanged in a path-safe name; every run of anything else
# becomes a single underscore.
SAFE_NAME_DISALLOWED = r"[^A-Za-z0-9_-]+"


# Leading or trailing white space, Unicode spaces included.
EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


def strip_ws(c) -> Column:
    """Text with white space removed from both ends (tabs, line ends and
    Unicode spaces too, not only the blank that ``trim`` removes)."""
    return F.regexp_replace(as_col(c), EDGE_WHITESPACE, "")


def norm_status(c) -> Column:
    """Status text trimmed and upper-cased (``' available'`` -> ``AVAILABLE``)."""
    return F.upper(strip_ws(c))


def safe_name(c) -> Column:
    """Replace each run of characters other than ASCII letters, digits, ``_``
    and ``-`` by one ``_``.  Idempotent."""
    return F.regexp_replace(as_col(c), SAFE_NAME_DISALLOWED, "_")


def technology_folder(technologies) -> Column:
    """Folder name of an application's technologies: the first entry by code
    point, made safe; null for an empty or null list."""
    return safe_name(F.array_min(as_col(technologies)))


def strip_leading_slashes(c) -> Column:
    return F.regexp_replace(as_col(c), r"^/+", "")


def strip_trailing_slashes(c) -> Column:
    return F.regexp_replace(as_col(c), r"/+$", "")


def file_name(c) -> Column:
    """The part after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(as_col(c), "/", -1)


def join_path(base, relative) -> Column:
    """``base`` without trailing slashes, ``/``, ``relative`` without leading ones."""
    return F.concat(strip_trailing_slashes(base), F.lit("/"), strip_leading_slashes(relative))


def container_from_folder(c) -> Column:
    """Container id from the digits after a leading ``p`` (``p3000/...``), else null."""
    digits = F.regexp_extract(as_col(c), r"^p([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_integer_text(c) -> Column:
    """True when the text is an optional ``-`` followed by ASCII digits only."""
    return as_col(c).rlike(r"^-?[0-9]+\z")


def normalize_sequence(c) -> Column:
    """Sequence text split on carriage returns, each part trimmed, joined by LF."""
    parts = F.split(as_col(c), "\r", -1)
    return F.array_join(F.transform(parts, strip_ws), "\n")
