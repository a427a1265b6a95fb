"""Column expressions for catalog data (pure, JVM-side, codegen friendly)."""

from labcat.functions.text import (
    container_from_folder,
    file_name,
    is_integer_text,
    join_path,
    norm_status,
    normalize_sequence,
    safe_name,
    strip_leading_slashes,
    strip_trailing_slashes,
    strip_ws,
    technology_folder,
)
from labcat.functions.timestamps import (
    epoch_seconds,
    format_utc,
    parse_catalog_time,
    time_window,
    utc_moment,
    within_last_days,
)
from labcat.functions.util import as_col, quote

__all__ = [
    "as_col",
    "container_from_folder",
    "epoch_seconds",
    "file_name",
    "format_utc",
    "is_integer_text",
    "join_path",
    "norm_status",
    "normalize_sequence",
    "parse_catalog_time",
    "quote",
    "safe_name",
    "strip_leading_slashes",
    "strip_trailing_slashes",
    "strip_ws",
    "technology_folder",
    "time_window",
    "utc_moment",
    "within_last_days",
]
