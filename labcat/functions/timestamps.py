"""Audit timestamps: the ISO text the catalog server sends, and cut-offs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from labcat.functions.text import strip_ws
from labcat.functions.util import as_col

# Accepted creation-time text: date, a space or 'T', time, optional fraction,
# optional trailing 'Z'.  Every form is UTC.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def parse_catalog_time(c) -> Column:
    """Parse catalog time text to a UTC timestamp; null when it does not parse.

    The shape is checked with an anchored pattern first, so looser forms that
    a plain cast would accept (a bare date, other zones) are rejected, and an
    impossible date such as February 30th gives null instead of an error.
    """
    text = strip_ws(c)
    canonical = F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", "")
    return F.when(text.rlike(ISO_TIME_PATTERN), F.concat(canonical, F.lit("+00:00")).try_cast("timestamp"))


def format_utc(c) -> Column:
    """``YYYY-MM-DD hh:mm:ss`` text of a timestamp in UTC, fraction dropped, in any session."""
    return F.date_format(F.to_utc_timestamp(as_col(c), F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(as_col(c))


def utc_moment(as_of: str | datetime) -> datetime:
    """A fixed reporting moment as an aware UTC datetime."""
    if isinstance(as_of, datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(as_of.replace("Z", "+00:00")).astimezone(timezone.utc)


def time_window(as_of: str | datetime, days: float) -> tuple[Column, Column]:
    """``[as_of - days, as_of)`` as two timestamp literals."""
    end = utc_moment(as_of)
    start = end - timedelta(days=days)
    return F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")


def within_last_days(c, as_of: str | datetime, days: float) -> Column:
    """True when the timestamp lies in ``[as_of - days, as_of)``."""
    start, end = time_window(as_of, days)
    col = as_col(c)
    return (col >= start) & (col < end)
