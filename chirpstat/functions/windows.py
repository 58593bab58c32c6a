"""Tumbling time windows aligned to the UTC epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration(seconds: int) -> str:
    """Window duration string for ``window()``."""
    if seconds <= 0:
        raise ValueError("window size must be positive")
    return f"{int(seconds)} seconds"


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``[start, start + size)`` window holding ``ts``.

    Built on ``window()``, so a streaming aggregation on it can use an event
    time watermark to close and evict windows.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, duration(seconds)).start


def window_of(ts: Column | str, seconds: int) -> Column:
    """The ``window`` struct holding ``ts``; group on it (not on its start) so a
    streaming aggregation can close windows with a watermark."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.window(t, duration(seconds))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp (windows start on whole seconds)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(t)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))
