"""Text helpers: substrings, trimming, prefixes and small derived identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service-filter prefixes that select a product lookup route.
SERVICE_PREFIXES = ["1_", "2_", "3_", "5_"]

_TO_END = 1 << 30


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substr(c: Column | str, pos: int, length: Column | int | None = None) -> Column:
    """1-based substring; ``''`` when the length is zero or less or the start is past the end.

    ``length=None`` runs to the end of the text.  NULL text gives NULL.
    """
    if length is None:
        length = _TO_END
    return F.substring(_col(c), F.lit(pos), length if isinstance(length, Column) else F.lit(length))


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character (only) from both ends; tabs and other white space stay."""
    return F.trim(_col(c))


def clean_code(c: Column | str, upper: bool = True) -> Column:
    """Trim spaces and fold case, for codes compared case-insensitively."""
    t = trim_spaces(c)
    return F.upper(t) if upper else t


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def strip_leading_zeros(c: Column) -> Column:
    return F.regexp_replace(c, "^0+", "")


def strip_one_zero(c: Column) -> Column:
    return F.regexp_replace(c, "^0", "")


def has_prefix(c: Column | str, prefix: str) -> Column:
    """Literal prefix test (no LIKE wildcards); NULL text gives false."""
    return F.coalesce(_col(c).startswith(prefix), F.lit(False))


def service_prefix(c: Column | str) -> Column:
    """The first two characters when they are a known service prefix, else NULL."""
    p = substr(c, 1, 2)
    return F.when(p.isin(SERVICE_PREFIXES), p)


def prefix_before(c: Column | str, sep: str = "#") -> Column:
    """Text before the first ``sep``; ``''`` when there is none; NULL stays NULL."""
    c = _col(c)
    return F.substring(c, F.lit(1), F.instr(c, sep) - 1)


def split_network_code(c: Column | str) -> tuple[Column, Column]:
    """Country code (characters 1-3) and network code (characters 5 to the end)."""
    return substr(c, 1, 3), substr(c, 5)


def activity_id(ts: Column | str, event_id: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss-<event_id>``; NULL when either part is NULL."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("-"), _col(event_id))
