"""Event time parsing and date keys."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcoflow.functions.text import _col, substr


def parse_compact_time(c: Column | str) -> Column:
    """``yyyyMMddHHmmss`` text to a zone-free timestamp, NULL unless it is a real time.

    Only exactly fourteen digits are read; impossible dates (day 31 of a
    30-day month), a 60th second, dashed forms, blanks and NULL give NULL.
    Building the value from its parts keeps the wall time, with no shift for
    daylight saving in the session zone.
    """
    c = _col(c)

    def part(pos: int, n: int) -> Column:
        return substr(c, pos, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2))
    return F.when(c.rlike("^[0-9]{14}$") & (part(13, 2) < 60) & (part(11, 2) < 60), ts)


def wall_seconds(ts: Column | str) -> Column:
    """Seconds of a zone-free timestamp's wall time since 1970; differences ignore daylight saving."""
    ts = _col(ts)
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + clock


def period_key(d: Column | str) -> Column:
    """A date as ``yyyyMMdd`` text; NULL stays NULL."""
    return F.date_format(_col(d), "yyyyMMdd")


def slice_payment_time(c: Column | str) -> tuple[Column, Column]:
    """Date (characters 1-10) and time of day (characters 12-19) of a payment timestamp text."""
    return substr(c, 1, 10), substr(c, 12, 8)


def in_previous_month(d: Column | str, run_date: _dt.date) -> Column:
    """True when the date lies from the first to the last day of the month before ``run_date``."""
    first_this = run_date.replace(day=1)
    last_prev = first_this - _dt.timedelta(days=1)
    first_prev = last_prev.replace(day=1)
    return _col(d).between(F.lit(first_prev), F.lit(last_prev))
