"""Text to number conversions that give NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcoflow.functions.text import _col
from telcoflow.layouts import MONEY


def to_money(c: Column | str) -> Column:
    """decimal(20,4) of the text with surrounding spaces ignored; NULL when not a number."""
    return F.trim(_col(c)).try_cast(MONEY)


def whole_number(c: Column | str) -> Column:
    """bigint of digits with an optional sign, surrounding spaces ignored; anything else is 0."""
    text = F.trim(_col(c))
    return F.coalesce(F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")), F.lit(0))


def to_long(c: Column | str) -> Column:
    """bigint of the text with surrounding spaces ignored; NULL when not an integer in range."""
    return F.trim(_col(c)).try_cast("bigint")
