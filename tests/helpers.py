"""Result comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import decimal

_Q = decimal.Decimal("0.0001")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(_Q)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(actual, expected, label=""):
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum((e - a).values())} expected rows missing {missing}; {sum((a - e).values())} unexpected {extra}")
