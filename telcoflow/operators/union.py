"""Bag and set unions of frames with a common layout."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union, matching columns by name."""
    return functools.reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Union, then whole-row distinct."""
    return union_all(frames).distinct()
