"""Epoch-aligned time buckets on integer seconds and on timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aligned_start(value: Column | str, size: int) -> Column:
    """Start of the ``size``-wide bucket holding ``value``: ``value - pmod(value, size)``.

    Works for negative values too (floor, not truncation)."""
    v = _col(value)
    return v - F.pmod(v, F.lit(size).cast("bigint"))
