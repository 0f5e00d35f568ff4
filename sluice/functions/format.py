"""Rendering rows as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def sensor_line(id_: Column | str = "id", ts: Column | str = "ts", vc: Column | str = "vc",
                label: str | None = None) -> Column:
    """``id,ts,vc`` with decimal numbers and the word ``null`` for a missing field;
    with a label, ``label> id,ts,vc``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (id_, ts, vc)]
    line = F.concat_ws(",", *[_text(c) for c in cols])
    if label is not None:
        line = F.concat(F.lit(label + "> "), line)
    return line


def utc_millis_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` (session time zone, UTC in this library)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
