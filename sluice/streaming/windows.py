"""Windowed aggregates on streams with Spark's own watermarks.

These are the live-stream forms of the window operators: ``withWatermark`` on
the time column, ``window`` or ``session_window`` in the grouping, ``append``
output, so each window is emitted once when the watermark passes its end and
its state is then dropped.  Spark advances the watermark once per micro-batch
(the largest event time seen minus the delay), so a row is dropped as late only
against the watermark of earlier micro-batches; the batch operators of
:mod:`sluice.operators.event_time` apply the same rule row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_window_counts_stream(readings: DataFrame, size_s: int = 5, delay_s: int = 0, key: str = "id",
                               ts: str = "ts") -> DataFrame:
    """Rows per key and tumbling event-time window (event time from epoch seconds).
    Returns ``id, window_start, cnt`` with ``window_start`` in epoch seconds."""
    rows = (readings.where(F.col(ts).isNotNull())
            .withColumn("_event_time", F.timestamp_seconds(F.col(ts)))
            .withWatermark("_event_time", f"{int(delay_s)} seconds"))
    return (rows.groupBy(key, F.window("_event_time", f"{int(size_s)} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.unix_seconds(F.col("w.start")).alias("window_start"), "cnt"))


def proc_window_counts_stream(rows: DataFrame, size_s: float = 5, slide_s: float | None = None,
                              delay_s: float = 0, key: str = "id", time: str = "proc_time") -> DataFrame:
    """Rows per key and processing-time window (tumbling, or sliding with ``slide_s``):
    ``id, window_start, window_end, cnt``."""
    w = (F.window(F.col(time), f"{size_s} seconds") if slide_s is None
         else F.window(F.col(time), f"{size_s} seconds", f"{slide_s} seconds"))
    return (rows.withWatermark(time, f"{delay_s} seconds").groupBy(key, w.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def session_counts_stream(rows: DataFrame, gap_s: float | None = 5, gap: Column | None = None,
                          delay_s: float = 0, key: str = "id", time: str = "proc_time") -> DataFrame:
    """Gap sessions per key on a stream: a fixed gap, or a per-row gap column in
    seconds (which must be positive).  ``id, session_start, session_end, cnt``."""
    if gap is None:
        length = F.lit(f"{gap_s} seconds")
    else:
        length = F.make_interval(secs=gap.cast("decimal(18,6)"))
    sess = F.session_window(F.col(time), length)
    return (rows.withWatermark(time, f"{delay_s} seconds").groupBy(key, sess.alias("s"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "cnt"))
