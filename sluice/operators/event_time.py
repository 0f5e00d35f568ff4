"""Event time, watermarks and lateness on bounded tables.

A batch table has no arrival timing, so lateness is defined per row from the
arrival order: a row sees the watermark left by the rows that arrived before it
(all keys together).  With ``M`` the largest event time of earlier rows, ``d``
the watermark delay, ``g`` the grace period and ``e`` the end of the row's
window:

=========  ==============================================
on_time    no earlier row, or ``M - d < e``
refire     ``e <= M - d < e + g``
late       ``M - d >= e + g``
=========  ==============================================

Rows without an event time neither move time nor get a window (``no_time``).
``M`` is a global running maximum over the arrival order, computed with the
two-level scan so that it never funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import aligned_start
from .scan import count_of, last_of, max_of, running


def assign_event_time(df: DataFrame, seconds_col: str = "ts", delay_seconds: int = 3,
                      name: str = "event_time") -> DataFrame:
    """Add ``name`` = the instant ``seconds_col`` seconds after the epoch, and attach
    a watermark with the given delay for later windowed steps."""
    out = df.withColumn(name, F.timestamp_seconds(F.col(seconds_col)))
    return out.withWatermark(name, f"{int(delay_seconds)} seconds")


def watermark_trace(df: DataFrame, delay_ms: int = 1000, ts: str = "ts", order: str = "seq",
                    rows_per_bucket: int | None = None) -> DataFrame:
    """For each row: the largest event time so far (ms) and the watermark it gives,
    ``max_ts_ms - delay_ms - 1``.  Rows without a time carry the previous values."""
    out = running(df.select(order, ts), {"_max": max_of(ts)}, keys=[], order=[order],
                  rows_per_bucket=rows_per_bucket)
    max_ms = F.col("_max") * F.lit(1000)
    return out.select(order, max_ms.alias("max_ts_ms"),
                      (max_ms - F.lit(delay_ms) - F.lit(1)).alias("watermark_ms"))


def earlier_max(df: DataFrame, ts: str = "ts", order: str = "seq", name: str = "_earlier_max",
                rows_per_bucket: int | None = None) -> DataFrame:
    """Add the largest ``ts`` of the rows before each row in ``order`` (all keys)."""
    return running(df, {name: max_of(ts)}, keys=[], order=[order], inclusive=False,
                   rows_per_bucket=rows_per_bucket)


def lateness_status(ts: str, earlier: str, size: int, delay: int, grace: int):
    """Column expressions ``(window_end, status)`` for the rule in the module docstring."""
    t = F.col(ts).cast("bigint")
    end = aligned_start(t, size) + F.lit(size)
    wm = F.col(earlier) - F.lit(delay)
    status = (F.when(t.isNull(), F.lit("no_time"))
              .when(F.col(earlier).isNull() | (wm < end), F.lit("on_time"))
              .when(wm < end + F.lit(grace), F.lit("refire"))
              .otherwise(F.lit("late")))
    return end, status


def tag_lateness(df: DataFrame, size: int = 10, delay: int = 3, grace: int = 2, ts: str = "ts",
                 order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end`` (epoch seconds) and ``status``."""
    tagged = earlier_max(df, ts, order, "_earlier_max", rows_per_bucket)
    end, status = lateness_status(ts, "_earlier_max", size, delay, grace)
    return (tagged.withColumn("window_end", F.when(F.col(ts).isNotNull(), end))
            .withColumn("window_start", F.col("window_end") - F.lit(size))
            .withColumn("status", status)
            .drop("_earlier_max"))


def split_late(df: DataFrame, size: int = 10, delay: int = 3, grace: int = 2, ts: str = "ts",
               order: str = "seq", rows_per_bucket: int | None = None) -> dict[str, DataFrame]:
    """Route rows into ``accepted`` (on time or within grace) and ``late`` outputs."""
    tagged = tag_lateness(df, size, delay, grace, ts, order, rows_per_bucket)
    return {
        "accepted": tagged.where(F.col("status").isin("on_time", "refire")),
        "late": tagged.where(F.col("status") == "late"),
    }


def late_records(df: DataFrame, size: int = 10, delay: int = 3, grace: int = 2,
                 columns=("seq", "id", "ts", "vc"), rows_per_bucket: int | None = None) -> DataFrame:
    """The rows that arrive after their window's grace period, unchanged."""
    return split_late(df.select(*columns), size, delay, grace, rows_per_bucket=rows_per_bucket)["late"] \
        .select(*columns)


def window_count_dropping_late(df: DataFrame, size: int = 5, delay: int = 0, key: str = "id",
                               ts: str = "ts", order: str = "seq",
                               rows_per_bucket: int | None = None) -> DataFrame:
    """Row count per key and tumbling event-time window, dropping rows whose
    window the watermark (largest earlier time minus ``delay``) has passed.
    Returns ``id, window_start, cnt``."""
    tagged = tag_lateness(df.select(order, key, ts), size, delay, 0, ts, order, rows_per_bucket)
    return (tagged.where(F.col("status") == "on_time")
            .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("cnt")))


def window_allowed_lateness(df: DataFrame, size: int = 10, delay: int = 3, grace: int = 2,
                            key: str = "id", ts: str = "ts", order: str = "seq",
                            rows_per_bucket: int | None = None) -> dict[str, DataFrame]:
    """Windowed counts that fire when the watermark passes the window end and fire
    again, with the full contents, for each row that arrives within the grace period.

    Returns ``{"firings": id, window_start, firing, fire_seq, cnt; "late": late rows}``.
    Firing 0 (``fire_seq`` null) counts the on-time rows; each refire row gives one
    more firing that counts the on-time rows plus the refire rows up to it.
    """
    tagged = tag_lateness(df, size, delay, grace, ts, order, rows_per_bucket)
    on_time = (tagged.where(F.col("status") == "on_time")
               .groupBy(key, "window_start").agg(F.count(F.lit(1)).alias("_on")))
    refires = tagged.where(F.col("status") == "refire").select(key, "window_start", order)
    # Refire rows are few and each window's refires are numbered within that window.
    numbered = running(refires, {"_r": count_of(F.lit(1))}, keys=[key, "window_start"], order=[order],
                       rows_per_bucket=rows_per_bucket)
    first = on_time.select(key, "window_start", F.lit(0).cast("int").alias("firing"),
                           F.lit(None).cast("bigint").alias(f"fire_{order}"), F.col("_on").alias("cnt"))
    again = (numbered.join(on_time, [key, "window_start"], "left")
             .select(key, "window_start",
                     (F.col("_r") - 1 + F.when(F.col("_on").isNotNull(), 1).otherwise(0)).cast("int")
                     .alias("firing"),
                     F.col(order).alias(f"fire_{order}"),
                     (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_r")).alias("cnt")))
    return {"firings": first.unionByName(again),
            "late": tagged.where(F.col("status") == "late").drop("window_start", "window_end", "status")}


def late_data_audit(df: DataFrame, size: int = 10, delay: int = 3, grace: int = 2, ts: str = "ts",
                    order: str = "seq", time: str = "proc_time",
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Hourly (by arrival time) counts of on-time, refired, late and time-less rows."""
    tagged = tag_lateness(df.select(order, ts, time), size, delay, grace, ts, order, rows_per_bucket)
    return (tagged.groupBy(F.date_trunc("hour", F.col(time)).alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("cnt")))


def event_timers(df: DataFrame, offset_ms: int = 5000, key: str = "id", ts: str = "ts",
                 order: str = "seq", rows_per_bucket: int | None = None) -> DataFrame:
    """Each row sets an event-time timer for its key at ``ts*1000 + offset_ms``; the
    watermark after a row is ``1000 * largest ts so far - 1`` (all keys).

    Returns one row per distinct ``(id, deadline_ms)`` with ``fire_seq``: the first
    row, not before the one that set the timer, after which the watermark reaches
    the deadline (null when the input ends first).

    The watermark never decreases, so the firing row of a deadline is the first
    row whose running maximum reaches it.  Rows that raise the maximum ("records")
    are unioned with the timers in value order, and each timer takes the next
    record at or above it: one more running scan, over values instead of arrival.
    """
    rows = df.select(order, key, ts).where(F.col(ts).isNotNull())
    timers = (rows.groupBy(key, (F.col(ts) * 1000 + F.lit(offset_ms)).alias("deadline_ms"))
              .agg(F.min(order).alias("_set")))
    # Smallest whole second T with 1000*T - 1 >= deadline.
    need = F.ceil((F.col("deadline_ms") + 1) / F.lit(1000)).cast("bigint")

    prior = earlier_max(rows.select(order, ts), ts, order, "_prior", rows_per_bucket)
    records = (prior.where(F.col("_prior").isNull() | (F.col(ts) > F.col("_prior")))
               .select(F.col(ts).alias("_val"), F.lit(1).alias("_rec"), F.col(order).alias("_rec_seq")))
    probes = (timers.select(need.alias("_val"), F.lit(0).alias("_rec"), F.lit(None).cast("bigint").alias("_rec_seq"))
              .distinct())
    # Descending value order, a record before a timer of the same value.
    merged = records.unionByName(probes).withColumn("_pos", -(F.col("_val") * 2 + F.col("_rec")))
    nxt = running(merged, {"_hit": last_of("_rec_seq")}, keys=[], order=["_pos"], inclusive=True,
                  rows_per_bucket=rows_per_bucket)
    hits = nxt.where(F.col("_rec") == 0).select("_val", "_hit")
    return (timers.withColumn("_val", need).join(hits, "_val", "left")
            .select(key, "deadline_ms",
                    F.when(F.col("_hit").isNotNull(), F.greatest(F.col("_set"), F.col("_hit")))
                    .alias(f"fire_{order}")))
