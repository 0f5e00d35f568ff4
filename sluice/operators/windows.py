"""Time windows: tumbling, sliding and session windows, windowed top-N.

Processing-time windows use Spark's ``window`` on the arrival timestamp, which
is aligned to the epoch.  Event-time windows here are on integer epoch seconds
and aligned the same way.  Aggregates are partial (map-side) followed by a
final merge, so a hot sensor costs one small partial row per task and window.

Sessions are computed with the two-level scan rather than ``session_window``,
whose merge step sorts all rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.format import utc_millis_text
from ..functions.time import aligned_start
from .scan import max_of, running, sum_of


def _seconds(n: float) -> str:
    return f"{n} seconds"


def proc_window(time: str, size_s: float, slide_s: float | None = None) -> Column:
    """Spark's epoch-aligned window struct ``<start, end>`` on a timestamp column."""
    if slide_s is None:
        return F.window(F.col(time), _seconds(size_s))
    return F.window(F.col(time), _seconds(size_s), _seconds(slide_s))


def window_counts(df: DataFrame, size_s: float = 5, slide_s: float | None = None, key: str = "id",
                  time: str = "proc_time") -> DataFrame:
    """Rows per key and processing-time window: ``id, window_start, window_end, cnt``."""
    if slide_s is not None and slide_s < size_s and _micros(size_s) % _micros(slide_s) == 0:
        return _sliding_counts(df, _micros(size_s), _micros(slide_s), key, time)
    return (df.groupBy(key, proc_window(time, size_s, slide_s).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))


def _micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


#: Windows' lengths in one span of time that :func:`_sliding_counts` counts in one task.
SPAN_WINDOWS = 64


def _sliding_counts(df: DataFrame, size: int, slide: int, key: str, time: str) -> DataFrame:
    """Rows per key and sliding window, with ``size`` a multiple of ``slide`` (microseconds).

    A row lies in ``size / slide`` windows.  Rows are counted per slide, the counts are dealt
    out by key and span of time, and are added up to windows only there.  So a row's count is
    not shuffled once per window it lies in; only counts beside a span's edge, whose windows
    begin in two spans, are sent to both."""
    span, start, last = size * SPAN_WINDOWS, F.col("_start"), F.col("_last")
    first = last - F.lit(size - slide)

    def steps(a: Column, b: Column, step: int) -> Column:
        return F.explode(F.sequence(a, b, F.lit(step).cast("bigint")))

    per_slide = (df.where(F.col(time).isNotNull())
                 .groupBy(key, aligned_start(F.unix_micros(F.col(time)), slide).alias("_last")).agg(F.count(F.lit(1)).alias("_n")))
    dealt = per_slide.select("*", steps(aligned_start(first, span), aligned_start(last, span), span).alias("_span"))
    windows = (dealt.repartition(key, "_span").select(key, "_span", "_n", steps(first, last, slide).alias("_start"))
               .where(aligned_start(start, span) == F.col("_span")))
    return (windows.groupBy(key, "_span", "_start").agg(F.sum("_n").alias("cnt"))
            .select(key, F.timestamp_micros(start).alias("window_start"),
                    F.timestamp_micros(start + F.lit(size)).alias("window_end"), "cnt"))


def window_reduce(df: DataFrame, size_s: float = 5, key: str = "id", time: str = "proc_time",
                  fields: Sequence[str] = ("ts", "vc")) -> DataFrame:
    """64-bit sums of ``fields`` per key and tumbling window (null when no value)."""
    return (df.groupBy(key, proc_window(time, size_s).alias("w"))
            .agg(*[F.sum(F.col(c).cast("bigint")).alias(f"{c}_sum") for c in fields])
            .select(key, F.col("w.start").alias("window_start"), *[f"{c}_sum" for c in fields]))


def window_aggregate(df: DataFrame, size_s: float = 5, key: str = "id", time: str = "proc_time",
                     value: str = "vc") -> DataFrame:
    """Sum of ``value`` per key and tumbling window, as decimal text ('0' when none)."""
    return (df.groupBy(key, proc_window(time, size_s).alias("w"))
            .agg(F.sum(F.col(value).cast("bigint")).alias("_s"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.coalesce(F.col("_s"), F.lit(0)).cast("string").alias("vc_sum_text")))


def window_aggregate_with_bounds(df: DataFrame, size_s: float = 5, key: str = "id",
                                 time: str = "proc_time", value: str = "vc") -> DataFrame:
    """Incremental count and sum per window, then the key and the window bounds."""
    return (df.groupBy(key, proc_window(time, size_s).alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0)).alias("vc_sum"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "cnt", "vc_sum"))


def format_window_report(counts: DataFrame, key: str = "id") -> DataFrame:
    """Render ``id, window_start, window_end, cnt`` as ``id cnt [start, end)`` lines."""
    line = F.concat(F.col(key), F.lit(" "), F.col("cnt").cast("string"), F.lit(" ["),
                    utc_millis_text("window_start"), F.lit(", "), utc_millis_text("window_end"), F.lit(")"))
    return counts.select(key, "window_start", line.alias("line"))


def sessions(df: DataFrame, t: Column, gap: Column, key: str = "id", order: str = "seq",
             aggs: Sequence[Column] = (), rows_per_bucket: int | None = None) -> DataFrame:
    """Gap sessions per key on a numeric time ``t``.

    A row at ``t`` covers ``[t, t + gap)``; covers that overlap or touch merge.  A
    session ends at the largest ``t + gap`` in it.  Returns ``key, session_start,
    session_end`` (same unit as ``t``) plus ``aggs``.
    """
    rows = df.withColumn("_t", t).withColumn("_end", t + gap).where(F.col("_t").isNotNull())
    reach = running(rows, {"_reach": max_of("_end")}, keys=[key], order=["_t", order], range_col="_t",
                    inclusive=False, rows_per_bucket=rows_per_bucket)
    starts = reach.withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("_t") > F.col("_reach")), 1)
                              .otherwise(0))
    numbered = running(starts, {"_sid": sum_of("_new")}, keys=[key], order=["_t", order], range_col="_t",
                       rows_per_bucket=rows_per_bucket)
    return (numbered.groupBy(key, "_sid")
            .agg(F.min("_t").alias("session_start"), F.max("_end").alias("session_end"), *aggs)
            .drop("_sid"))


def proc_sessions(df: DataFrame, gap_s: float | None = 5, gap: Column | None = None, key: str = "id",
                  time: str = "proc_time", rows_per_bucket: int | None = None) -> DataFrame:
    """Processing-time sessions with a fixed gap or a per-row gap in seconds.

    Returns ``id, session_start, session_end, cnt`` with timestamps."""
    us = F.unix_micros(F.col(time))
    if gap is None:
        gap_us = F.lit(int(round(gap_s * 1_000_000))).cast("bigint")
    else:
        gap_us = (gap * F.lit(1_000_000)).cast("bigint")
    out = sessions(df, us, gap_us, key=key, aggs=[F.count(F.lit(1)).alias("cnt")],
                   rows_per_bucket=rows_per_bucket)
    return out.select(key, F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"), "cnt")


def session_summary(df: DataFrame, gap_s: int = 60, key: str = "id", ts: str = "ts", value: str = "vc",
                    rows_per_bucket: int | None = None) -> DataFrame:
    """Event-time activity sessions per key with row count, value sum and peak."""
    return sessions(df.where(F.col(ts).isNotNull()), F.col(ts).cast("bigint"), F.lit(gap_s).cast("bigint"),
                    key=key,
                    aggs=[F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("bigint")).alias("vc_sum"),
                          F.max(value).alias("vc_max")],
                    rows_per_bucket=rows_per_bucket)


def window_collect(df: DataFrame, size: int = 10, ts: str = "ts", value: str = "vc",
                   order: str = "seq") -> DataFrame:
    """Count and ordered list of values per parity key (``vc % 2``, sign kept) and
    tumbling event-time window.  Returns ``key, window_start, cnt, vcs``."""
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    return (rows.groupBy((F.col(value) % 2).alias("key"), aligned_start(F.col(ts), size).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sort_array(F.collect_list(F.struct(F.col(order), F.col(value)))).alias("_items"))
            .select("key", "window_start", "cnt", F.col(f"_items.{value}").alias("vcs")))


def sliding_ends(ts: Column, size: int, slide: int) -> Column:
    """Array of the ends of every ``[e - size, e)`` window (``e`` a multiple of
    ``slide``) that holds ``ts``."""
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    first_end = aligned_start(ts, slide) + F.lit(slide)
    return F.sequence(first_end, first_end + F.lit(size - slide), F.lit(slide).cast("bigint"))


def top_n_per_window(counts: DataFrame, n: int, window: str = "window_end", value: str = "vc",
                     cnt: str = "cnt") -> DataFrame:
    """Keep ranks 1..n per window, by count descending then value ascending."""
    w = Window.partitionBy(window).orderBy(F.col(cnt).desc(), F.col(value).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select(window, "rank", value, cnt))


def format_top_n_report(top: DataFrame, window: str = "window_end", value: str = "vc") -> DataFrame:
    """Render ranked rows (``window_end, rank, vc, cnt``) as one text block per
    window: a header line with the window end, then ``No.<rank> vc=<v> count=<c>``
    per rank, in rank order."""
    line = F.format_string("No.%d %s=%s count=%d", F.col("rank"), F.lit(value), F.col(value).cast("string"),
                           F.col("cnt"))
    lines = F.transform(F.sort_array(F.collect_list(F.struct(F.col("rank"), line.alias("l")))), lambda x: x["l"])
    header = F.format_string("window end %d", F.col(window))
    return (top.groupBy(window).agg(lines.alias("_lines"))
            .select(window, F.array_join(F.concat(F.array(header), F.col("_lines")), "\n").alias("report")))


def window_top_n(df: DataFrame, size: int = 10, slide: int = 5, n: int = 2, ts: str = "ts",
                 value: str = "vc") -> DataFrame:
    """The ``n`` most frequent values across all keys per sliding event-time window.

    Counting is a partial aggregate per (window, value); ranking runs on that small
    table, where Spark limits each window group before sorting it."""
    rows = df.where(F.col(ts).isNotNull() & F.col(value).isNotNull())
    counts = (rows.select(F.explode(sliding_ends(F.col(ts).cast("bigint"), size, slide)).alias("window_end"), value)
              .groupBy("window_end", value).agg(F.count(F.lit(1)).alias("cnt")))
    return top_n_per_window(counts, n)


def window_process(df: DataFrame, fn: Callable, schema: str, size_s: float = 5, key: str = "id",
                   time: str = "proc_time", per_group: bool = True) -> DataFrame:
    """Run user logic on all rows of each key and tumbling processing-time window,
    and return the rows it emits (columns given by ``schema``).

    With ``per_group`` (the default), ``fn((key, window_start, window_end), rows)``
    is called once per window and returns a pandas DataFrame or a list of row
    tuples.  Otherwise ``fn(rows)`` receives a pandas DataFrame of whole windows
    (with ``key, window_start, window_end`` columns) and may process them in one
    vectorized call.
    """
    w = proc_window(time, size_s)
    rows = df.select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    return process_windows(rows, fn, schema, key, per_group=per_group)


def process_windows(rows: DataFrame, fn: Callable, schema: str, key: str = "id", order: Sequence[str] = (),
                    per_group: bool = True) -> DataFrame:
    """:func:`window_process` for rows that carry their ``window_start`` and ``window_end``;
    each window's rows come sorted by ``order``.

    Rows are hash-partitioned on ``(key, window)`` and sorted inside each
    partition, then streamed through ``mapInPandas``.  A window cut by an Arrow
    batch boundary is carried to the next batch, so the logic always sees whole
    windows; memory holds one batch plus one window.
    """
    placed = rows.repartition(key, "window_start").sortWithinPartitions(key, "window_start", *order)
    group_cols = [key, "window_start", "window_end"]
    names = [f.strip().split()[0] for f in schema.split(",")]

    def emit(groups: pd.DataFrame):
        if not per_group:
            return fn(groups)
        parts, tuples = [], []
        for k, g in groups.groupby(group_cols, sort=False, dropna=False):
            res = fn(k, g)
            if isinstance(res, pd.DataFrame):
                parts.append(res)
            else:
                tuples.extend(res)
        if tuples:
            parts.append(pd.DataFrame.from_records(tuples, columns=names))
        return pd.concat(parts, ignore_index=True) if parts else None

    def run(batches):
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                pending = None
                continue
            tail = (pdf[key] == pdf[key].iloc[-1]) & (pdf["window_start"] == pdf["window_start"].iloc[-1])
            pending, done = pdf[tail], pdf[~tail]
            if not done.empty:
                out = emit(done)
                if out is not None and len(out):
                    yield out
        if pending is not None and not pending.empty:
            out = emit(pending.reset_index(drop=True))
            if out is not None and len(out):
                yield out

    return placed.mapInPandas(run, schema)
