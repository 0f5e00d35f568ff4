"""Ordered running aggregates that stay parallel when one key is huge.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
and ``Window.orderBy(seq)`` with no key sends the whole table to one task.  When
one sensor holds a third of the rows that task is the whole job.  This module
computes the same running values as a two-level prefix scan:

1. Split the order range into buckets of about ``rows_per_bucket`` rows: ranges of
   equal width first, then again those that hold over twice as many.  Rows of
   keys that have more rows than one bucket holds ("hot" keys) are spread over
   these buckets; every other key keeps bucket 0, so it stays one group.  Without
   a key every row is bucketed.
2. Inside each ``(key, bucket)`` group compute the running value with an ordinary
   window function (bounded work per task).
3. Aggregate each ``(key, bucket)`` group to one row, and take the running value
   of those totals over the earlier buckets of the key.  This table has one row
   per bucket of a hot key, so it is small.
4. Join the carried value back on ``(key, bucket)`` and combine it with the
   in-bucket value.

Only associative aggregates fit this scheme: sum, count, min, max, the value of
the first row, and the last non-null value.  Those cover running sums, means,
maxima, row numbers, "previous value" lookups and watermarks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, default_parallelism

#: Most rows one bucket of a hot key may hold.
MAX_ROWS_PER_BUCKET = 1 << 20
#: Fewest rows per bucket: smaller inputs are not worth splitting.
MIN_ROWS_PER_BUCKET = 1 << 12
#: Largest number of bucket totals broadcast to every task.
BROADCAST_MAX_ROWS = 1 << 20
#: Largest number of hot keys listed in the plan as literals.
MAX_LISTED_HOT_KEYS = 4096
#: Largest number of crowded ranges that are cut by widths of their own.
MAX_CROWDED_RANGES = 256

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` applied to ``col`` along the scan order."""

    kind: str
    col: Column

    def __post_init__(self):
        if self.kind not in ("sum", "count", "max", "min", "first", "last"):
            raise ValueError(f"unsupported running aggregate {self.kind!r}")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_of(c: Column | str) -> Running:
    """Sum of non-null values, as ``bigint`` for integers; null while none."""
    return Running("sum", _c(c))


def count_of(c: Column | str) -> Running:
    """Number of non-null values (``F.lit(1)`` counts rows)."""
    return Running("count", _c(c))


def max_of(c: Column | str) -> Running:
    return Running("max", _c(c))


def min_of(c: Column | str) -> Running:
    return Running("min", _c(c))


def first_of(c: Column | str) -> Running:
    """Value of the first row in scan order, null included."""
    return Running("first", _c(c))


def last_of(c: Column | str) -> Running:
    """Latest non-null value in scan order."""
    return Running("last", _c(c))


@dataclass(frozen=True)
class Bucketing:
    """How rows were spread for a scan."""

    rows: int
    buckets: int
    hot_keys: int | None  # None: no key; -1: more hot keys than listed


def _order_struct(order: Sequence[str], value: Column) -> Column:
    fields = [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, value.alias("v"))


def _inner(r: Running, w: Window, order: Sequence[str]) -> Column:
    if r.kind == "sum":
        return F.sum(r.col).over(w)
    if r.kind == "count":
        return F.count(r.col).over(w)
    if r.kind == "max":
        return F.max(r.col).over(w)
    if r.kind == "min":
        return F.min(r.col).over(w)
    if r.kind == "first":
        return F.first(r.col, ignorenulls=False).over(w)
    return F.last(r.col, ignorenulls=True).over(w)


def _total(r: Running, order: Sequence[str]) -> Column:
    if r.kind == "sum":
        return F.sum(r.col)
    if r.kind == "count":
        return F.count(r.col)
    if r.kind == "max":
        return F.max(r.col)
    if r.kind == "min":
        return F.min(r.col)
    if r.kind == "first":
        return F.min(_order_struct(order, r.col))
    return F.max(F.when(r.col.isNotNull(), _order_struct(order, r.col)))


def _carry(r: Running, total: Column, w: Window) -> Column:
    if r.kind in ("sum", "count"):
        return F.sum(total).over(w)
    if r.kind in ("max", "last"):
        return F.max(total).over(w)
    return F.min(total).over(w)  # min, first


def _combine(r: Running, carried: Column, inner: Column) -> Column:
    if r.kind == "sum":
        return F.when(carried.isNull(), inner).when(inner.isNull(), carried).otherwise(carried + inner)
    if r.kind == "count":
        return F.coalesce(carried, F.lit(0)) + inner
    if r.kind == "max":
        return F.greatest(carried, inner)
    if r.kind == "min":
        return F.least(carried, inner)
    if r.kind == "first":
        return F.when(carried.isNotNull(), carried["v"]).otherwise(inner)
    return F.coalesce(inner, carried["v"])


def _bucket_starts(rows: DataFrame, range_col: str, lo: int, hi: int, n: int, limit: int) -> tuple[Column, int]:
    """The start of the bucket that a row lies in, and the number of buckets.

    ``n`` rows between ``lo`` and ``hi`` are cut into ranges of one width, made for
    ``limit`` rows each.  Where ``rows`` crowd, as when one distant value stretches the
    range, the crowded ranges are counted and cut again, until none holds over twice the
    limit or all of its rows tie."""
    x = F.col(range_col).cast("bigint")

    def cut(start: int, width: int) -> Column:
        return F.lit(start) + F.call_function("div", x - F.lit(start), F.lit(width)) * F.lit(width)

    def width_for(start: int, end: int, count: int) -> int:
        return max(1, -(-(end - start + 1) * limit // max(count, 1)))

    width, finer = width_for(lo, hi, n), []
    while True:
        starts = cut(lo, width)
        for start, end, own in finer:
            starts = F.when(x.between(start, end), cut(start, own)).otherwise(starts)
        buckets = sum(-(-(end - start + 1) // own) for start, end, own in [(lo, hi, width), *finer])
        crowded = rows.groupBy(starts.alias("start")).agg(
            F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")
        ).where((F.col("n") > 2 * limit) & (F.col("lo") < F.col("hi")))
        found = crowded.orderBy(F.desc("n")).limit(MAX_CROWDED_RANGES + 1).collect()
        if not found:
            return starts.cast("bigint"), buckets
        if len(finer) + len(found) > MAX_CROWDED_RANGES:
            width, finer = max(1, width * limit // found[0]["n"]), []
        else:
            finer += [(r["lo"], r["hi"], width_for(r["lo"], r["hi"], r["n"])) for r in found]


def bucketize(df: DataFrame, keys: Sequence[str], range_col: str,
              rows_per_bucket: int | None = None) -> tuple[DataFrame, Bucketing]:
    """Add the scan bucket column to ``df`` (see the module docstring).

    One aggregate pass gives, per key, the row count and the range of the order
    column; the global size and range and the list of hot keys are read from
    that per-key table, so the input is scanned once for planning."""
    spark = df.sparkSession
    per_key = (df.groupBy(*keys) if keys else df.groupBy())
    per_key = per_key.agg(F.count(F.lit(1)).alias("_n"), F.min(range_col).alias("_lo"),
                          F.max(range_col).alias("_hi"))
    if keys:
        per_key = per_key.cache()
    try:
        stats = per_key.agg(F.sum("_n").alias("n"), F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        n = int(stats["n"] or 0)
        lo = int(stats["lo"]) if stats["lo"] is not None else 0
        hi = int(stats["hi"]) if stats["hi"] is not None else 0
        if rows_per_bucket is None:
            per_task = math.ceil(n / max(1, default_parallelism(spark)))
            rows_per_bucket = min(MAX_ROWS_PER_BUCKET, max(MIN_ROWS_PER_BUCKET, per_task))
        rows_per_bucket = max(1, int(rows_per_bucket))

        def starts(rows: DataFrame) -> tuple[Column, int]:
            return _bucket_starts(rows, range_col, lo, hi, n, rows_per_bucket)

        if not keys:
            if n <= rows_per_bucket:
                return df.withColumn(_BUCKET, F.lit(0).cast("bigint")), Bucketing(n, 1, None)
            bucket, buckets = starts(df)
            return df.withColumn(_BUCKET, bucket), Bucketing(n, buckets, None)

        # Keys with more rows than one bucket holds; at most n / rows_per_bucket of them.
        hot = per_key.where(F.col("_n") > F.lit(rows_per_bucket)).select(*keys)
        listed = hot.limit(MAX_LISTED_HOT_KEYS + 1).collect()
        if not listed:
            return df.withColumn(_BUCKET, F.lit(0).cast("bigint")), Bucketing(n, 1, 0)
        if len(listed) <= MAX_LISTED_HOT_KEYS and len(keys) == 1:
            values = [row[0] for row in listed]
            is_hot = F.col(keys[0]).isin(values)
            bucket, buckets = starts(df.where(is_hot))
            out = df.withColumn(_BUCKET, F.when(is_hot, bucket).otherwise(F.lit(0).cast("bigint")))
            return out, Bucketing(n, buckets, len(values))
        # Too many hot keys to list: write them out (cutting the lineage to the
        # per-key pass) and broadcast them if they are few enough.
        checkpoint_root(spark)
        flagged = hot.withColumn("_scan_hot", F.lit(True)).checkpoint(eager=True)
        if flagged.count() <= BROADCAST_MAX_ROWS:
            flagged = F.broadcast(flagged)
        marked = df.join(flagged, list(keys), "left")
        bucket, buckets = starts(marked.where("_scan_hot"))
        out = (marked.withColumn(_BUCKET, F.when(F.col("_scan_hot"), bucket).otherwise(F.lit(0).cast("bigint")))
               .drop("_scan_hot"))
        return out, Bucketing(n, buckets, -1)
    finally:
        if keys:
            per_key.unpersist()


def running(df: DataFrame, aggs: dict[str, Running], *, keys: Sequence[str] = (),
            order: Sequence[str] = ("seq",), range_col: str | None = None,
            inclusive: bool = True, rows_per_bucket: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: the running aggregate over the rows of
    the same ``keys`` that come before the current row in ``order`` (and the row
    itself when ``inclusive``).

    ``range_col`` is a numeric column that never decreases along ``order`` (by
    default the first order column); buckets are ranges of it.  Rows that tie on
    every order column have no defined order among themselves.
    """
    b, plan = bucketize(df, list(keys), range_col or order[0], rows_per_bucket)
    return scan(b, plan, aggs, keys=keys, order=order, inclusive=inclusive).drop(_BUCKET)


def scan(b: DataFrame, plan: Bucketing, aggs: dict[str, Running], *, keys: Sequence[str] = (),
         order: Sequence[str] = ("seq",), inclusive: bool = True) -> DataFrame:
    """:func:`running` over rows that :func:`bucketize` has spread; the bucket stays, so that
    further scans with the same keys need no new planning."""
    keys, order, base_cols = list(keys), list(order), b.columns
    part = keys + [_BUCKET]
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)

    inner_names = {name: f"_scan_in_{name}" for name in aggs}
    with_inner = b.select("*", *[_inner(r, w_in, order).alias(inner_names[n]) for n, r in aggs.items()])

    if plan.buckets == 1:
        # Nothing needs splitting: every key is one group and nothing is carried.
        return with_inner.select(*base_cols, *[F.col(inner_names[n]).alias(n) for n in aggs])

    # The totals read only the columns they need and aggregate before their
    # (small) shuffle; the big shuffle is the window's.
    totals = b.groupBy(*part).agg(*[_total(r, order).alias(f"_scan_tot_{n}") for n, r in aggs.items()])
    w_prev = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*part, *[_carry(r, F.col(f"_scan_tot_{n}"), w_prev).alias(f"_scan_cy_{n}")
                                      for n, r in aggs.items()])
    if not keys and plan.buckets <= BROADCAST_MAX_ROWS:
        carried = F.broadcast(carried)
    joined = with_inner.join(carried, part, "left")
    return joined.select(*base_cols, *[
        _combine(r, F.col(f"_scan_cy_{n}"), F.col(inner_names[n])).alias(n) for n, r in aggs.items()
    ])
