"""All running statistics of a key at once, from where earlier rows left them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from .scan import _BUCKET, bucketize

#: What is kept of a sensor's readings: enough to go on with every statistic.
KEPT = ["first", "best", "ts_sum", "vc_sum", "vc_n", "last", "top"]


def _sum(a: str, b: str) -> Column:
    """The sum of two columns; a missing one adds nothing."""
    return F.coalesce(F.col(a) + F.col(b), F.col(a), F.col(b))


def _best() -> Column:
    """A reading's level with its place; of equal levels the first one is the largest."""
    return F.when(F.col("vc").isNotNull(), F.struct("vc", (-F.col("seq")).alias("back"), "seq", "ts"))


def _largest(lists: Column, k: int) -> Column:
    """The ``k`` largest values in a list of lists, in descending order."""
    return F.slice(F.sort_array(F.flatten(lists), asc=False), 1, k)


def sensor_stats(readings: DataFrame, known: DataFrame | None = None, levels: DataFrame | None = None, k: int = 3,
                 limit: int = 10, ttl_seconds: int = 5, hold: Callable[[DataFrame], DataFrame] = DataFrame.cache,
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The statistics of each sensor after every one of its readings.

    Returns three tables.  The first has one row per reading: ``seq, id, first_ts, vc_max,
    max_seq, max_ts, ts_sum, vc_sum, vc_avg, vc_cnt, top, stored``, as the running operators
    of :mod:`sluice.operators.running` give them one by one.  The others are what is kept of
    the sensors read (``id`` and :data:`KEPT`) and of their levels (``id, vc, n``); a later
    call takes those as ``known`` and ``levels`` and goes on from there.

    A sensor with very many readings is split into buckets of them.  Counts per bucket and level
    give each bucket's totals; with what is kept, those of the buckets before are where a
    bucket's own running statistics go on.  ``hold`` caches tables that are read more than once."""
    vc, part = F.col("vc"), ["id", _BUCKET]
    rows, _ = bucketize(readings.select("seq", "id", "ts", "vc", F.unix_micros("proc_time").alias("at")), ["id"], "seq")

    per_level = hold(rows.groupBy(*part, "vc").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("ts"),
        F.sum("ts").alias("ts_sum"), F.max("seq").alias("last_seq"), F.max_by("at", "seq").alias("at")))
    place = F.row_number().over(Window.partitionBy(*part).orderBy(F.desc("vc")))
    largest = F.when((F.col("place") <= k) & vc.isNotNull(), F.array_repeat("vc", F.least("n", F.lit(k)).cast("int")))
    totals = per_level.withColumn("place", place).groupBy(*part).agg(
        F.struct(F.min(F.struct("seq", "ts"))["ts"].alias("ts")).alias("first"), F.max(_best()).alias("best"),
        F.sum("ts_sum").alias("ts_sum"), F.sum(vc * F.col("n")).alias("vc_sum"), F.sum(F.when(vc.isNotNull(), F.col("n"))).alias("vc_n"),
        F.max(F.when(vc > limit, F.struct("last_seq", F.struct("vc", "at").alias("v"))))["v"].alias("last"),
        _largest(F.collect_list(largest), k).alias("top"))
    counts = per_level.where(vc.isNotNull()).select(*part, "vc", "n")
    if known is not None:
        earliest = F.lit(-(1 << 63)).cast("bigint").alias(_BUCKET)
        active, read = totals.select("id").distinct(), counts.select("id", "vc").distinct()
        totals = totals.unionByName(known.join(active, "id", "left_semi").select("id", earliest, *KEPT))
        counts = counts.unionByName(levels.join(read, ["id", "vc"], "left_semi").select("id", earliest, "vc", "n"))
    totals = hold(totals)

    def merged(w: WindowSpec) -> list[Column]:
        return [F.first("first").over(w).alias("first"), F.max("best").over(w).alias("best"),
                *[F.sum(name).over(w).alias(name) for name in ("ts_sum", "vc_sum", "vc_n")],
                F.last("last", ignorenulls=True).over(w).alias("last"), _largest(F.collect_list("top").over(w), k).alias("top")]

    by_bucket = Window.partitionBy("id").orderBy(_BUCKET)
    kept = totals.select("id", *merged(by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).dropDuplicates(["id"])
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*part, F.struct(*merged(earlier)).alias("was"))
    seen = F.sum("n").over(Window.partitionBy("id", "vc").orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
    seen = counts.select(*part, "vc", seen.alias("seen")).where("seen IS NOT NULL")

    same = F.count("vc").over(Window.partitionBy(*part, "vc").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0))
    out = rows.withColumn("same", same).join(seen, [*part, "vc"], "left")
    w = Window.partitionBy(*part).orderBy("seq")
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    out = out.select(
        "*", F.struct(F.first("ts").over(upto).alias("ts")).alias("first"), F.max(_best()).over(upto).alias("best"),
        F.sum("ts").over(upto).alias("ts_sum"), F.sum("vc").over(upto).alias("vc_sum"),
        F.nullif(F.count("vc").over(upto), F.lit(0)).alias("vc_n"),
        F.last(F.when(vc > limit, F.struct("vc", "at")), ignorenulls=True).over(before).alias("last"),
        vc.alias("down"), F.max("vc").over(before).alias("held"))
    # The largest levels so far: each place keeps the larger of what it holds and what comes,
    # and hands the smaller one down to the next place.
    for i in range(k):
        handed = F.when(F.col("held").isNotNull() & F.col("down").isNotNull(), F.least("held", "down"))
        if i > 0:
            out = out.withColumn("held", F.max("down").over(before))
        out = out.withColumn(f"place{i}", F.greatest("held", "down")).withColumn("down", handed)

    out = out.join(carried, part, "left")
    top, last = F.array_compact(F.array(*[f"place{i}" for i in range(k)])), F.coalesce("last", "was.last")
    out = out.select(
        "seq", "id", "at", F.coalesce("was.first", "first").alias("first"), F.greatest("was.best", "best").alias("best"),
        *[_sum(name, f"was.{name}").alias(name) for name in ("ts_sum", "vc_sum", "vc_n")],
        F.when(vc.isNotNull(), F.col("same") + F.coalesce("seen", F.lit(0))).alias("vc_cnt"), last.alias("last"),
        F.when(F.size("was.top") > 0, _largest(F.array("was.top", top), k)).otherwise(top).alias("top"))
    fresh = F.col("at") < F.col("last.at") + ttl_seconds * 1_000_000
    stats = out.select(
        "seq", "id", F.col("first.ts").alias("first_ts"), F.col("best.vc").alias("vc_max"), F.col("best.seq").alias("max_seq"),
        F.col("best.ts").alias("max_ts"), "ts_sum", "vc_sum", (F.col("vc_sum") / F.col("vc_n")).alias("vc_avg"), "vc_cnt", "top",
        F.when(fresh, F.col("last.vc")).alias("stored"))
    return stats, kept, counts.groupBy("id", "vc").agg(F.sum("n").alias("n"))


#: The same statistics over the table ``readings`` as DuckDB SQL.
SENSOR_STATS_SQL = """
WITH r AS (
  SELECT *, LAST_VALUE(CASE WHEN vc > 10 THEN {'vc': vc, 'at': proc_time} END IGNORE NULLS) OVER (
      PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last,
    MAX(CASE WHEN vc IS NOT NULL THEN {'vc': vc, 'back': -seq, 'ts': ts} END) OVER w AS best
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, id, FIRST_VALUE(ts) OVER w AS first_ts, best.vc AS vc_max, -best.back AS max_seq, best.ts AS max_ts,
  SUM(ts) OVER w AS ts_sum, SUM(vc) OVER w AS vc_sum, (SUM(vc) OVER w)::DOUBLE / COUNT(vc) OVER w AS vc_avg,
  CASE WHEN vc IS NOT NULL THEN COUNT(*) OVER (PARTITION BY id, vc ORDER BY seq) END AS vc_cnt,
  COALESCE(MAX(vc, 3) OVER w, []) AS top,
  CASE WHEN proc_time < last.at + INTERVAL 5 SECONDS THEN last.vc END AS stored
FROM r WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""
