"""Alerts for keys that fall silent, by timers that each newer reading restarts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import last_of, max_of, running


def silence_alerts(readings: DataFrame, timeout: int = 600, known: DataFrame | None = None, key: str = "id",
                   ts: str = "ts", order: str = "seq",
                   hold: Callable[[DataFrame], DataFrame] = DataFrame.cache) -> tuple[DataFrame, DataFrame]:
    """Keys without a newer reading for ``timeout`` of event time.

    A key's timer runs from its newest event time ``last_ts``; only a newer reading restarts
    it.  It goes off after the first row at which the newest event time of all keys is more
    than ``timeout`` ahead, unless that row has restarted it.  Rows without an event time
    are skipped, and timers still running at the end raise nothing.

    Returns the alerts (``id, last_ts, fire_seq``) and the timers of all keys that changed
    (``id, last_ts, alerted``), which a later call takes as ``known`` to go on from here.

    Deadlines of all keys and the steps of the newest event time are put in one line by
    time; a running scan finds the step that passes each deadline.  No key, and no span of
    time, needs to fit into one task.  ``hold`` caches tables that are read more than once."""
    rows = readings.where(F.col(ts).isNotNull()).select(
        F.col(key).alias("id"), F.col(order).alias("at"), F.col(ts).cast("bigint").alias("last_ts"), F.lit(False).alias("alerted"))
    start, newest = rows.agg(F.min("at") - 1, F.max("last_ts")).first()
    steps = rows.select("at", "last_ts")
    if known is not None and start is not None:
        before = known.agg(F.max("last_ts")).first()[0]
        steps = steps.union(steps.sparkSession.range(1).select(F.lit(start), F.lit(before)).where(F.lit(before is not None)))
        # Timers that can go off now, and those that a reading may restart.
        active = rows.select("id").distinct().withColumn("active", F.lit(True))
        due = ~F.col("alerted") & (F.col("last_ts") + timeout < F.lit(newest))
        rows = rows.unionByName(known.join(active, "id", "left").where(F.col("active") | due).select(
            "id", F.lit(start).alias("at"), "last_ts", "alerted"))

    earlier = {"_earlier": max_of("last_ts")}
    is_newer = F.col("_earlier").isNull() | (F.col("last_ts") > F.col("_earlier"))
    timers = running(rows, earlier, keys=["id"], order=["at"], inclusive=False).where(is_newer).drop("_earlier")
    timers = hold(running(timers.withColumn("_back", -F.col("at")), {"restart": last_of("at")}, keys=["id"],
                          order=["_back"], inclusive=False).drop("_back"))
    steps = running(steps, earlier, order=["at"], inclusive=False).where(is_newer)

    # Latest time first; a deadline comes before a step at the same time, which doesn't pass it.
    line = timers.where(~F.col("alerted")).select(
        "id", "at", "last_ts", "restart", (-F.col("last_ts") - timeout).alias("_down"), F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("step")
    ).unionByName(steps.select((-F.col("last_ts")).alias("_down"), F.lit(1).alias("_kind"), F.col("at").alias("step")),
                  allowMissingColumns=True)
    passed = running(line, {"passed": last_of("step")}, order=["_down", "_kind"], inclusive=False).where("_kind = 0")
    fire = F.when(F.col("passed").isNotNull(), F.greatest("at", "passed"))
    passed = hold(passed.withColumn("fire_seq", F.when(F.col("restart").isNull() | (fire < F.col("restart")), fire)))

    alerts = passed.where(F.col("fire_seq").isNotNull()).select(F.col("id").alias(key), "last_ts", "fire_seq")
    ended = passed.select("id", "last_ts", F.col("fire_seq").isNotNull().alias("alerted")).union(
        timers.where("alerted").select("id", "last_ts", "alerted"))
    return alerts, ended.groupBy("id").agg(F.max("last_ts").alias("last_ts"), F.max_by("alerted", "last_ts").alias("alerted"))


#: Silence alerts over the table ``readings`` as DuckDB SQL, with a timeout of 600 s.
SILENCE_ALERTS_SQL = """
WITH r AS (
  SELECT seq, id, ts, MAX(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
    MAX(ts) OVER (ORDER BY seq) AS newest
  FROM readings WHERE ts IS NOT NULL),
timers AS (
  SELECT id, ts AS last_ts, seq, LEAD(seq) OVER (PARTITION BY id ORDER BY seq) AS restart
  FROM r WHERE earlier IS NULL OR ts > earlier),
steps AS (SELECT newest, MIN(seq) AS step FROM r GROUP BY newest)
SELECT id, last_ts, GREATEST(seq, step) AS fire_seq
FROM timers ASOF JOIN steps ON timers.last_ts + 600 < steps.newest
WHERE restart IS NULL OR GREATEST(seq, step) < restart
"""
