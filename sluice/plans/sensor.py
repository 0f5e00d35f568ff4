"""Jobs over the ``readings`` table: projections, routing, running aggregates,
count windows, processing-time windows, sessions and SQL.

Each job is ``f(spark, data_dir) -> DataFrame`` and reads only the columns it
needs.  The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named after each table; the test suite runs both and compares them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import running as R
from ..operators import transforms as X
from ..operators import windows as W
from ..operators.event_time import assign_event_time
from ..operators.partitioning import (
    repartition_by_key,
    repartition_custom,
    repartition_random,
    repartition_round_robin,
)
from ..session import scratch_path

# --- stateless -------------------------------------------------------------------------------

MAP_SENSOR_ID_SQL = "SELECT seq, id FROM readings"


def map_sensor_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return X.map_project(tables.readings(spark, data_dir), "seq", "id")


FILTER_SENSOR_ID_SQL = "SELECT seq, id, ts, vc FROM readings WHERE id = 's1'"


def filter_sensor_id(spark: SparkSession, data_dir: str, target: str = "s1") -> DataFrame:
    """Readings of one sensor id, compared exactly."""
    return X.filter_equals(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"), "id", target)


FLAT_MAP_CONDITIONAL_SQL = """
SELECT seq, 0 AS pos, CAST(ts AS VARCHAR) AS value FROM readings WHERE id IN ('s1', 's2')
UNION ALL
SELECT seq, 1 AS pos, CAST(vc AS VARCHAR) AS value FROM readings WHERE id = 's2'
"""


def flat_map_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """ts for s1, ts then vc for s2, nothing for other sensors."""
    return X.flat_map_conditional(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"))


SPLIT_ROUTE_SQL = """
SELECT seq, CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route FROM readings
"""


def split_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged with the one output (s1, s2 or main) it goes to."""
    outs = X.split_route(tables.readings(spark, data_dir, "seq", "id"))
    return outs["tagged"].select("seq", "route")


SIDE_OUTPUT_ALERTS_SQL = "SELECT seq, id, vc FROM readings WHERE vc > 10"


def side_output_alerts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The warning output: readings whose level is above the limit."""
    outs = X.side_output_alerts(tables.readings(spark, data_dir, "seq", "id", "vc"), limit)
    return outs["warnings"].select("seq", "id", "vc")


FORMAT_RECORDS_SQL = """
SELECT seq, id || ',' || COALESCE(CAST(ts AS VARCHAR), 'null') || ',' || COALESCE(CAST(vc AS VARCHAR), 'null') AS line
FROM readings
"""


def format_records(spark: SparkSession, data_dir: str, label: str | None = None) -> DataFrame:
    """Readings rendered as ``id,ts,vc`` lines."""
    return X.format_records(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"), label)


ASSIGN_EVENT_TIME_SQL = "SELECT seq, id, to_timestamp(ts) AS event_time FROM readings"


def assign_event_time_job(spark: SparkSession, data_dir: str, delay_s: int = 3) -> DataFrame:
    """Readings with an event-time column and a watermark delay attached."""
    df = assign_event_time(tables.readings(spark, data_dir, "seq", "id", "ts"), "ts", delay_s)
    return df.select("seq", "id", "event_time")


OBSERVE_ROW_COUNT_SQL = "SELECT COUNT(*) AS num_lines FROM readings"


def observe_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a pass-through job over all readings and returns its ``num-lines`` metric."""
    passed, obs = X.observe_row_count(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"))
    passed.write.format("noop").mode("overwrite").save()
    n = int(obs.get["num-lines"])
    return spark.createDataFrame([(n,)], "num_lines bigint")


HOURLY_SENSOR_SUMMARY_SQL = """
SELECT id, (ts // 3600) * 3600 AS hour, COUNT(*) AS cnt, COUNT(vc) AS cnt_vc, MIN(vc) AS vc_min,
       MAX(vc) AS vc_max, CAST(SUM(vc) AS BIGINT) AS vc_sum, SUM(vc)::DOUBLE / COUNT(vc) AS vc_avg
FROM readings WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def hourly_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: rows, non-null levels, min, max, sum and mean."""
    df = tables.readings(spark, data_dir, "id", "ts", "vc").where(F.col("ts").isNotNull())
    hour = (F.col("ts") - F.pmod(F.col("ts"), F.lit(3600))).alias("hour")
    return (df.groupBy("id", hour)
            .agg(F.count(F.lit(1)).alias("cnt"), F.count("vc").alias("cnt_vc"), F.min("vc").alias("vc_min"),
                 F.max("vc").alias("vc_max"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"))
            .withColumn("vc_avg", F.col("vc_sum").cast("double") / F.col("cnt_vc")))


# --- SQL --------------------------------------------------------------------------------------

SQL_OVER_VIEW_SQL = "SELECT seq, id, ts, vc FROM readings WHERE ts > 1"


def sql_over_view(spark: SparkSession, data_dir: str, t: int = 1) -> DataFrame:
    """``select ... where ts > t`` run as SQL over the readings registered as view ``sensor``."""
    from ..operators.sql import query_view

    return query_view(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"), "sensor",
                      f"SELECT seq, id, ts, vc FROM sensor WHERE ts > {int(t)}")


SQL_INSERT_SELECT_SQL = "SELECT seq, id, ts, vc FROM readings"


def sql_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declares a sink table in SQL and fills it with ``INSERT INTO ... SELECT`` from the readings."""
    from ..operators.sql import insert_select

    return insert_select(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"),
                         location=scratch_path(spark, "sensor_sink"))


# --- running aggregates -----------------------------------------------------------------------

ROLLING_MAX_SQL = """
SELECT seq, id,
       FIRST(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
       MAX(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vc_max
FROM readings
"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum level per sensor; ts stays that of the sensor's first reading."""
    return R.rolling_max(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"))


ROLLING_MAX_BY_SQL = """
WITH h AS (
  SELECT seq, id,
         MAX(CASE WHEN vc IS NOT NULL THEN struct_pack(v := vc, n := -seq, s := seq, t := ts) END)
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM readings)
SELECT seq, id, b.s AS max_seq, b.t AS ts, b.v AS vc FROM h
"""


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the whole reading holding the running maximum (earliest wins a tie)."""
    return R.rolling_max_by(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"))


ROLLING_REDUCE_SQL = """
SELECT seq, id,
       CAST(SUM(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ts_sum,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM readings
"""


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 64-bit sums of both ts and vc per sensor."""
    return R.rolling_reduce(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"))


RUNNING_SUM_SQL = """
SELECT seq, id,
       CAST(SUM(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
FROM readings
"""


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 64-bit sum of the level per sensor."""
    return R.running_sum(tables.readings(spark, data_dir, "seq", "id", "vc"))


RUNNING_AVG_SQL = """
SELECT seq, id,
       SUM(vc) OVER w / NULLIF(COUNT(vc) OVER w, 0)::DOUBLE AS vc_avg
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean level per sensor as a double."""
    return R.running_avg(tables.readings(spark, data_dir, "seq", "id", "vc"))


RUNNING_COUNT_SQL = "SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS n FROM readings"


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of all readings in arrival order."""
    return R.running_count(tables.readings(spark, data_dir, "seq"))


RUNNING_TOP_K_SQL = """
SELECT seq, id,
       COALESCE(list_slice(list_reverse_sort(LIST(vc) FILTER (WHERE vc IS NOT NULL) OVER (
         PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), 1, 3), []::INT[]) AS top
FROM readings
"""


def running_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """After each reading, the sensor's k largest levels so far, descending."""
    return R.running_top_k(tables.readings(spark, data_dir, "seq", "id", "vc"), k)


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's whole map from level to times seen."""
    return R.running_histogram(tables.readings(spark, data_dir, "seq", "id", "vc"))


JUMP_ALERT_SQL = """
WITH p AS (
  SELECT seq, id, vc,
         COALESCE(LAST(vc IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prev_vc
  FROM readings)
SELECT seq, id, vc, prev_vc FROM p WHERE vc IS NOT NULL AND abs(CAST(vc AS BIGINT) - prev_vc) > 10
"""


def jump_alert(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Readings whose level jumps by more than the limit from the sensor's previous level."""
    return R.jump_alert(tables.readings(spark, data_dir, "seq", "id", "vc"), limit)


LAST_VALUE_TTL_SQL = """
WITH p AS (
  SELECT seq, id, vc, proc_time,
         LAST(CASE WHEN vc > 10 THEN struct_pack(v := vc, at := epoch_us(proc_time)) END IGNORE NULLS)
           OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS s
  FROM readings)
SELECT seq, id, vc, CASE WHEN epoch_us(proc_time) < s.at + 5000000 THEN s.v END AS stored FROM p
"""


def last_value_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the stored level (above 10, expiring 5 s after written) read by each reading."""
    return R.last_value_ttl(tables.readings(spark, data_dir, "seq", "id", "vc", "proc_time"))


COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT id, seq, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) - 1 AS rn FROM readings)
SELECT id, rn // 5 AS window_no, 5 AS size, MIN(seq) AS first_seq, MAX(seq) AS last_seq
FROM n GROUP BY 1, 2 HAVING COUNT(*) = 5
"""


def count_window_tumbling(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Per sensor, a window closes on every n-th reading; incomplete tails never fire."""
    return R.count_window_tumbling(tables.readings(spark, data_dir, "seq", "id"), size)


COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (SELECT id, seq, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq) AS rn FROM readings)
SELECT f.id, f.seq AS fire_seq, CAST(f.rn - g.rn + 1 AS INTEGER) AS size, g.seq AS first_seq
FROM n f JOIN n g ON f.id = g.id AND g.rn = GREATEST(1, f.rn - 4)
WHERE f.rn % 2 = 0
"""


def count_window_sliding(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, every s-th reading fires a window over the last n readings."""
    return R.count_window_sliding(tables.readings(spark, data_dir, "seq", "id"), size, slide)


def keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """User logic with per-sensor state run over each sensor's readings in order.

    The logic here is a level-change detector: it keeps the sensor's previous
    non-null level and emits ``seq, id, vc, prev_vc`` when the level moves by
    more than 10 (previous starts at 0)."""
    from ..operators.process import JumpDetector, keyed_process as run

    df = tables.readings(spark, data_dir, "seq", "id", "vc")
    return run(df, JumpDetector(limit=10), key="id", order="seq")


# --- processing-time windows and sessions -----------------------------------------------------

_PROC_WINDOW = "make_timestamp(epoch_us(proc_time) - epoch_us(proc_time) % {us})::TIMESTAMPTZ"

WINDOW_PROC_TUMBLING_SQL = f"""
SELECT id, {_PROC_WINDOW.format(us=5000000)} AS window_start,
       {_PROC_WINDOW.format(us=5000000)} + INTERVAL 5 SECOND AS window_end, COUNT(*) AS cnt
FROM readings GROUP BY 1, 2, 3
"""


def window_proc_tumbling(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Row count per sensor and tumbling processing-time window, with bounds."""
    return W.window_counts(tables.readings(spark, data_dir, "id", "proc_time"), size_s)


WINDOW_PROC_SLIDING_SQL = """
WITH e AS (
  SELECT id, epoch_us(proc_time) - epoch_us(proc_time) % 2000000 + 2000000 * k AS end_us
  FROM readings, range(1, 6) r(k))
SELECT id, make_timestamp(end_us - 10000000)::TIMESTAMPTZ AS window_start,
       make_timestamp(end_us)::TIMESTAMPTZ AS window_end, COUNT(*) AS cnt
FROM e GROUP BY 1, 2, 3
"""


def window_proc_sliding(spark: SparkSession, data_dir: str, size_s: float = 10, slide_s: float = 2) -> DataFrame:
    """Row count per sensor and sliding processing-time window."""
    return W.window_counts(tables.readings(spark, data_dir, "id", "proc_time"), size_s, slide_s)


WINDOW_REDUCE_SQL = f"""
SELECT id, {_PROC_WINDOW.format(us=5000000)} AS window_start,
       CAST(SUM(ts) AS BIGINT) AS ts_sum, CAST(SUM(vc) AS BIGINT) AS vc_sum
FROM readings GROUP BY 1, 2
"""


def window_reduce(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Sums of ts and vc per sensor and tumbling processing-time window."""
    return W.window_reduce(tables.readings(spark, data_dir, "id", "ts", "vc", "proc_time"), size_s)


WINDOW_AGGREGATE_SQL = f"""
SELECT id, {_PROC_WINDOW.format(us=5000000)} AS window_start,
       CAST(COALESCE(SUM(vc), 0) AS BIGINT)::VARCHAR AS vc_sum_text
FROM readings GROUP BY 1, 2
"""


def window_aggregate(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Sum of the level per sensor and window, returned as text."""
    return W.window_aggregate(tables.readings(spark, data_dir, "id", "vc", "proc_time"), size_s)


WINDOW_AGGREGATE_WITH_BOUNDS_SQL = f"""
SELECT id, {_PROC_WINDOW.format(us=5000000)} AS window_start,
       {_PROC_WINDOW.format(us=5000000)} + INTERVAL 5 SECOND AS window_end,
       COUNT(*) AS cnt, CAST(COALESCE(SUM(vc), 0) AS BIGINT) AS vc_sum
FROM readings GROUP BY 1, 2, 3
"""


def window_aggregate_with_bounds(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Per-window count and level sum, enriched with the sensor id and window bounds."""
    return W.window_aggregate_with_bounds(tables.readings(spark, data_dir, "id", "vc", "proc_time"), size_s)


FORMAT_WINDOW_REPORT_SQL = f"""
WITH c AS (
  SELECT id, epoch_us(proc_time) - epoch_us(proc_time) % 5000000 AS s, COUNT(*) AS cnt
  FROM readings GROUP BY 1, 2)
SELECT id, make_timestamp(s)::TIMESTAMPTZ AS window_start,
       id || ' ' || cnt || ' [' || strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S.%g') || ', '
          || strftime(make_timestamp(s + 5000000), '%Y-%m-%d %H:%M:%S.%g') || ')' AS line
FROM c
"""


def format_window_report(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Window results rendered as ``id count [start, end)`` with UTC millisecond times."""
    counts = W.window_counts(tables.readings(spark, data_dir, "id", "proc_time"), size_s)
    return W.format_window_report(counts)


WINDOW_SESSION_SQL = """
WITH o AS (
  SELECT id, epoch_us(proc_time) AS t,
         MAX(epoch_us(proc_time) + 5000000) OVER (PARTITION BY id ORDER BY epoch_us(proc_time), seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM readings),
s AS (
  SELECT id, t, SUM(CASE WHEN reach IS NULL OR t > reach THEN 1 ELSE 0 END)
         OVER (PARTITION BY id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT id, make_timestamp(MIN(t))::TIMESTAMPTZ AS session_start,
       make_timestamp(MAX(t) + 5000000)::TIMESTAMPTZ AS session_end, COUNT(*) AS cnt
FROM s GROUP BY id, sid
"""


def window_session(spark: SparkSession, data_dir: str, gap_s: float = 5) -> DataFrame:
    """Processing-time sessions per sensor that close after a fixed gap."""
    return W.proc_sessions(tables.readings(spark, data_dir, "seq", "id", "proc_time"), gap_s=gap_s)


WINDOW_SESSION_DYNAMIC_SQL = """
WITH r AS (
  SELECT seq, id, epoch_us(proc_time) AS t, epoch_us(proc_time) + (1 + ((vc % 10) + 10) % 10) * 1000000 AS e
  FROM readings WHERE vc IS NOT NULL),
o AS (
  SELECT *, MAX(e) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r),
s AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR t > reach THEN 1 ELSE 0 END)
         OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT id, make_timestamp(MIN(t))::TIMESTAMPTZ AS session_start, make_timestamp(MAX(e))::TIMESTAMPTZ AS session_end,
       COUNT(*) AS cnt
FROM s GROUP BY id, sid
"""


def window_session_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time sessions where each reading sets its own gap, 1 + (vc mod 10) seconds."""
    df = tables.readings(spark, data_dir, "seq", "id", "vc", "proc_time").where(F.col("vc").isNotNull())
    gap = F.pmod(F.col("vc"), F.lit(10)) + F.lit(1)
    return W.proc_sessions(df, gap=gap)


SESSION_SUMMARY_SQL = """
WITH o AS (
  SELECT seq, id, ts, vc,
         MAX(ts + 60) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM readings WHERE ts IS NOT NULL),
s AS (
  SELECT *, SUM(CASE WHEN reach IS NULL OR ts > reach THEN 1 ELSE 0 END)
         OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o)
SELECT id, MIN(ts) AS session_start, MAX(ts) + 60 AS session_end, COUNT(*) AS cnt,
       CAST(SUM(vc) AS BIGINT) AS vc_sum, MAX(vc) AS vc_max
FROM s GROUP BY id, sid
"""


def session_summary(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Event-time activity sessions per sensor with row count, level sum and peak."""
    return W.session_summary(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"), gap_s)


def window_process(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """User logic over all readings of one sensor and processing-time window.

    The logic here summarises each window it is given: row count, median level
    and level range, with the window bounds.  It is written against whole
    windows in pandas and handed many windows per call."""

    def summarise(windows: pd.DataFrame) -> pd.DataFrame:
        g = windows.groupby(["id", "window_start", "window_end"], sort=False)["vc"]
        out = g.agg(cnt="size", vc_median="median", vc_max="max", vc_min="min").reset_index()
        out["vc_range"] = (out["vc_max"] - out["vc_min"]).astype("Int64")
        return out[["id", "window_start", "window_end", "cnt", "vc_median", "vc_range"]]

    df = tables.readings(spark, data_dir, "id", "vc", "proc_time")
    return W.window_process(df, summarise, "id string, window_start timestamp, window_end timestamp, "
                                           "cnt bigint, vc_median double, vc_range bigint", size_s,
                            per_group=False)


# --- partitioning -----------------------------------------------------------------------------

def repartition_random_job(spark: SparkSession, data_dir: str, n: int = 8, seed: int = 7) -> DataFrame:
    """Readings placed on n partitions pseudo-randomly, stably across retries."""
    return repartition_random(tables.readings(spark, data_dir, "seq"), n, seed).select("seq", "part")


def repartition_round_robin_job(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings spread evenly over n partitions."""
    return repartition_round_robin(tables.readings(spark, data_dir, "seq"), n).select("seq", "part")


def repartition_by_key_job(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings placed so that each sensor id sits in one partition."""
    return repartition_by_key(tables.readings(spark, data_dir, "seq", "id"), n).select("seq", "id", "part")


REPARTITION_CUSTOM_SQL = "SELECT seq, CAST(((seq % 3) + 3) % 3 AS INTEGER) AS part FROM readings"


def repartition_custom_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Readings placed in partition ``seq mod n`` exactly."""
    return repartition_custom(tables.readings(spark, data_dir, "seq"), n).select("seq", "part")
