"""Jobs over ``readings`` in event time: watermarks, lateness, late routing,
timers and windowed top-N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import event_time as E
from ..operators import windows as W


def _lateness_sql(size: int, delay: int, grace: int) -> str:
    """Readings with window start/end and lateness status, as a DuckDB CTE body."""
    return f"""
    SELECT seq, id, ts, vc, proc_time, e - {size} AS window_start, e AS window_end,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN m IS NULL OR m - {delay} < e THEN 'on_time'
                WHEN m - {delay} < e + {grace} THEN 'refire'
                ELSE 'late' END AS status
    FROM (SELECT *, ts - ((ts % {size}) + {size}) % {size} + {size} AS e,
                 MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
          FROM readings)
    """


WATERMARK_TRACE_SQL = """
SELECT seq, mx * 1000 AS max_ts_ms, mx * 1000 - 1000 - 1 AS watermark_ms
FROM (SELECT seq, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx FROM readings)
"""


def watermark_trace(spark: SparkSession, data_dir: str, delay_ms: int = 1000) -> DataFrame:
    """For each reading, the largest event time so far and the watermark it gives."""
    return E.watermark_trace(tables.readings(spark, data_dir, "seq", "ts"), delay_ms)


LATE_RECORDS_SQL = f"WITH t AS ({_lateness_sql(10, 3, 2)}) SELECT seq, id, ts, vc FROM t WHERE status = 'late'"


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrive after their 10 s window's 2 s grace period (3 s delay)."""
    return E.late_records(tables.readings(spark, data_dir, "seq", "id", "ts", "vc"), 10, 3, 2)


LATE_DATA_AUDIT_SQL = f"""
WITH t AS ({_lateness_sql(10, 3, 2)})
SELECT date_trunc('hour', proc_time) AS hour, status, COUNT(*) AS cnt FROM t GROUP BY 1, 2
"""


def late_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of on-time, refired, late and time-less readings."""
    return E.late_data_audit(tables.readings(spark, data_dir, "seq", "ts", "proc_time"), 10, 3, 2)


WINDOW_TUMBLING_MONOTONIC_SQL = f"""
WITH t AS ({_lateness_sql(5, 0, 0)})
SELECT id, window_start, COUNT(*) AS cnt FROM t WHERE status = 'on_time' GROUP BY 1, 2
"""


def window_tumbling_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per sensor and 5 s event-time window, dropping any row behind the largest earlier time."""
    return E.window_count_dropping_late(tables.readings(spark, data_dir, "seq", "id", "ts"), 5, 0)


WINDOW_TUMBLING_OUT_OF_ORDER_SQL = f"""
WITH t AS ({_lateness_sql(5, 2, 0)})
SELECT id, window_start, COUNT(*) AS cnt FROM t WHERE status = 'on_time' GROUP BY 1, 2
"""


def window_tumbling_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per sensor and 5 s event-time window, tolerating 2 s of disorder."""
    return E.window_count_dropping_late(tables.readings(spark, data_dir, "seq", "id", "ts"), 5, 2)


WINDOW_ALLOWED_LATENESS_SQL = f"""
WITH t AS ({_lateness_sql(10, 3, 2)}),
o AS (SELECT id, window_start, COUNT(*) AS c FROM t WHERE status = 'on_time' GROUP BY 1, 2),
r AS (SELECT id, window_start, seq, ROW_NUMBER() OVER (PARTITION BY id, window_start ORDER BY seq) AS k
      FROM t WHERE status = 'refire')
SELECT id, window_start, 0 AS firing, NULL::BIGINT AS fire_seq, c AS cnt FROM o
UNION ALL
SELECT r.id, r.window_start, CAST(k - 1 + CASE WHEN o.c IS NULL THEN 0 ELSE 1 END AS INTEGER), r.seq,
       COALESCE(o.c, 0) + k
FROM r LEFT JOIN o USING (id, window_start)
"""


def window_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window firings: one at the watermark and one more per row arriving within the grace period."""
    outs = E.window_allowed_lateness(tables.readings(spark, data_dir, "seq", "id", "ts"), 10, 3, 2)
    return outs["firings"]


EVENT_TIMER_SQL = """
WITH r AS (SELECT seq, id, ts FROM readings WHERE ts IS NOT NULL),
m AS (SELECT seq, ts, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r),
rec AS (SELECT seq AS rec_seq, ts AS mx FROM m WHERE prior IS NULL OR ts > prior),
t AS (SELECT id, ts * 1000 + 5000 AS deadline_ms, MIN(seq) AS set_seq FROM r GROUP BY 1, 2),
tn AS (SELECT *, (deadline_ms + 1 + 999) // 1000 AS need FROM t)
SELECT tn.id, tn.deadline_ms, CASE WHEN rec.rec_seq IS NOT NULL THEN GREATEST(tn.set_seq, rec.rec_seq) END AS fire_seq
FROM tn ASOF LEFT JOIN rec ON tn.need <= rec.mx
"""


def event_timer(spark: SparkSession, data_dir: str, offset_ms: int = 5000) -> DataFrame:
    """Each reading sets a timer at its event time + 5 s; reports which reading made each fire."""
    return E.event_timers(tables.readings(spark, data_dir, "seq", "id", "ts"), offset_ms)


WINDOW_COLLECT_SQL = """
SELECT CAST(vc % 2 AS INTEGER) AS key, ts - ((ts % 10) + 10) % 10 AS window_start, COUNT(*) AS cnt,
       LIST(vc ORDER BY seq) AS vcs
FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2
"""


def window_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and ordered levels per parity key and 10 s event-time window."""
    return W.window_collect(tables.readings(spark, data_dir, "seq", "ts", "vc"), 10)


WINDOW_TOP_N_SQL = """
WITH w AS (
  SELECT ts - ((ts % 5) + 5) % 5 + 5 * k AS window_end, vc
  FROM readings, range(1, 3) r(k) WHERE ts IS NOT NULL AND vc IS NOT NULL),
c AS (SELECT window_end, vc, COUNT(*) AS cnt FROM w GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc ASC) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, vc, cnt FROM r WHERE rank <= 2
"""


def window_top_n(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5, n: int = 2) -> DataFrame:
    """The n most frequent levels across all sensors per sliding event-time window."""
    return W.window_top_n(tables.readings(spark, data_dir, "ts", "vc"), size, slide, n)


STREAM_WINDOW_TOP_N_SQL = """
WITH m AS (
  SELECT ts, vc, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM readings WHERE ts IS NOT NULL),
w AS (
  SELECT ts - ((ts % 5) + 5) % 5 + 5 * k AS window_end, vc, m FROM m, range(1, 3) r(k) WHERE vc IS NOT NULL),
c AS (SELECT window_end, vc, COUNT(*) AS cnt FROM w WHERE m IS NULL OR m - 3 < window_end GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, vc ASC) AS rank FROM c)
SELECT window_end, CAST(rank AS INTEGER) AS rank, vc, cnt FROM r WHERE rank <= 2
"""


def stream_window_top_n_batch(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 5, n: int = 2,
                              delay: int = 3) -> DataFrame:
    """What the streaming top-N emits, computed over the whole table at once: a row
    counts in a window only while the watermark (largest earlier time minus the
    delay) has not passed that window's end."""
    df = tables.readings(spark, data_dir, "seq", "ts", "vc")
    tagged = E.earlier_max(df, "ts", "seq", "_m").where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    rows = (tagged.select(F.explode(W.sliding_ends(F.col("ts"), size, slide)).alias("window_end"), "vc", "_m")
            .where(F.col("_m").isNull() | (F.col("_m") - F.lit(delay) < F.col("window_end"))))
    counts = rows.groupBy("window_end", "vc").agg(F.count(F.lit(1)).alias("cnt"))
    return W.top_n_per_window(counts, n)
