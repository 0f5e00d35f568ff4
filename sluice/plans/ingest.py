"""Jobs over ``sensor_messages``, the raw records of the sensor topic:
parsing, replay removal and an ingest quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..functions.parsing import parse_sensor_value
from ..operators import transforms as X

#: DuckDB form of the strict parser: ``valid``, ``pid``, ``pts``, ``pvc`` per message.
_PARSED_SQL = """
SELECT *,
  (value IS NOT NULL AND len(string_split(value, ',')) >= 3
   AND regexp_full_match(string_split(value, ',')[2], '[+-]?[0-9]+')
   AND TRY_CAST(string_split(value, ',')[2] AS BIGINT) IS NOT NULL
   AND regexp_full_match(string_split(value, ',')[3], '[+-]?[0-9]+')
   AND TRY_CAST(string_split(value, ',')[3] AS INTEGER) IS NOT NULL) IS TRUE AS valid,
  string_split(value, ',')[1] AS pid,
  TRY_CAST(string_split(value, ',')[2] AS BIGINT) AS pts,
  TRY_CAST(string_split(value, ',')[3] AS INTEGER) AS pvc
FROM sensor_messages
"""

PARSE_SENSOR_LINES_SQL = f"""
SELECT line_no, CASE WHEN valid THEN pid END AS id, CASE WHEN valid THEN pts END AS ts,
       CASE WHEN valid THEN pvc END AS vc, valid
FROM ({_PARSED_SQL})
"""


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed strictly into (id, ts, vc) or marked invalid."""
    outs = X.parse_with_rejects(tables.sensor_messages(spark, data_dir, "line_no", "value"))
    return outs["parsed"]


def first_reads(df: DataFrame, order: str = "line_no") -> DataFrame:
    """Keep the first read (smallest ``line_no``) of each (partition, offset) record.

    A record is read at most a few times, so the groups are small whatever the
    skew of the payload.  The ``row_number() = 1`` filter lets Spark keep only the
    first row of each record within each task before the shuffle."""
    w = Window.partitionBy("kafka_partition", "kafka_offset").orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT kafka_partition, kafka_offset, line_no, arrived, msg_key, value FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no) AS rn
  FROM sensor_messages) WHERE rn = 1
"""


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with repeated reads of a record removed (first read kept)."""
    df = tables.sensor_messages(spark, data_dir, "kafka_partition", "kafka_offset", "line_no", "arrived",
                                "msg_key", "value")
    return first_reads(df)


SENSOR_INGEST_QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no) AS rn
  FROM ({_PARSED_SQL}))
SELECT date_trunc('hour', arrived) AS hour, COUNT(*) AS reads,
       COUNT(*) FILTER (WHERE rn > 1) AS repeats,
       COUNT(*) FILTER (WHERE valid) AS valid,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT valid) AS invalid,
       COUNT(*) FILTER (WHERE value IS NULL) AS tombstones
FROM p GROUP BY 1
"""


def sensor_ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of records read, repeats, valid, invalid and tombstone values.

    A read is a repeat when its record was read with a smaller ``line_no``; the
    first read of each record comes from a window over the record's few reads."""
    df = tables.sensor_messages(spark, data_dir, "line_no", "arrived", "kafka_partition", "kafka_offset", "value")
    first = F.min("line_no").over(Window.partitionBy("kafka_partition", "kafka_offset"))
    p = parse_sensor_value(F.col("value"))
    rows = df.select(
        F.date_trunc("hour", F.col("arrived")).alias("hour"),
        (F.col("line_no") > first).alias("_repeat"),
        p["valid"].alias("_valid"), F.col("value").isNull().alias("_tomb"))
    one = F.lit(1)
    return rows.groupBy("hour").agg(
        F.count(one).alias("reads"),
        F.count(F.when(F.col("_repeat"), one)).alias("repeats"),
        F.count(F.when(F.col("_valid"), one)).alias("valid"),
        F.count(F.when(~F.col("_valid") & ~F.col("_tomb"), one)).alias("invalid"),
        F.count(F.when(F.col("_tomb"), one)).alias("tombstones"))


SENSOR_STREAM_INGEST_SQL = f"""
SELECT kafka_partition, kafka_offset, pid AS id, pts AS ts, pvc AS vc, (pts // 3600) * 3600 AS hour
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no) AS rn
      FROM ({_PARSED_SQL})) WHERE rn = 1 AND valid
"""

#: What becomes of each quarantined line when it is read again.
QUARANTINE_REPAIR_SQL = f"""
WITH q AS (
  SELECT kafka_partition, kafka_offset, value, string_split(value, CASE WHEN contains(value, ',') THEN ',' ELSE ';' END) AS f
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no) AS rn
        FROM ({_PARSED_SQL})) WHERE rn = 1 AND value IS NOT NULL AND NOT valid),
t AS (SELECT *, trim(f[2], ' ' || chr(9) || chr(10) || chr(13)) AS f2, trim(f[3], ' ' || chr(9) || chr(10) || chr(13)) AS f3 FROM q),
n AS (
  SELECT *, CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS n2,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS n3 FROM t),
s AS (
  SELECT *, CASE WHEN len(f) < 3 THEN 'fields' WHEN n2 IS NULL THEN 'time' WHEN n3 IS NULL THEN 'level' ELSE 'repaired' END AS status
  FROM n)
SELECT kafka_partition, kafka_offset, value, status, CASE WHEN status = 'repaired' THEN f[1] END AS id,
       CASE WHEN status = 'repaired' THEN n2 END AS ts, CASE WHEN status = 'repaired' THEN n3 END AS vc
FROM s
"""

KAFKA_READ_VALUES_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, value FROM sensor_messages
"""

JDBC_SENSOR_SINK_SQL = f"SELECT pid AS id, pts AS ts, pvc AS vc FROM ({_PARSED_SQL}) WHERE valid"


