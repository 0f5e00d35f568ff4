"""Data-quality jobs over ``readings``: repeated deliveries, arrival delays (to
choose watermark delays) and sensor ids that only differ in writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables

DEDUPE_READINGS_SQL = """
SELECT seq, id, ts, vc, proc_time, n AS deliveries FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS rn,
         COUNT(*) OVER (PARTITION BY id, ts, vc) AS n
  FROM readings) WHERE rn = 1
"""


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with re-deliveries removed: the first delivery (smallest seq) of each
    (id, ts, vc), with the number of times it was delivered.

    Nulls compare equal here, so two deliveries of a reading without a level are
    one reading.  A reading is delivered a few times at most, so each group is
    small whichever sensor it belongs to."""
    df = tables.readings(spark, data_dir, "seq", "id", "ts", "vc", "proc_time")
    group = Window.partitionBy("id", "ts", "vc")
    return (df.withColumn("_rn", F.row_number().over(group.orderBy("seq")))
            .withColumn("deliveries", F.count(F.lit(1)).over(group))
            .where(F.col("_rn") == 1).drop("_rn"))


def arrival_delay_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per hour of arrival: how far behind its event time each reading arrived.

    Returns ``hour, readings, delay_p50_s, delay_p95_s, delay_p99_s, delay_max_s,
    ahead`` (readings whose event time is after their arrival).  The percentiles
    are approximate (``percentile_approx``, one mergeable sketch per task), which
    is what choosing a watermark delay needs; the maximum and counts are exact."""
    df = tables.readings(spark, data_dir, "ts", "proc_time").where(F.col("ts").isNotNull())
    delay = (F.unix_micros("proc_time") - F.col("ts") * F.lit(1_000_000)) / F.lit(1_000_000.0)
    rows = df.select(F.date_trunc("hour", "proc_time").alias("hour"), delay.alias("d"))
    pct = F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("readings"), pct.alias("_p"), F.max("d").alias("delay_max_s"),
                 F.count(F.when(F.col("d") < 0, 1)).alias("ahead"))
            .select("hour", "readings", F.col("_p")[0].alias("delay_p50_s"), F.col("_p")[1].alias("delay_p95_s"),
                    F.col("_p")[2].alias("delay_p99_s"), "delay_max_s", "ahead"))


#: Full-width digits and the ASCII digits they stand for, in order.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def canonical_id(c):
    """Lower case, without blanks or tabs at either end, full-width digits as ASCII."""
    trimmed = F.regexp_replace(c, "^[ \\t]+|[ \\t]+$", "")
    return F.translate(F.lower(trimmed), FULL_WIDTH_DIGITS, ASCII_DIGITS)


SENSOR_ID_VARIANTS_SQL = f"""
WITH c AS (
  SELECT id, translate(lower(regexp_replace(id, '^[ \\t]+|[ \\t]+$', '', 'g')), '{FULL_WIDTH_DIGITS}', '{ASCII_DIGITS}') AS canonical,
         COUNT(*) AS readings
  FROM readings GROUP BY id),
m AS (SELECT canonical FROM c GROUP BY canonical HAVING COUNT(*) > 1)
SELECT canonical, id, readings FROM c JOIN m USING (canonical)
"""


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids that differ from another id only by case, surrounding blanks or
    tabs, or full-width digits: ``canonical, id, readings`` for every id of such a
    group.  These are different sensors to every other job; this report finds
    ids that were likely meant to be the same."""
    per_id = (tables.readings(spark, data_dir, "id").groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
              .withColumn("canonical", canonical_id(F.col("id"))))
    shared = per_id.groupBy("canonical").agg(F.count(F.lit(1)).alias("_ids")).where(F.col("_ids") > 1)
    return per_id.join(shared, "canonical").select("canonical", "id", "readings")


HOT_SENSOR_REPORT_SQL = """
WITH c AS (SELECT date_trunc('hour', proc_time) AS hour, id, COUNT(*) AS readings FROM readings GROUP BY 1, 2),
t AS (SELECT hour, SUM(readings) AS total FROM c GROUP BY 1)
SELECT c.hour, c.id, c.readings, c.readings::DOUBLE / t.total AS share
FROM c JOIN t USING (hour) WHERE c.readings::DOUBLE / t.total > 0.05
"""


def hot_sensor_report(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Per hour of arrival, the sensors whose share of that hour's readings is above
    ``min_share``: ``hour, id, readings, share``.  These are the keys that decide
    how the running operators and joins split their work."""
    df = tables.readings(spark, data_dir, "id", "proc_time")
    per = df.groupBy(F.date_trunc("hour", "proc_time").alias("hour"), "id").agg(F.count(F.lit(1)).alias("readings"))
    share = F.col("readings").cast("double") / F.sum("readings").over(Window.partitionBy("hour"))
    return per.withColumn("share", share).where(F.col("share") > F.lit(min_share))
