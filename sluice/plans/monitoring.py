"""Monitoring jobs for people who run sensors and the topic they report to: lost records,
incidents above a threshold, and valves that open without effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import tables
from ..operators.joins import with_threshold
from ..operators.scan import count_of, last_of, running

TOPIC_GAP_REPORT_SQL = """
WITH r AS (
  SELECT kafka_partition, kafka_offset, kafka_ts FROM sensor_messages
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no, kafka_ts) = 1),
g AS (
  SELECT *, LAG(kafka_offset) OVER w AS prev, LAG(kafka_ts) OVER w AS before_ts
  FROM r WINDOW w AS (PARTITION BY kafka_partition ORDER BY kafka_offset))
SELECT kafka_partition, prev + 1 AS first_offset, kafka_offset - 1 AS last_offset,
       kafka_offset - prev - 1 AS missing, before_ts, kafka_ts AS after_ts
FROM g WHERE kafka_offset > prev + 1
"""


def _gaps(rows: DataFrame, before: str, after: str) -> DataFrame:
    """The runs of offsets between records ``before`` and ``after``, where there are any."""
    first, last = F.col(f"{before}.offset") + 1, F.col(f"{after}.offset") - 1
    return rows.where(last >= first).select(
        "kafka_partition", first.alias("first_offset"), last.alias("last_offset"),
        (last - first + 1).alias("missing"), F.col(f"{before}.ts").alias("before_ts"), F.col(f"{after}.ts").alias("after_ts"))


def topic_gap_report(spark: SparkSession, data_dir: str, block: int = 1 << 16) -> DataFrame:
    """Runs of offsets never read in each topic partition, so that lost records can be
    read again: where each run starts and ends, and when the records around it were sent.

    A topic has few partitions, so offsets are looked at in blocks of ``block``, each of
    them a group of its own.  Gaps within blocks come from neighbouring records, gaps
    between blocks from one row for each block."""
    df = tables.sensor_messages(spark, data_dir, "kafka_partition", "kafka_offset", "kafka_ts", "line_no")
    blocks = df.withColumn("block", F.floor(F.col("kafka_offset") / block)).repartition("kafka_partition", "block")
    records = blocks.groupBy("kafka_partition", "block", "kafka_offset").agg(
        F.min(F.struct("line_no", "kafka_ts"))["kafka_ts"].alias("ts")
    ).select("kafka_partition", "block", F.struct(F.col("kafka_offset").alias("offset"), "ts").alias("record"))
    in_block = Window.partitionBy("kafka_partition", "block").orderBy("record.offset")
    inside = records.withColumn("before", F.lag("record").over(in_block))
    ends = records.groupBy("kafka_partition", "block").agg(F.min("record").alias("first"), F.max("record").alias("last"))
    between = ends.withColumn("before", F.lag("last").over(Window.partitionBy("kafka_partition").orderBy("block")))
    return _gaps(inside, "before", "record").union(_gaps(between, "before", "first"))


THRESHOLD_INCIDENTS_SQL = """
WITH t AS (
  SELECT seq, TRY_CAST(value AS INTEGER) AS th FROM thresholds
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL),
r AS (SELECT seq, id, vc, proc_time FROM readings WHERE vc IS NOT NULL),
h AS (SELECT r.*, r.vc > COALESCE(t.th, 0) AS high FROM r ASOF LEFT JOIN t ON r.seq > t.seq),
g AS (
  SELECT *, COUNT(*) FILTER (WHERE NOT high) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - (NOT high)::INT AS run
  FROM h)
SELECT MIN(seq) FILTER (WHERE high) AS start_seq, id, arg_min(proc_time, seq) FILTER (WHERE high) AS started,
       COUNT(*) FILTER (WHERE high) AS cnt, MAX(vc) FILTER (WHERE high) AS peak,
       MAX(seq) FILTER (WHERE NOT high) AS cleared_seq, MAX(proc_time) FILTER (WHERE NOT high) AS cleared
FROM g GROUP BY id, run HAVING COUNT(*) FILTER (WHERE high) > 0
"""


def threshold_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each unbroken run of a sensor's readings above the threshold in force:
    its start, length and peak, and the reading that cleared it, if one came.

    The readings at or below the threshold number the runs: those of a run, and the one
    that clears it, have equally many of them before.  Other quiet readings are dropped
    before runs are put together."""
    readings = tables.readings(spark, data_dir, "seq", "id", "vc", "proc_time").where(F.col("vc").isNotNull())
    rows = with_threshold(readings, tables.thresholds(spark, data_dir, "seq", "value"))
    rows = rows.select("seq", "id", "vc", "proc_time", (F.col("vc") > F.col("threshold")).alias("high"))
    numbered = running(rows, {"run": count_of(F.when(~F.col("high"), 1)), "was_high": last_of("high")},
                       keys=["id"], order=["seq"], inclusive=False)
    at = F.struct("seq", "proc_time")
    runs = numbered.where(F.col("high") | F.col("was_high")).groupBy("id", "run").agg(
        F.min(F.when(F.col("high"), at)).alias("start"), F.count(F.when(F.col("high"), 1)).alias("cnt"),
        F.max(F.when(F.col("high"), F.col("vc"))).alias("peak"), F.max(F.when(~F.col("high"), at)).alias("clear"))
    return runs.select(F.col("start.seq").alias("start_seq"), "id", F.col("start.proc_time").alias("started"), "cnt", "peak",
                       F.col("clear.seq").alias("cleared_seq"), F.col("clear.proc_time").alias("cleared"))


VALVE_EFFECT_REPORT_SQL = """
WITH o AS (SELECT DISTINCT key, ts FROM valve_events),
r AS (SELECT * FROM readings WHERE ts IS NOT NULL AND vc IS NOT NULL),
f AS (SELECT key, ts, v FROM flow_samples WHERE v IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY key, ts ORDER BY seq) = 1),
a AS (SELECT id, ts, vc FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY id, ts ORDER BY seq) = 1),
b AS (SELECT id, ts, vc FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY id, ts ORDER BY seq DESC) = 1)
SELECT o.key, o.ts, CASE WHEN f.ts <= o.ts + 3 THEN f.ts END AS flow_ts, CASE WHEN f.ts <= o.ts + 3 THEN f.v END AS flow,
       b.ts AS before_ts, b.vc AS level_before, a.ts AS after_ts, a.vc AS level_after
FROM o ASOF LEFT JOIN f ON o.key = f.key AND o.ts <= f.ts
ASOF LEFT JOIN b ON o.key = b.id AND o.ts > b.ts
ASOF LEFT JOIN a ON o.key = a.id AND o.ts <= a.ts
"""


def valve_effect_report(spark: SparkSession, data_dir: str, within: int = 3) -> DataFrame:
    """For each valve opening, the first flow within ``within`` seconds and the sensor's
    levels just before and after, to find valves that open without effect.

    Openings, flows and levels of a sensor lie in one order of event time.  A running
    "latest value" along it gives what came before an opening, and one against it what
    came after, both split over tasks where a sensor has very many rows."""
    openings = tables.valve_events(spark, data_dir, "key", "ts").distinct()
    flows = tables.flow_samples(spark, data_dir, "key", "ts", "seq", "v").where(F.col("v").isNotNull())
    levels = tables.readings(spark, data_dir, "id", "ts", "seq", "vc").where("ts IS NOT NULL AND vc IS NOT NULL")
    none = F.lit(None).cast("struct<ts:bigint,value:int>")

    def value(column: str):
        return F.struct("ts", F.col(column).alias("value"))

    opened = openings.select("key", "ts", F.lit(None).cast("bigint").alias("seq"), none.alias("level"), none.alias("flow"))
    level = levels.select(F.col("id").alias("key"), "ts", "seq", value("vc").alias("level"), none.alias("flow"))
    flow = flows.select("key", "ts", "seq", none.alias("level"), value("v").alias("flow"))
    # Nulls sort first: an opening comes before the levels of its second, and so misses them.
    earlier = running(opened.union(level), {"before": last_of("level")}, keys=["key"], order=["ts", "seq"])
    # Backwards, it comes after them, and the smallest seq is the last one met.
    back = opened.union(level).union(flow).select(
        "*", (-F.col("ts")).alias("back_ts"), F.col("seq").isNull().alias("opening"), (-F.col("seq")).alias("back_seq"))
    later = running(back, {"after": last_of("level"), "flowed": last_of("flow")}, keys=["key"],
                    order=["back_ts", "opening", "back_seq"])
    flowed = F.when(F.col("flowed.ts") <= F.col("ts") + within, F.col("flowed"))
    return later.where("opening").select("key", "ts", flowed.alias("flowed"), "after").join(
        earlier.where("seq IS NULL").select("key", "ts", "before"), ["key", "ts"]
    ).select("key", "ts", F.col("flowed.ts").alias("flow_ts"), F.col("flowed.value").alias("flow"),
             F.col("before.ts").alias("before_ts"), F.col("before.value").alias("level_before"),
             F.col("after.ts").alias("after_ts"), F.col("after.value").alias("level_after"))
