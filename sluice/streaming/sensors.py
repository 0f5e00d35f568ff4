"""Structured Streaming jobs over sensor readings and the sensor topic.

Per-key state (the last readings of a sensor) lives in Spark's state store through
``applyInPandasWithState``.  Global arrival-order state (the largest event time
so far, the row count so far, the last offset per topic partition) is a few
values per micro-batch, carried in small tables written idempotently per batch
(see :mod:`sluice.streaming.batches`).  Inside a micro-batch the batch
operators of :mod:`sluice.operators` do the work, so a large batch is still
processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.parsing import parse_sensor_value, repair_sensor_value
from ..operators import joins as J
from ..operators import windows as W
from ..operators.scan import count_of, max_of, running
from .batches import CarriedTable, holding, read_batches, write_batch


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


# --- windows by number of readings, with per-sensor state ------------------------------------

COUNT_WINDOW_SCHEMA = "kind string, id string, fire_seq bigint, first_seq bigint, size int"


def count_window_stream(readings: DataFrame, size: int = 5, slide: int = 2, key: str = "id",
                        order: str = "seq") -> DataFrame:
    """Windows by number of readings on a stream: per sensor, every ``size``-th reading
    closes a 'tumbling' window, and every ``slide``-th one a 'sliding' window of the last
    ``size`` readings (fewer at the start).

    A sensor's state is how many readings it has sent and the last few of them, so
    windows go on across micro-batches and restarts."""

    def fire(k, chunks, state):
        before, tail = state.get if state.exists else (0, [])
        new = np.sort(np.concatenate([chunk[order].to_numpy(np.int64) for chunk in chunks]))
        seqs = np.concatenate([np.asarray(tail, np.int64), new])
        numbers = np.arange(before + 1, before + len(new) + 1)
        start = before - len(tail) + 1  # number of the first reading in seqs
        for kind, every in (("tumbling", size), ("sliding", slide)):
            last = numbers[numbers % every == 0]
            first = np.maximum(last - size + 1, 1)
            yield pd.DataFrame({"kind": kind, "id": k[0], "fire_seq": seqs[last - start], "first_seq": seqs[first - start],
                                "size": (last - first + 1).astype("int32")})
        state.update((before + len(new), seqs[max(0, len(seqs) - size + 1):].tolist()))

    return readings.select(order, key).groupBy(key).applyInPandasWithState(
        fire, COUNT_WINDOW_SCHEMA, "readings long, last array<long>", "append", GroupStateTimeout.NoTimeout)


def append_to_table(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = "5 seconds", partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to a parquet table (exactly once through the file sink log)."""
    w = df.writeStream.format("parquet").option("path", out).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return _start(w, checkpoint, available_now, interval)


# --- threshold alerts with a configuration table --------------------------------------------

THRESHOLD_SCHEMA = "seq bigint, id string, vc int, threshold int"


def threshold_alert_stream(readings: DataFrame, load_thresholds: Callable[[], DataFrame], out: str,
                           checkpoint: str, available_now: bool = True,
                           interval: str | None = "5 seconds") -> StreamingQuery:
    """Threshold alerts on a readings stream.  ``load_thresholds`` returns the
    current configuration table and is re-read for every micro-batch, so updates
    are picked up while the query runs; an alert once written is never revised."""

    def alert(batch: DataFrame, batch_id: int) -> None:
        alerts = J.threshold_alerts(batch.select("seq", "id", "vc"), load_thresholds())
        write_batch(alerts, out, batch_id)

    return _start(readings.writeStream.foreachBatch(alert), checkpoint, available_now, interval)


# --- running count restorable after restart -------------------------------------------------

COUNT_SCHEMA = "seq bigint, n bigint"


def running_count_stream(rows: DataFrame, out: str, state: str, checkpoint: str, order: str = "seq",
                         available_now: bool = True, interval: str | None = "5 seconds") -> StreamingQuery:
    """Running row count of a stream in arrival order.  Each batch records the
    count reached after it in ``state``; the next batch numbers its rows from the
    latest recorded count."""
    spark, totals = rows.sparkSession, CarriedTable(state, schema="total bigint")

    def number(batch: DataFrame, batch_id: int) -> None:
        before = totals.values_before(spark, batch_id)[0] or 0
        numbered = running(batch.select(order), {"_n": count_of(F.lit(1))}, keys=[], order=[order])
        numbered = numbered.select(order, (F.col("_n") + F.lit(before)).alias("n")).cache()
        write_batch(numbered, out, batch_id)
        added = numbered.count()
        totals.write(spark.createDataFrame([(before + added,)], "total bigint"), batch_id)
        numbered.unpersist()

    return _start(rows.writeStream.foreachBatch(number), checkpoint, available_now, interval)


# --- windowed top-N emitted once per closed window ------------------------------------------

TOP_N_SCHEMA = "window_end bigint, rank int, vc int, cnt bigint"


class WindowTopN:
    """Top-N levels per sliding event-time window on a readings stream.

    A row counts in a window while the watermark left by the rows before it (the
    largest earlier event time minus ``delay``) has not passed the window end.
    State is the counts of the windows still open: each micro-batch reads the
    previous batch's open counts, adds its own, emits the windows its watermark
    closed and writes back the ones still open, so the state stays as small as
    the set of open windows however long the stream runs.  :meth:`flush` closes
    the rest at end of input.
    """

    OPEN_SCHEMA = "window_end bigint, vc int, cnt bigint"

    def __init__(self, out: str, work: str, size: int = 10, slide: int = 5, n: int = 2, delay: int = 3):
        self.out, self.size, self.slide, self.n, self.delay = out, size, slide, n, delay
        self.open = CarriedTable(f"{work}/open", schema=self.OPEN_SCHEMA)
        self.marks = CarriedTable(f"{work}/marks", schema="max_ts bigint")

    def _rank(self, counts: DataFrame) -> DataFrame:
        return W.top_n_per_window(counts, self.n)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (before,) = self.marks.values_before(spark, batch_id)
        rows = batch.select("seq", "ts", "vc").where(F.col("ts").isNotNull())
        tagged = running(rows, {"_m": max_of("ts")}, keys=[], order=["seq"], inclusive=False)
        m = F.greatest(F.col("_m"), F.lit(before).cast("bigint")) if before is not None else F.col("_m")
        counted = (tagged.where(F.col("vc").isNotNull()).withColumn("_m", m)
                   .select(F.explode(W.sliding_ends(F.col("ts"), self.size, self.slide)).alias("window_end"),
                           "vc", "_m")
                   .where(F.col("_m").isNull() | (F.col("_m") - F.lit(self.delay) < F.col("window_end")))
                   .groupBy("window_end", "vc").agg(F.count(F.lit(1)).alias("cnt")))
        merged = (self.open.before(spark, batch_id).unionByName(counted)
                  .groupBy("window_end", "vc").agg(F.sum("cnt").alias("cnt")).cache())
        batch_max = rows.agg(F.max("ts")).first()[0]
        seen = [x for x in (before, batch_max) if x is not None]
        new_max = max(seen) if seen else None
        if new_max is None:
            self.open.write(merged, batch_id)
        else:
            hi = new_max - self.delay
            write_batch(self._rank(merged.where(F.col("window_end") <= F.lit(hi))), self.out, batch_id)
            self.open.write(merged.where(F.col("window_end") > F.lit(hi)), batch_id)
        self.marks.write(spark.createDataFrame([(new_max,)], "max_ts bigint"), batch_id)
        merged.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: emit every window the last watermark left open."""
        last = self.marks.last_batch(spark)
        if last is None:
            return
        write_batch(self._rank(self.open.before(spark, last + 1)), self.out, int(last) + 1)

    def start(self, readings: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str | None = "5 seconds") -> StreamingQuery:
        return _start(readings.writeStream.foreachBatch(self.process), checkpoint, available_now, interval)


# --- sensor topic ingest --------------------------------------------------------------------

SENSOR_TABLE_SCHEMA = "kafka_partition int, kafka_offset bigint, id string, ts bigint, vc int"
QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset bigint, raw_value string"
#: The batch that repaired readings are written as; the batches of streams count from 0.
REPAIRED_BATCH = -1
#: Readings of one folder above which several tasks write them.
ROWS_PER_FILE = 1 << 18
#: In a batch with more hours than this, those with few readings share a folder.
MANY_HOURS = 256
FEW_READINGS = 1000


def event_hour(ts: str) -> Column:
    """The start of the hour of an event time in seconds."""
    return F.col(ts) - F.pmod(F.col(ts), F.lit(3600))


class SensorIngest:
    """Consume sensor topic records: drop records already read, parse the lines,
    quarantine the bad ones and append the good ones to a table partitioned by
    event hour.

    A record is identified by ``(kafka_partition, kafka_offset)``; repeats after a
    consumer restart are identical apart from when they were read.  Spark's streaming
    ``dropDuplicates`` keeps every identity read, spread over all state partitions, so
    no record is lost in whatever order a topic is read; for long topics set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps
    that state on disk.  Each batch writes its own partition of the sensor and quarantine
    tables, replaced on replay.

    Nearly every reading from a wrong clock has an hour of its own.  If a batch has very many
    hours, those with few readings share the folder of the null hour, so that the number of
    folders does not grow with the faults; :meth:`sensor_table` gives them their hours."""

    def __init__(self, table: str, quarantine: str):
        self.table, self.quarantine = table, quarantine

    def _add(self, readings: DataFrame, batch_id: int) -> None:
        """Each folder's readings go to one task, or to several if they are very many."""
        rows = readings.select("kafka_partition", "kafka_offset", "id", "ts", "vc", event_hour("ts").alias("_hour"))
        with holding() as hold:
            hours = hold(rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("_n")))
            few, (found, rest) = F.col("_n") < FEW_READINGS, hours.agg(
                F.count(F.lit(1)), F.sum(F.when(F.col("_n") < FEW_READINGS, F.col("_n")))).first()
            own = hours.where(~few | F.lit(found <= MANY_HOURS)).withColumn("hour", F.col("_hour"))
            count = F.coalesce("_n", F.lit(rest or 0))
            file = F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.ceil(count / ROWS_PER_FILE))
            dealt = rows.join(F.broadcast(own), "_hour", "left").repartition("hour", file).drop("_hour", "_n")
            write_batch(dealt, self.table, batch_id, partition_by=("hour",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("kafka_partition", "kafka_offset", "value",
                              parse_sensor_value(F.col("value")).alias("_p")).cache()
        bad = parsed.where(~F.col("_p.valid")).select("kafka_partition", "kafka_offset",
                                                       F.col("value").alias("raw_value"))
        self._add(parsed.where(F.col("_p.valid")).select("kafka_partition", "kafka_offset", "_p.*"), batch_id)
        write_batch(bad, self.quarantine, batch_id)
        parsed.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str | None = "5 seconds") -> StreamingQuery:
        records = messages.select("kafka_partition", "kafka_offset", "value").dropDuplicates(
            ["kafka_partition", "kafka_offset"])
        return _start(records.writeStream.foreachBatch(self.process), checkpoint, available_now, interval)

    def sensor_table(self, spark: SparkSession) -> DataFrame:
        """All readings with their event hours; a filter on ``hour`` reads only the folder of
        that hour and the shared one."""
        rows = read_batches(spark, self.table, SENSOR_TABLE_SCHEMA + ", hour bigint").drop("batch_id")
        return rows.where("hour IS NOT NULL").union(rows.where("hour IS NULL").withColumn("hour", event_hour("ts")))

    def quarantine_table(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine, QUARANTINE_SCHEMA).drop("batch_id")

    def reread(self, spark: SparkSession) -> DataFrame:
        """Every quarantined line read again less strictly, with the fault of those that stay:
        ``kafka_partition, kafka_offset, value, status, id, ts, vc``; see
        :func:`sluice.functions.parsing.repair_sensor_value`."""
        lines = self.quarantine_table(spark).where(F.col("raw_value").isNotNull())
        return lines.select("kafka_partition", "kafka_offset", F.col("raw_value").alias("value"),
                            repair_sensor_value("raw_value").alias("_r")).select(
            "kafka_partition", "kafka_offset", "value", "_r.*")

    def repair(self, spark: SparkSession) -> None:
        """Add the quarantined readings that can be recovered to the sensor table.

        The quarantine keeps every line, and each run writes all repaired ones anew in the place
        of the run before, so a reading is added once however often this runs."""
        self._add(self.reread(spark).where("status = 'repaired'"), REPAIRED_BATCH)


def interval_join_stream(left: DataFrame, right: DataFrame, lo: int = -3, hi: int = 3,
                         watermark_delay_s: int | None = None) -> DataFrame:
    """Interval join of two streams (``left ts + lo <= right ts <= left ts + hi``).

    Without a watermark every row is kept in state and joins whatever its
    lateness, the same pairs the batch join gives.  With a watermark Spark evicts
    rows older than the delay, bounding state and dropping rows that arrive later."""
    lhs = left.select(F.col("seq").alias("left_seq"), F.col("key").alias("lkey"), F.col("ts").alias("left_ts"))
    rhs = right.select(F.col("seq").alias("right_seq"), F.col("key").alias("rkey"),
                       F.col("ts").alias("right_ts"), "v")
    if watermark_delay_s is not None:
        lhs = lhs.withColumn("_lt", F.timestamp_seconds("left_ts")).withWatermark("_lt", f"{watermark_delay_s} seconds")
        rhs = rhs.withColumn("_rt", F.timestamp_seconds("right_ts")).withWatermark("_rt", f"{watermark_delay_s} seconds")
        cond = ((F.col("lkey") == F.col("rkey")) & (F.col("_rt") >= F.col("_lt") + F.expr(f"INTERVAL {lo} SECONDS"))
                & (F.col("_rt") <= F.col("_lt") + F.expr(f"INTERVAL {hi} SECONDS")))
    else:
        cond = ((F.col("lkey") == F.col("rkey")) & (F.col("right_ts") >= F.col("left_ts") + F.lit(lo))
                & (F.col("right_ts") <= F.col("left_ts") + F.lit(hi)))
    return lhs.join(rhs, cond, "inner").select("left_seq", "right_seq", F.col("lkey").alias("key"),
                                               "left_ts", "right_ts", "v")


# --- allowed lateness and late routing ------------------------------------------------------

FIRING_SCHEMA = "id string, window_start bigint, firing int, fire_seq bigint, cnt bigint"
LATE_SCHEMA = "seq bigint, id string, ts bigint, vc int"


class AllowedLateness:
    """Windowed counts that fire when the watermark passes the window end and fire
    again, with the full count, for each row arriving within the grace period;
    rows after the grace period go to a late output.

    Row status follows the per-row rule of :mod:`sluice.operators.event_time`
    with the watermark carried across micro-batches.  A window's on-time rows all
    arrive before it closes, so its on-time count is final by its first refire.
    State is one row per window that can still change (its on-time count, its
    refires so far and whether firing 0 went out); a window leaves the state once
    the watermark passes its end plus the grace period.  :meth:`flush` fires the
    windows still open at end of input.
    """

    OPEN_SCHEMA = "id string, window_start bigint, on_cnt bigint, refires bigint, fired bigint"

    def __init__(self, out: str, work: str, size: int = 10, delay: int = 3, grace: int = 2):
        self.size, self.delay, self.grace = size, delay, grace
        self.firings, self.late = f"{out.rstrip('/')}/firings", f"{out.rstrip('/')}/late"
        self.open = CarriedTable(f"{work}/open", schema=self.OPEN_SCHEMA)
        self.marks = CarriedTable(f"{work}/marks", schema="max_ts bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        from ..operators.event_time import lateness_status

        spark = batch.sparkSession
        (before,) = self.marks.values_before(spark, batch_id)
        rows = batch.select("seq", "id", "ts", "vc").where(F.col("ts").isNotNull())
        tagged = running(rows, {"_m": max_of("ts")}, keys=[], order=["seq"], inclusive=False)
        if before is not None:
            tagged = tagged.withColumn("_m", F.greatest(F.col("_m"), F.lit(before).cast("bigint")))
        end, status = lateness_status("ts", "_m", self.size, self.delay, self.grace)
        tagged = (tagged.withColumn("window_start", end - F.lit(self.size)).withColumn("status", status)
                  .drop("_m").cache())
        write_batch(tagged.where(F.col("status") == "late").select("seq", "id", "ts", "vc"), self.late, batch_id)

        prev = self.open.before(spark, batch_id)
        zero, no = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
        on_b = (tagged.where(F.col("status") == "on_time").groupBy("id", "window_start")
                .agg(F.count(F.lit(1)).alias("on_cnt")).select("id", "window_start", "on_cnt",
                                                                 zero.alias("refires"), no.alias("fired")))
        refires = tagged.where(F.col("status") == "refire").select("id", "window_start", "seq")
        re_b = (refires.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("refires"))
                .select("id", "window_start", zero.alias("on_cnt"), "refires", no.alias("fired")))
        merged = (prev.unionByName(on_b).unionByName(re_b).groupBy("id", "window_start")
                  .agg(F.sum("on_cnt").alias("on_cnt"), F.sum("refires").alias("refires"),
                       F.max("fired").alias("fired"))
                  .cache())

        rank = F.row_number().over(Window.partitionBy("id", "window_start").orderBy("seq"))
        earlier = prev.select("id", "window_start", F.col("refires").alias("_prev"))
        again = (refires.withColumn("_r", rank)
                 .join(merged.select("id", "window_start", "on_cnt"), ["id", "window_start"], "left")
                 .join(earlier, ["id", "window_start"], "left")
                 .select("id", "window_start",
                         (F.when(F.col("on_cnt") > 0, 1).otherwise(0) + F.coalesce(F.col("_prev"), F.lit(0))
                          + F.col("_r") - 1).cast("int").alias("firing"),
                         F.col("seq").alias("fire_seq"),
                         (F.coalesce(F.col("on_cnt"), F.lit(0)) + F.coalesce(F.col("_prev"), F.lit(0))
                          + F.col("_r")).alias("cnt")))

        batch_max = rows.agg(F.max("ts")).first()[0]
        seen = [x for x in (before, batch_max) if x is not None]
        new_max = max(seen) if seen else None
        if new_max is None:
            write_batch(again, self.firings, batch_id)
            self.open.write(merged, batch_id)
        else:
            hi = new_max - self.delay
            closes = (F.col("on_cnt") > 0) & (F.col("fired") == 0) & (F.col("window_start") + F.lit(self.size) <= hi)
            first = merged.where(closes).select("id", "window_start", F.lit(0).alias("firing"),
                                                F.lit(None).cast("bigint").alias("fire_seq"),
                                                F.col("on_cnt").alias("cnt"))
            write_batch(first.unionByName(again), self.firings, batch_id)
            still_open = (merged.withColumn("fired", F.when(closes, F.lit(1).cast("bigint")).otherwise(F.col("fired")))
                          .where(F.col("window_start") + F.lit(self.size + self.grace) > F.lit(hi)))
            self.open.write(still_open, batch_id)
        self.marks.write(spark.createDataFrame([(new_max,)], "max_ts bigint"), batch_id)
        merged.unpersist()
        tagged.unpersist()

    def flush(self, spark: SparkSession) -> None:
        """End of input: fire every window the last watermark left open."""
        last = self.marks.last_batch(spark)
        if last is None:
            return
        pending = self.open.before(spark, last + 1).where((F.col("on_cnt") > 0) & (F.col("fired") == 0))
        write_batch(pending.select("id", "window_start", F.lit(0).alias("firing"),
                                   F.lit(None).cast("bigint").alias("fire_seq"), F.col("on_cnt").alias("cnt")),
                    self.firings, int(last) + 1)

    def start(self, readings: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str | None = "5 seconds") -> StreamingQuery:
        return _start(readings.writeStream.foreachBatch(self.process), checkpoint, available_now, interval)

    def outputs(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {"firings": read_batches(spark, self.firings, FIRING_SCHEMA).drop("batch_id"),
                "late": read_batches(spark, self.late, LATE_SCHEMA).drop("batch_id")}
