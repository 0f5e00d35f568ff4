"""Streams that pick up each micro-batch where the one before left off.

Inside a batch the batch operators do the work, so that a hot sensor's rows are split; what
they need of earlier rows is carried in small tables (:class:`CarriedTable`).  How rows fall
into batches changes no result."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.parsing import parse_sensor_value
from ..functions.time import aligned_start
from ..operators.running import jump_alert
from ..operators.scan import max_of, running, sum_of
from ..operators.silence import silence_alerts
from ..operators.stats import sensor_stats
from ..operators.text import tokenize
from ..operators.windows import process_windows
from .batches import CarriedTable, holding, read_batches, write_batch


class CarriedStream:
    """A stream of rows whose results go to the table ``out``, batch by batch."""

    schema: str

    def __init__(self, out: str):
        self.out = out

    def process(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def start(self, readings: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str = "5 seconds") -> StreamingQuery:
        writer = readings.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def results(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.out, self.schema).drop("batch_id")


class SensorStats(CarriedStream):
    """Every sensor's running statistics after each of its readings; see
    :func:`sluice.operators.stats.sensor_stats`."""

    schema = ("seq bigint, id string, first_ts bigint, vc_max int, max_seq bigint, max_ts bigint, ts_sum bigint, "
              "vc_sum bigint, vc_avg double, vc_cnt bigint, top array<int>, stored int")

    def __init__(self, out: str, work: str):
        super().__init__(out)
        self.sensors, self.levels = CarriedTable(f"{work}/sensors", ("id",)), CarriedTable(f"{work}/levels", ("id", "vc"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with holding() as hold:
            stats, kept, levels = sensor_stats(
                batch, self.sensors.before(spark, batch_id), self.levels.before(spark, batch_id), hold=hold)
            write_batch(stats, self.out, batch_id)
            self.sensors.write(kept, batch_id)
            self.levels.write(levels, batch_id)


class SilenceAlerts(CarriedStream):
    """An alert when a sensor has sent no newer reading for ``timeout`` seconds of event
    time; see :func:`sluice.operators.silence.silence_alerts`."""

    schema = "id string, last_ts bigint, fire_seq bigint"

    def __init__(self, out: str, work: str, timeout: int = 600):
        super().__init__(out)
        self.timeout, self.timers = timeout, CarriedTable(f"{work}/timers", ("id",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with holding() as hold:
            alerts, timers = silence_alerts(batch, self.timeout, self.timers.before(batch.sparkSession, batch_id), hold=hold)
            write_batch(alerts, self.out, batch_id)
            self.timers.write(timers, batch_id)


class JumpAlerts(CarriedStream):
    """Readings whose level differs by more than ``limit`` from their sensor's level before;
    see :func:`sluice.operators.running.jump_alert`.

    A sensor's last level is carried, and stands before its first reading of the next batch."""

    schema = "seq bigint, id string, vc int, prev_vc int"

    def __init__(self, out: str, work: str, limit: int = 10):
        super().__init__(out)
        self.limit, self.levels = limit, CarriedTable(f"{work}/levels", ("id",), schema="id string, vc int")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with holding() as hold:
            rows = hold(batch.select("seq", "id", "vc").where(F.col("vc").isNotNull()))
            start = F.lit(rows.agg(F.min("seq") - 1).first()[0]).cast("bigint")
            known = self.levels.before(batch.sparkSession, batch_id).join(rows.select("id").distinct(), "id", "left_semi")
            alerts = jump_alert(known.select(start.alias("seq"), "id", "vc").union(rows), self.limit)
            write_batch(alerts.where(F.col("seq") > start), self.out, batch_id)
            self.levels.write(rows.groupBy("id").agg(F.max_by("vc", "seq").alias("vc")), batch_id)


class RunningWords(CarriedStream):
    """For each word of a stream of lines, how many times it has been seen so far, in
    ``(line_id, pos)`` order; see :func:`sluice.operators.text.word_count_running`."""

    schema = "line_id bigint, pos int, word string, n bigint"

    def __init__(self, out: str, work: str):
        super().__init__(out)
        self.totals = CarriedTable(f"{work}/totals", ("word",), schema="word string, n bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with holding() as hold:
            words = hold(tokenize(batch).select("line_id", "pos", F.col("token").alias("word"), F.lit(1).cast("bigint").alias("n")))
            start = F.lit(words.agg(F.min("line_id") - 1).first()[0]).cast("bigint")
            known = self.totals.before(batch.sparkSession, batch_id).join(words.select("word").distinct(), "word", "left_semi")
            rows = hold(known.select(start.alias("line_id"), F.lit(0).alias("pos"), "word", "n").union(words))
            counted = running(rows, {"seen": sum_of("n")}, keys=["word"], order=["line_id", "pos"])
            write_batch(counted.where(F.col("line_id") > start).select("line_id", "pos", "word", F.col("seen").alias("n")),
                        self.out, batch_id)
            self.totals.write(rows.groupBy("word").agg(F.sum("n").alias("n")), batch_id)


class LatestLevels:
    """A table with each sensor's newest level, kept from a stream of topic records.

    Records read again change nothing, nor do late readings, nor times more than ``ahead``
    seconds after the record was sent, which come from wrong clocks.  To tell a record read
    again from a new one of the same second, the table holds all records of a sensor's newest
    second; :meth:`levels` returns the one that was read last."""

    def __init__(self, table: str, ahead: int = 3600):
        self.ahead = ahead
        self.newest = CarriedTable(table, ("id",), several=True, schema=(
            "id string, ts bigint, kafka_partition int, kafka_offset bigint, line_no bigint, vc int, arrived timestamp"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        record = ["kafka_partition", "kafka_offset", "line_no", "arrived"]
        with holding() as hold:
            reads = batch.select(*record, "kafka_ts", parse_sensor_value("value").alias("read")).where("read.valid")
            reads = hold(reads.where(F.col("read.ts") <= F.unix_seconds("kafka_ts") + self.ahead).select(*record, "read.*").drop("valid"))
            known = self.newest.before(batch.sparkSession, batch_id).join(reads.select("id").distinct(), "id", "left_semi")
            rows = hold(known.unionByName(reads))
            latest = rows.join(rows.groupBy("id").agg(F.max("ts").alias("ts")), ["id", "ts"], "left_semi")
            first = latest.groupBy("id", "ts", "kafka_partition", "kafka_offset").agg(
                F.min_by(F.struct("line_no", "vc", "arrived"), "line_no").alias("first"))
            self.newest.write(first.select("id", "ts", "kafka_partition", "kafka_offset", "first.*"), batch_id)

    start = CarriedStream.start

    def levels(self, spark: SparkSession) -> DataFrame:
        """One row per sensor: ``id, ts, vc, arrived``."""
        last = self.newest.last_batch(spark)
        rows = self.newest.before(spark, 0 if last is None else last + 1)
        return rows.groupBy("id").agg(F.max_by(F.struct("ts", "vc", "arrived"), "line_no").alias("newest")).select("id", "newest.*")


#: Each sensor's newest level over the table ``sensor_messages`` as DuckDB SQL.
LATEST_LEVELS_SQL = """
WITH p AS (
  SELECT *, string_split(value, ',') AS f FROM sensor_messages
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY line_no) = 1),
v AS (
  SELECT f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(f[3] AS INTEGER) AS vc, arrived, line_no, kafka_ts
  FROM p WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+'))
SELECT id, ts, vc, arrived FROM v
WHERE ts IS NOT NULL AND vc IS NOT NULL AND ts <= epoch_us(kafka_ts) / 1000000 + 3600
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts DESC, line_no DESC) = 1
"""


class HourlyFigures:
    """Hourly figures of each sensor, published ``delay`` seconds of event time after the
    hour's end and corrected for every later reading.

    The table keeps, beside an hour's figures over all readings, those over the readings that
    came in time.  The two differ in a late reading, so corrected hours can be listed with
    their figures before and after."""

    KEYS = ("id", "hour")
    SUMS = ("cnt", "vc_n", "vc_sum")

    def __init__(self, work: str, delay: int = 3):
        self.delay = delay
        figures = "cnt{0} bigint, vc_n{0} bigint, vc_sum{0} bigint, vc_max{0} int"
        self.hours = CarriedTable(f"{work}/hours", self.KEYS, schema=(
            "id string, hour bigint, " + figures.format("_before") + ", " + figures.format("_after")))
        self.newest = CarriedTable(f"{work}/newest", schema="ts bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = F.lit(self.newest.values_before(spark, batch_id)[0]).cast("bigint")
        with holding() as hold:
            readings = hold(batch.where(F.col("ts").isNotNull()).select("seq", "id", "ts", "vc"))
            rows = running(readings, {"seen": max_of("ts")}, order=["seq"], inclusive=False).select(
                "id", aligned_start("ts", 3600).alias("hour"), "vc", F.greatest("seen", newest).alias("seen"))
            late = F.coalesce(F.col("seen") - self.delay >= F.col("hour") + 3600, F.lit(False))
            figures = []
            for name, counts in (("before", ~late), ("after", F.lit(True))):
                vc = F.when(counts, F.col("vc"))
                figures += [F.count(F.when(counts, 1)).alias(f"cnt_{name}"), F.count(vc).alias(f"vc_n_{name}"),
                            F.sum(vc.cast("bigint")).alias(f"vc_sum_{name}"), F.max(vc).alias(f"vc_max_{name}")]
            fresh = hold(rows.groupBy(*self.KEYS).agg(*figures))
            known = self.hours.before(spark, batch_id).join(fresh.select(*self.KEYS), [*self.KEYS], "left_semi")
            changed = known.unionByName(fresh).groupBy(*self.KEYS).agg(*[
                (F.max if c.startswith("vc_max") else F.sum)(c).alias(c) for c in fresh.columns[2:]])
            self.hours.write(changed, batch_id)
            self.newest.write(readings.agg(F.greatest(F.max("ts"), newest).alias("ts")), batch_id)

    start = CarriedStream.start

    def _figures(self, spark: SparkSession, *names: str) -> DataFrame:
        last = self.hours.last_batch(spark)
        hours = self.hours.before(spark, 0 if last is None else last + 1)
        figures = [c for n in names for c in (
            F.col(f"cnt_{n}"), F.try_divide(f"vc_sum_{n}", f"vc_n_{n}").alias(f"avg_{n}"), F.col(f"vc_max_{n}").alias(f"max_{n}"))]
        return hours.select(*self.KEYS, *figures)

    def published(self, spark: SparkSession) -> DataFrame:
        """The figures of all hours that are over, corrected: ``id, hour, cnt, avg, max``."""
        last = self.newest.last_batch(spark)
        newest = self.newest.values_before(spark, 0 if last is None else last + 1)[0]
        closed = self._figures(spark, "after").where(F.col("hour") + 3600 + self.delay <= F.lit(newest).cast("bigint"))
        return closed.toDF("id", "hour", "cnt", "avg", "max")

    def corrections(self, spark: SparkSession) -> DataFrame:
        """The hours corrected after they were published, with their figures before and after."""
        return self._figures(spark, "before", "after").where("cnt_before < cnt_after")


#: Corrected hours over the table ``readings`` as DuckDB SQL.
HOURLY_CORRECTIONS_SQL = """
WITH r AS (
  SELECT id, vc, ts - ((ts % 3600) + 3600) % 3600 AS hour,
    MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, COALESCE(seen - 3 >= hour + 3600, false) AS late FROM r)
SELECT id, hour, COUNT(*) FILTER (WHERE NOT late) AS cnt_before, AVG(vc) FILTER (WHERE NOT late) AS avg_before,
  MAX(vc) FILTER (WHERE NOT late) AS max_before, COUNT(*) AS cnt_after, AVG(vc) AS avg_after, MAX(vc) AS max_after
FROM l GROUP BY id, hour HAVING bool_or(late)
"""


class WindowProcess(CarriedStream):
    """User logic over whole event-time windows, once the watermark has closed them.

    ``logic`` and ``per_group`` are those of :func:`sluice.operators.windows.window_process`;
    a window's rows come in ``seq`` order.  A row is late, and dropped, if the newest event
    time before it, less ``delay``, has reached its window's end.  The rows of open windows
    are carried from batch to batch; :meth:`flush` hands over what is open at the end."""

    def __init__(self, out: str, work: str, logic: Callable, schema: str, size: int = 5, delay: int = 2, per_group: bool = True):
        super().__init__(out)
        self.logic, self.schema, self.size, self.delay, self.per_group = logic, schema, size, delay, per_group
        self.open, self.newest = CarriedTable(f"{work}/open"), CarriedTable(f"{work}/newest")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, held = self.newest.before(spark, batch_id), self.open.before(spark, batch_id)
        newest = before.first()[0] if before is not None else None
        rows = batch.where(F.col("ts").isNotNull())
        seen = F.greatest("_seen", F.lit(newest).cast("bigint"))
        start = aligned_start("ts", self.size)
        rows = running(rows, {"_seen": max_of("ts")}, order=["seq"], inclusive=False).withColumn("_seen", seen).select(
            *batch.columns, start.alias("window_start"), (start + self.size).alias("window_end"), "_seen")
        rows = rows.where(F.col("_seen").isNull() | (F.col("_seen") - self.delay < F.col("window_end"))).drop("_seen")
        rows = (rows if held is None else held.unionByName(rows)).cache()
        newest = batch.agg(F.greatest(F.max("ts"), F.lit(newest).cast("bigint")).alias("ts")).first()[0]
        closed = F.coalesce(F.col("window_end") <= F.lit(newest).cast("bigint") - self.delay, F.lit(False))
        self._hand_over(rows.where(closed), batch_id)
        self.open.write(rows.where(~closed), batch_id)
        self.newest.write(spark.createDataFrame([(newest,)], "ts bigint"), batch_id)
        rows.unpersist()

    def _hand_over(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(process_windows(rows, self.logic, self.schema, order=["seq"], per_group=self.per_group), self.out, batch_id)

    def flush(self, spark: SparkSession) -> None:
        """Close all windows at the end of input."""
        last = self.open.last_batch(spark)
        if last is not None:
            self._hand_over(self.open.before(spark, last + 1), last + 1)


MEDIAN_SCHEMA = "id string, window_start bigint, window_end bigint, cnt bigint, vc_median int"


def median_levels(windows: pd.DataFrame) -> pd.DataFrame:
    """Logic for :class:`WindowProcess`: each window's rows and median level, which a single
    faulty reading can't distort.  Of an even number of levels the lower middle one counts."""
    levels = windows.groupby(["id", "window_start", "window_end"], sort=False)["vc"]
    out = pd.DataFrame({"cnt": levels.size(), "vc_median": levels.quantile(0.5, interpolation="lower").astype("Int64")})
    return out.reset_index()


#: Medians of closed windows over the table ``readings`` as DuckDB SQL.
MEDIAN_LEVELS_SQL = """
WITH r AS (
  SELECT *, ts - ((ts % 5) + 5) % 5 AS window_start,
    MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM readings WHERE ts IS NOT NULL)
SELECT id, window_start, window_start + 5 AS window_end, COUNT(*) AS cnt, quantile_disc(vc, 0.5) AS vc_median
FROM r WHERE seen IS NULL OR seen - 2 < window_start + 5 GROUP BY ALL
"""
