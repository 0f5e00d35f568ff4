"""Interval join of two streams with late outputs.

Rows of both sides arrive in one order: arrival time, then left before right,
then ``seq``.  A row is late when both sides have earlier rows and its event
time is below ``min(ML, MR) - delay``, with ``ML`` and ``MR`` the largest event
times of earlier left and right rows.  Late rows go to their own outputs;
the other rows join the other side's rows of the same key within ``bound``.

Each micro-batch:

1. reads the marks ``ML`` and ``MR`` left by the batches before it,
2. tags its rows with the two-level scan (running maxima per side),
3. joins its non-late rows with each other and with the buffered non-late rows
   of earlier batches,
4. writes a new buffer: the old buffer and its own non-late rows, minus the rows
   that no future row can match.  A future non-late row has an event time of at
   least ``min(ML, MR) - delay``, so a buffered row more than ``bound`` below
   that can never match again.

Every output, the marks and the buffer are written under the batch id, so a
replayed batch reads the same inputs and replaces its own outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.joins import interval_join
from ..operators.scan import max_of, running
from .batches import CarriedTable, read_batches, write_batch

ROW_SCHEMA = "seq bigint, key string, ts bigint, v int, side int"
PAIR_SCHEMA = "left_seq bigint, right_seq bigint, key string, left_ts bigint, right_ts bigint, v int"


class IntervalJoinWithLate:
    def __init__(self, out: str, work: str, bound: int = 1, delay: int = 3, time: str = "proc_time"):
        self.out, self.bound, self.delay, self.time = out.rstrip("/"), bound, delay, time
        self.marks = CarriedTable(f"{work}/marks", schema="ml bigint, mr bigint")
        self.buffer = CarriedTable(f"{work}/buffer", schema=ROW_SCHEMA)

    def _paths(self, kind: str) -> str:
        return f"{self.out}/{kind}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ml0, mr0 = self.marks.values_before(spark, batch_id)

        rows = batch.withColumn("_us", F.unix_micros(F.col(self.time)))
        marks = running(rows, {"_ml": max_of(F.when(F.col("side") == 0, F.col("ts"))),
                               "_mr": max_of(F.when(F.col("side") == 1, F.col("ts")))},
                        keys=[], order=["_us", "side", "seq"], range_col="_us", inclusive=False)
        ml = F.greatest(F.col("_ml"), F.lit(ml0).cast("bigint"))
        mr = F.greatest(F.col("_mr"), F.lit(mr0).cast("bigint"))
        late = ml.isNotNull() & mr.isNotNull() & (F.col("ts") < F.least(ml, mr) - F.lit(self.delay))
        tagged = marks.withColumn("_late", late).select("seq", "key", "ts", "v", "side", "_late").cache()

        nul = F.lit(None)
        write_batch(tagged.where((F.col("side") == 0) & F.col("_late")).select(
            F.col("seq").alias("left_seq"), nul.cast("bigint").alias("right_seq"), "key",
            F.col("ts").alias("left_ts"), nul.cast("bigint").alias("right_ts"), nul.cast("int").alias("v")),
            self._paths("late_left"), batch_id)
        write_batch(tagged.where((F.col("side") == 1) & F.col("_late")).select(
            nul.cast("bigint").alias("left_seq"), F.col("seq").alias("right_seq"), "key",
            nul.cast("bigint").alias("left_ts"), F.col("ts").alias("right_ts"), "v"),
            self._paths("late_right"), batch_id)

        fresh = tagged.where(~F.col("_late")).select("seq", "key", "ts", "v", "side")
        buffered = self.buffer.before(spark, batch_id)

        def left(df):
            return df.where(F.col("side") == 0).select(F.col("seq").alias("left_seq"), "key",
                                                       F.col("ts").alias("left_ts"))

        def right(df):
            return df.where(F.col("side") == 1).select(F.col("seq").alias("right_seq"), "key",
                                                       F.col("ts").alias("right_ts"), "v")

        lo, hi = -self.bound, self.bound
        pairs = (interval_join(left(fresh), right(fresh), lo, hi)
                 .unionByName(interval_join(left(fresh), right(buffered), lo, hi))
                 .unionByName(interval_join(left(buffered), right(fresh), lo, hi)))
        write_batch(pairs.select("left_seq", "right_seq", "key", "left_ts", "right_ts", "v"),
                    self._paths("matched"), batch_id)

        new_marks = tagged.agg(F.max(F.when(F.col("side") == 0, F.col("ts"))).alias("ml"),
                               F.max(F.when(F.col("side") == 1, F.col("ts"))).alias("mr")).first()
        ml1 = max([x for x in (ml0, new_marks["ml"]) if x is not None], default=None)
        mr1 = max([x for x in (mr0, new_marks["mr"]) if x is not None], default=None)
        keep = buffered.unionByName(fresh)
        if ml1 is not None and mr1 is not None:
            keep = keep.where(F.col("ts") >= F.lit(min(ml1, mr1) - self.delay - self.bound))
        self.buffer.write(keep, batch_id)
        self.marks.write(spark.createDataFrame([(ml1, mr1)], "ml bigint, mr bigint"), batch_id)
        tagged.unpersist()

    def start(self, left: DataFrame, right: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str | None = "5 seconds") -> StreamingQuery:
        both = (left.select("seq", "key", "ts", F.lit(None).cast("int").alias("v"), self.time,
                            F.lit(0).alias("side"))
                .unionByName(right.select("seq", "key", "ts", "v", self.time, F.lit(1).alias("side"))))
        w = both.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        return w.start()

    def outputs(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {kind: read_batches(spark, self._paths(kind), PAIR_SCHEMA).drop("batch_id")
                for kind in ("matched", "late_left", "late_right")}
