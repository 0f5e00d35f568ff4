"""Generated stand-in data: numbered text lines and sensor-like tables from
field specs.  Values are pure functions of the row index and a seed, so they are
the same however the range is split into tasks and after any task retry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def number_sequence(spark: SparkSession, n: int, prefix: str = "Number:") -> DataFrame:
    """``i, value`` for i in 0..n-1 with ``value = prefix + i``."""
    return spark.range(0, n).select(F.col("id").alias("i"),
                                    F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def number_sequence_stream(spark: SparkSession, n: int, prefix: str = "Number:") -> DataFrame:
    """The same lines as a stream.  Started with the ``availableNow`` trigger, it ends by
    itself after index n-1, and a restart from its checkpoint adds nothing."""
    numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", max(1, n)).load()
    return (numbers.where(F.col("value") < F.lit(n))
            .select(F.col("value").alias("i"), F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value")))


@dataclass(frozen=True)
class Field:
    """One generated column: ``kind`` is ``"random"`` (uniform in [lo, hi]) or
    ``"sequence"`` (lo, lo+1, ... up to hi, where the table ends)."""

    name: str
    type: str
    kind: str
    lo: int
    hi: int


#: The sensor-like spec: random id 1..10, sequence ts 1..n, random vc 1..100.
def sensor_fields(n: int) -> list[Field]:
    return [Field("id", "int", "random", 1, 10), Field("ts", "bigint", "sequence", 1, n),
            Field("vc", "int", "random", 1, 100)]


def _value(f: Field, index: Column, seed: int) -> Column:
    if f.kind == "sequence":
        return (F.lit(f.lo) + index).cast(f.type)
    if f.kind != "random":
        raise ValueError(f"unknown field kind {f.kind!r}")
    span = f.hi - f.lo + 1
    h = F.xxhash64(index, F.lit(seed), F.lit(f.name))
    return (F.lit(f.lo) + F.pmod(h, F.lit(span))).cast(f.type)


def datagen(spark: SparkSession, n: int, fields: list[Field], seed: int = 0) -> DataFrame:
    """``n`` rows generated from ``fields``, or fewer where a sequence ends before; repeatable
    for a seed."""
    idx = F.col("id")
    n = max(0, min([n, *(f.hi - f.lo + 1 for f in fields if f.kind == "sequence")]))
    return spark.range(0, n).select(*[_value(f, idx, seed).alias(f.name) for f in fields])
