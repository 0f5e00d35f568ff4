"""Explicit repartitioning.  Each function returns the rows with ``part``, the
partition they sit in after the exchange (``spark_partition_id``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_part(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.spark_partition_id())


def repartition_random(df: DataFrame, n: int, seed: int = 0, by: str = "seq") -> DataFrame:
    """Pseudo-random placement that is the same on every run and task retry: rows
    are hashed on ``(by, seed)`` rather than drawn from a random generator."""
    return _with_part(df.repartition(n, F.xxhash64(F.col(by), F.lit(seed))))


def repartition_round_robin(df: DataFrame, n: int) -> DataFrame:
    """Even spread regardless of content (Spark's round-robin exchange, which sorts
    each input partition first so that a retried task places rows the same way)."""
    return _with_part(df.repartition(n))


def repartition_by_key(df: DataFrame, n: int, key: str = "id") -> DataFrame:
    """All rows of one key in one partition (hash partitioning on the key)."""
    return _with_part(df.repartition(n, F.col(key)))


def repartition_custom(df: DataFrame, n: int, key: str = "seq") -> DataFrame:
    """Row goes to partition ``key mod n`` exactly (non-negative)."""
    pid = F.pmod(F.col(key), F.lit(n)).cast("int")
    return _with_part(df.repartitionById(n, pid))
