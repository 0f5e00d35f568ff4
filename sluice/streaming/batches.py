"""Idempotent micro-batch outputs and small carried state for ``foreachBatch`` jobs.

A micro-batch can run more than once: after a crash Spark replays the same
input under the same batch id.  Every table written here is partitioned by
``batch_id`` and each batch overwrites only its own partition, so a replay
replaces what the failed attempt left.  Values carried from one batch to the
next (a watermark, a running count, the last offset per Kafka partition) are
written the same way, and batch ``N`` reads only what batches before ``N``
wrote, so a replay of ``N`` sees exactly what its first attempt saw.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import empty_table

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as batch ``batch_id`` of the parquet table at ``path``, replacing
    any earlier attempt of the same batch."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, BATCH_COLUMN).parquet(path))


def _file_system(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that it lies in."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written by batches (those before ``before`` when given); empty when none yet."""
    if not _exists(spark, path):
        return empty_table(spark, schema + f", {BATCH_COLUMN} bigint")
    df = spark.read.schema(schema + f", {BATCH_COLUMN} bigint").parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
    return df


@contextmanager
def holding() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that caches tables until the block ends."""
    held: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        held.append(df.cache())
        return held[-1]

    try:
        yield hold
    finally:
        for df in held:
            df.unpersist()


class CarriedTable:
    """A table of state handed from one micro-batch to the next.

    Batch ``N`` reads what batch ``N - 1`` left and writes its own folder, so a replay sees
    what its first attempt saw.  With ``keys``, a batch writes only the rows of keys that
    it changed, and every ``every``-th batch the whole table; a read therefore takes at most
    ``every`` folders, named by their numbers, however long the stream has run.  Folders
    that no replay can need are removed if this object wrote them.  With ``several``, a key
    may have many rows, and a batch that changes one of them writes them all.
    """

    def __init__(self, path: str, keys: tuple[str, ...] = (), every: int = 16, schema: str | None = None, several: bool = False):
        self.path, self.keys, self.every, self.schema = path, list(keys), every if keys else 1, schema
        self.several, self.made = several, set()

    def _first(self, batch_id: int) -> int:
        """The last whole table that the batches up to ``batch_id`` wrote."""
        return batch_id - batch_id % self.every

    def _latest(self, rows: DataFrame) -> DataFrame:
        if self.several:
            changed = rows.groupBy(*self.keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
            return rows.join(changed, [*self.keys, BATCH_COLUMN], "left_semi")
        columns = [c for c in rows.columns if c not in (*self.keys, BATCH_COLUMN)]
        newest = F.max_by(F.struct(BATCH_COLUMN, *columns), BATCH_COLUMN).alias("_row")
        return rows.groupBy(*self.keys).agg(newest).select(*self.keys, "_row.*")

    def _read(self, spark: SparkSession, last: int) -> DataFrame:
        found = spark.read.parquet(*[f"{self.path}/{i}" for i in range(self._first(last), last + 1)])
        return self._latest(found) if self.keys else found

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The table that the batches before ``batch_id`` left; before the first, an empty one
        if the schema is known, else None."""
        if batch_id > 0:
            return self._read(spark, batch_id - 1).drop(BATCH_COLUMN)
        return empty_table(spark, self.schema) if self.schema else None

    def values_before(self, spark: SparkSession, batch_id: int) -> tuple:
        """The values of a table of one row; missing ones before the first batch."""
        return self.before(spark, batch_id).first() or (None,) * len(self.schema.split(","))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Leave ``rows`` to the next batch: the changed ones with ``keys``, else all."""
        rows = rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        if self.keys and batch_id > 0 and batch_id == self._first(batch_id):
            rows = self._latest(self._read(rows.sparkSession, batch_id - 1).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.path}/{int(batch_id)}")
        self.made.add(batch_id)
        for old in [i for i in self.made if i < self._first(batch_id - 1)]:
            path, files = _file_system(rows.sparkSession, f"{self.path}/{old}")
            files.delete(path, True)
            self.made.remove(old)

    def last_batch(self, spark: SparkSession) -> int | None:
        """The number of the last batch that left a table."""
        path, files = _file_system(spark, self.path)
        names = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return max(map(int, filter(str.isdigit, names)), default=None)
