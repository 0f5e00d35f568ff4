"""Structured Streaming jobs over text lines: a folder of text files as a line
stream and restartable word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import java_split
from .batches import read_batches, write_batch


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of ``folder`` as an unbounded stream of lines (``value``).

    Lines end at ``\\n``, ``\\r`` or ``\\r\\n``.  Each file is taken once; the
    checkpoint of the consuming query records which files were taken."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files of ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def deliver_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                  interval: str | None = "5 seconds") -> StreamingQuery:
    """Append every streamed line once to the parquet folder ``out``.

    Spark's file sink records each committed batch in ``out/_spark_metadata``; a
    batch replayed after a crash replaces its own files, so readers of ``out``
    see every line exactly once."""
    return _start(lines.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, available_now, interval)


WORD_TOTALS_SCHEMA = "word string, cnt bigint"


def restartable_word_count(lines: DataFrame, out: str, checkpoint: str, line: str = "line",
                           available_now: bool = True, interval: str | None = "5 seconds") -> StreamingQuery:
    """Keep word totals of a line stream in the table at ``out``.

    Totals live in Spark's checkpointed state store; each micro-batch writes the
    new totals of the words it changed as its own partition of ``out``
    (idempotent on replay).  :func:`word_totals` reads the latest total per word.
    """
    counts = (lines.select(F.explode(java_split(F.col(line))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("word", "cnt"), out, batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint,
                  available_now, interval)


def word_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals written by :func:`restartable_word_count` (the latest per word)."""
    rows = read_batches(spark, out, WORD_TOTALS_SCHEMA)
    return rows.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))
