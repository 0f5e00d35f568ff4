"""Kafka topics as sources and sinks.

Connection settings (servers, topic, group id, security options) are always
caller arguments.  Spark's Kafka sink delivers at least once, so records carry a
stable key and readers drop repeats of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def source_options(servers: str, topic: str, group_id: str, starting: str = "earliest",
                   extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``format("kafka")``: read ``topic`` from the earliest offsets of
    every partition with the caller's consumer group id."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "kafka.group.id": group_id,
    }
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str, streaming: bool = True,
               extra: dict[str, str] | None = None) -> DataFrame:
    """The topic's records (``key, value, topic, partition, offset, timestamp, ...``)."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**source_options(servers, topic, group_id, extra=extra)).load()


def record_values(records: DataFrame) -> DataFrame:
    """One row per record (``partition, offset``), its value decoded as UTF-8 text;
    null for a tombstone.  Records read more than once appear once."""
    one = records.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                         F.col("value").cast("string").alias("value"))
    return one.dropDuplicates(["kafka_partition", "kafka_offset"])


def to_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Records for the Kafka sink: ``key`` and ``value`` as UTF-8 bytes."""
    return df.select(F.col(key).cast("string").cast("binary").alias("key"),
                     F.col(value).cast("string").cast("binary").alias("value"))


def sink_options(servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers, "topic": topic}
    opts.update(extra or {})
    return opts


def write_topic(records: DataFrame, servers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Write ``key, value`` records to the topic (batch)."""
    records.write.format("kafka").options(**sink_options(servers, topic, extra)).save()


def write_topic_stream(records: DataFrame, servers: str, topic: str, checkpoint: str,
                       extra: dict[str, str] | None = None):
    """Write a stream of ``key, value`` records to the topic (at least once)."""
    return (records.writeStream.format("kafka").options(**sink_options(servers, topic, extra))
            .option("checkpointLocation", checkpoint).start())


def latest_per_key(records: DataFrame) -> DataFrame:
    """Records read back from a topic with repeats of a key removed: ``key, value`` as text."""
    return (records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
            .dropDuplicates(["key"]))
