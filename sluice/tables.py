"""Loaders for the sensor tables.

Each table is one parquet dataset under a data folder.  Loaders select the
columns a job needs so that the scan reads nothing else (column pruning reaches
the parquet reader), and keep the stored types: event times are epoch seconds
(``bigint``), arrival times are ``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import use_utc

#: Column types of the tables the jobs read.
SCHEMAS = {
    "readings": "seq bigint, id string, ts bigint, vc int, proc_time timestamp",
    "sensor_messages": (
        "line_no bigint, arrived timestamp, kafka_partition int, kafka_offset bigint, "
        "kafka_ts timestamp, msg_key string, value string"
    ),
    "text_lines": "line_id bigint, arrived timestamp, line string",
    "thresholds": "seq bigint, arrived timestamp, value string",
    "valve_events": "seq bigint, key string, ts bigint, proc_time timestamp",
    "flow_samples": "seq bigint, key string, ts bigint, v int, proc_time timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projecting ``columns``."""
    use_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "readings", *columns)


def sensor_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "sensor_messages", *columns)


def text_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "text_lines", *columns)


def thresholds(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "thresholds", *columns)


def valve_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "valve_events", *columns)


def flow_samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "flow_samples", *columns)
