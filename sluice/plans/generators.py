"""Generated stand-in tables sized by the real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..sources.generators import datagen, number_sequence, sensor_fields


def number_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Number:i' lines, one per text line (n = row count of text_lines)."""
    n = tables.text_lines(spark, data_dir, "line_id").count()
    return number_sequence(spark, n)


def datagen_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stand-in readings from field specs, one per reading (n = row count of readings)."""
    n = tables.readings(spark, data_dir, "seq").count()
    return datagen(spark, n, sensor_fields(n), seed)


NUMBER_SEQUENCE_SQL = """
SELECT i, 'Number:' || CAST(i AS VARCHAR) AS value
FROM (SELECT unnest(range(COUNT(*))) AS i FROM text_lines)
"""
