"""SQL over tables and streams: views and declared sink tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def query_view(df: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``df`` (a table or a stream) as temporary view ``view`` and run ``query``.

    The same query text works on a streaming DataFrame; the result is then a stream."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)


SENSOR_SINK_COLUMNS = "seq BIGINT, id STRING, ts BIGINT, vc INT"


def insert_select(df: DataFrame, location: str, columns: str = SENSOR_SINK_COLUMNS,
                  sink: str | None = None, source: str | None = None) -> DataFrame:
    """Declare a parquet sink table with ``columns`` at ``location`` in SQL, copy
    ``df`` into it with ``INSERT INTO ... SELECT`` and return the sink's rows."""
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:8]
    sink = sink or f"sensor_sink_{tag}"
    source = source or f"sensor_source_{tag}"
    names = [c.strip().split()[0] for c in columns.split(",")]
    df.createOrReplaceTempView(source)
    spark.sql(f"CREATE TABLE {sink} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"INSERT INTO {sink} SELECT {', '.join(names)} FROM {source}")
    return spark.table(sink)
