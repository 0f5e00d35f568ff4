"""Jobs over ``text_lines``: tokenizing and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import text as T
from ..operators import transforms as X

#: DuckDB form of the tokenizer: split on single spaces, Java style.
_TOKENS_SQL = """
SELECT line_id, arrived,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS toks
FROM text_lines
"""

TOKENIZE_SQL = f"""
SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM ({_TOKENS_SQL})
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line split into words on single spaces, with positions."""
    return T.tokenize(tables.text_lines(spark, data_dir, "line_id", "line"))


BATCH_WORD_COUNT_SQL = f"SELECT token AS word, COUNT(*) AS cnt FROM ({TOKENIZE_SQL}) GROUP BY 1"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each word over all lines."""
    return T.word_count(tables.text_lines(spark, data_dir, "line"))


STREAM_WORD_COUNT_SQL = f"""
SELECT line_id, pos, token AS word,
       ROW_NUMBER() OVER (PARTITION BY token ORDER BY line_id, pos) AS n
FROM ({TOKENIZE_SQL})
"""


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word occurrence, how many times the word has been seen so far."""
    return T.word_count_running(tables.text_lines(spark, data_dir, "line_id", "line"))


WORD_COUNT_WINDOWED_SQL = f"""
SELECT make_timestamp(epoch_us(arrived) - epoch_us(arrived) % 5000000)::TIMESTAMPTZ AS window_start,
       token AS word, COUNT(*) AS cnt
FROM (SELECT arrived, unnest(toks) AS token FROM ({_TOKENS_SQL})) GROUP BY 1, 2
"""


def word_count_windowed(spark: SparkSession, data_dir: str, size_s: float = 5) -> DataFrame:
    """Word counts per tumbling processing-time window."""
    return T.word_count_windowed(tables.text_lines(spark, data_dir, "arrived", "line"), size_s)


CONNECT_CO_MAP_SQL = """
SELECT 'readings' AS source, seq AS id, CAST(vc AS VARCHAR) AS value FROM readings
UNION ALL
SELECT 'text_lines' AS source, line_id AS id, line AS value FROM text_lines
"""


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers (levels) and strings (text lines), each mapped by its own function to text."""
    ints = tables.readings(spark, data_dir, "seq", "vc")
    strings = tables.text_lines(spark, data_dir, "line_id", "line")
    return X.connect_co_map(
        ints, strings,
        lambda d: d.select(F.lit("readings").alias("source"), F.col("seq").alias("id"),
                           F.col("vc").cast("string").alias("value")),
        lambda d: d.select(F.lit("text_lines").alias("source"), F.col("line_id").alias("id"),
                           F.col("line").alias("value")))


UNION_ALL_SQL = """
SELECT vc AS value FROM readings
UNION ALL SELECT v FROM flow_samples
UNION ALL SELECT TRY_CAST(value AS INTEGER) FROM thresholds
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels, flow values and threshold strings converted to integers, merged with repeats."""
    a = tables.readings(spark, data_dir, "vc").select(F.col("vc").alias("value"))
    b = tables.flow_samples(spark, data_dir, "v").select(F.col("v").alias("value"))
    c = X.strings_to_ints(tables.thresholds(spark, data_dir, "value"), "value")
    return X.union_all(a, b, c)
