"""Sources and sinks: text files, generators, the rolling file sink, JDBC
(embedded Derby, no server) and the Kafka record helpers."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.sources import files as FS
from sluice.sources import generators as G
from sluice.sources import kafka as KF

from .conftest import collect


def test_read_text_lines_line_endings(spark):
    folder = tempfile.mkdtemp(prefix="sluice-text-")
    values = ["plain", "ends with cr\r", "inner\nnewline", "", "tab\tkept", "cr\rinside"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id bigint, line string")
    FS.write_text_lines(df, folder, "line", files=2, order="line_id")
    got = sorted(r.value for r in FS.read_text_lines(spark, folder).collect())
    assert got == sorted(["plain", "ends with cr", "inner", "newline", "", "tab\tkept", "cr", "inside"])


def test_generated_table_ends_with_its_sequence(spark):
    fields = [G.Field("n", "int", "sequence", 5, 8), G.Field("x", "int", "random", 1, 2)]
    assert [r.n for r in G.datagen(spark, 100, fields).orderBy("n").collect()] == [5, 6, 7, 8]
    assert G.datagen(spark, 2, fields).count() == 2


def test_number_sequence_and_datagen(spark):
    assert collect(G.number_sequence(spark, 3)) == [(0, "Number:0"), (1, "Number:1"), (2, "Number:2")]
    a = G.datagen(spark, 5000, G.sensor_fields(5000), seed=7)
    b = G.datagen(spark.range(1).sparkSession, 5000, G.sensor_fields(5000), seed=7).repartition(3)
    assert collect(a) == collect(b)
    stats = a.agg(F.min("id"), F.max("id"), F.min("vc"), F.max("vc"), F.countDistinct("ts"), F.min("ts"),
                  F.max("ts")).first()
    assert tuple(stats) == (1, 10, 1, 100, 5000, 1, 5000)


def test_rolling_file_sink_rolls_and_commits(spark):
    root = tempfile.mkdtemp(prefix="sluice-roll-")
    sink = FS.RollingFileSink(root, prefix="p", suffix=".log", max_bytes=64, tasks=2)
    rows = spark.createDataFrame([(i, f"2026-06-01--0{i % 2}", f"line-{i:04d}") for i in range(40)],
                                 "seq bigint, bucket string, line string")
    sink.write_batch(rows, 0)
    sink.write_batch(rows, 0)  # a replayed batch rewrites the same files
    got = collect(sink.read(spark))
    assert len(got) == 40 and ("2026-06-01--01", "line-0001") in got
    import os

    files = os.listdir(os.path.join(root, "2026-06-01--00"))
    assert len(files) > 2 and all(f.startswith("p-0-") and f.endswith(".log") for f in files)


def test_kafka_helpers_on_kafka_shaped_rows(spark):
    rows = spark.createDataFrame([(0, 1, bytearray(b"s1,1,2\r")), (0, 1, bytearray(b"s1,1,2\r")), (1, 1, None)],
                                 "partition int, offset bigint, value binary")
    assert collect(KF.record_values(rows)) == [(0, 1, "s1,1,2\r"), (1, 1, None)]
    opts = KF.source_options("host:1", "topic", "group")
    assert opts["startingOffsets"] == "earliest" and opts["kafka.group.id"] == "group"
    recs = KF.to_records(spark.createDataFrame([(7, "x y")], "line_id bigint, line string"), "line_id", "line")
    assert collect(KF.latest_per_key(recs.unionByName(recs))) == [("7", "x y")]


def test_read_text_file_without_final_newline(spark):
    import os

    folder = tempfile.mkdtemp(prefix="sluice-text-")
    with open(os.path.join(folder, "data.txt"), "w", encoding="utf-8") as f:
        f.write("hello\nflow\nsensor")
    assert sorted(r.value for r in FS.read_text_lines(spark, folder).collect()) == ["flow", "hello", "sensor"]
