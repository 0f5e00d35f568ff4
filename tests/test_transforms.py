"""Stateless operators and repartitioning on small inputs built here."""

from pyspark.sql import functions as F

from sluice.operators import partitioning as P

from .conftest import collect


def sensors(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], "seq bigint, id string, ts bigint, vc int")


def test_repartition_custom_places_rows_exactly(spark):
    df = spark.createDataFrame([(i,) for i in range(6)], "seq bigint")
    assert collect(P.repartition_custom(df, 3)) == [(0, 0), (1, 1), (2, 2), (3, 0), (4, 1), (5, 2)]


def test_repartitions_keep_rows_and_place_keys(spark):
    df = spark.createDataFrame([(i, f"s{i % 7}") for i in range(2000)], "seq bigint, id string")
    rr = P.repartition_round_robin(df, 8)
    sizes = [r["count"] for r in rr.groupBy("part").count().collect()]
    assert sum(sizes) == 2000 and max(sizes) - min(sizes) <= 16
    by_key = P.repartition_by_key(df, 8)
    assert by_key.groupBy("id").agg(F.countDistinct("part").alias("n")).where("n > 1").count() == 0
    a = collect(P.repartition_random(df, 8, seed=1), "seq", "part")
    b = collect(P.repartition_random(df.repartition(5), 8, seed=1), "seq", "part")
    assert a == b and len(a) == 2000


def test_command_line_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    from sluice.__main__ import jobs, main

    assert {"window_top_n", "jump_alert", "batch_word_count"} <= set(jobs())
    assert main(["list"]) == 0 and "window_top_n" in capsys.readouterr().out
    out = str(tmp_path / "top")
    assert main(["run", "window_top_n", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_sql_over_view_fixture(spark):
    from sluice.operators.sql import insert_select, query_view

    df = sensors(spark, [("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3)])
    got = query_view(df, "sensor", "SELECT id, ts, vc FROM sensor WHERE ts > 1")
    assert collect(got) == [("s2", 2, 2), ("s3", 3, 3)]
    import tempfile

    sink = insert_select(df.select("seq", "id", "ts", "vc"), location=tempfile.mkdtemp(prefix="sluice-sink-") + "/t")
    assert collect(sink) == collect(df.select("seq", "id", "ts", "vc"))
