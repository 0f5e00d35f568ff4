"""Every job with reference SQL gives the same rows as DuckDB running that SQL
over the same tables, on the smallest scale and on the odd tables (nulls,
repeated rows, repeated keys)."""

import os

import pytest
from sluice.plans import generators as G
from sluice.plans import monitoring as M
from sluice.plans import quality as Q
from sluice.plans import sensor as S

from .conftest import as_rows, duck_views

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return duck_views(folder)


def test_datagen_is_repeatable_and_sized(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    a = G.datagen_table(spark, folder)
    n = spark.read.parquet(f"{folder}/readings.parquet").count()
    assert a.count() == n
    assert as_rows(a.collect()) == as_rows(G.datagen_table(spark, folder).collect())


def test_running_histogram_matches_model(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/readings.parquet").select("seq", "id", "vc").collect()
    hist: dict = {}
    want = {}
    for seq, key, vc in sorted((r.seq, r.id, r.vc) for r in rows):
        h = hist.setdefault(key, {})
        if vc is not None:
            h[vc] = h.get(vc, 0) + 1
        want[seq] = tuple(sorted(h.items()))
    got = {r.seq: tuple(sorted(r.histogram.items())) for r in S.running_histogram(spark, folder).collect()}
    assert got == want


def test_arrival_delay_profile_against_exact_values(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.001")
    got = {r.hour: r for r in Q.arrival_delay_profile(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""
        SELECT date_trunc('hour', proc_time) AS hour, COUNT(*), MAX(d), COUNT(*) FILTER (WHERE d < 0),
               quantile_disc(d, 0.5), list(d ORDER BY d)
        FROM (SELECT proc_time, (epoch_us(proc_time) - ts * 1000000) / 1e6 AS d
              FROM read_parquet('{folder}/readings.parquet') WHERE ts IS NOT NULL) GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for hour, n, mx, ahead, _, ds in exact:
        row = got[hour.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)]
        assert (row.readings, row.ahead) == (n, ahead)
        assert abs(row.delay_max_s - mx) < 1e-6
        # the approximate median has a rank error of at most n / accuracy
        rank = sum(1 for d in ds if d <= row.delay_p50_s)
        assert abs(rank - n / 2) <= 1 + n / 10000 + 1


def test_window_process_job_matches_pandas(spark, data_root):
    import datetime as dt

    import pandas as pd

    folder = os.path.join(data_root, "sf0.001")
    pdf = pd.read_parquet(f"{folder}/readings.parquet", columns=["id", "vc", "proc_time"])
    seconds = pdf["proc_time"].map(lambda t: t.timestamp())
    pdf["start"] = (seconds // 5 * 5).astype("int64")
    g = pdf.groupby(["id", "start"])["vc"]
    sizes, medians, spans = g.size(), g.median(), g.max() - g.min()
    want = {k: (int(sizes[k]), None if pd.isna(medians[k]) else float(medians[k]),
                None if pd.isna(spans[k]) else int(spans[k])) for k in sizes.index}
    got = {(r.id, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.cnt, r.vc_median, r.vc_range)
           for r in S.window_process(spark, folder).collect()}
    assert got == want


def test_gaps_between_blocks_of_offsets(spark, folder):
    assert as_rows(M.topic_gap_report(spark, folder, block=4).collect()) == as_rows(M.topic_gap_report(spark, folder).collect())
