"""Running operators: the keyed-state fixture, ties, count windows, and a
comparison with a row-at-a-time model on random input with hot keys, split
into many buckets so that carried values cross bucket boundaries."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sluice.operators import running as R
from sluice.operators import scan

from .conftest import collect

T0 = dt.datetime(2026, 6, 1)

# seq, id, proc_time (seconds after T0), vc
KEYED_FIXTURE = [(1, "s1", 0, 15), (2, "s1", 1, 5), (3, "s2", 2, 10), (4, "s1", 4, 16), (5, "s1", 8, 5),
                 (6, "s1", 9, 4)]


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(s, k, T0 + dt.timedelta(seconds=t), v) for s, k, t, v in KEYED_FIXTURE]
    return spark.createDataFrame(rows, "seq bigint, id string, proc_time timestamp, vc int")


@pytest.mark.parametrize("rpb", [None, 1, 2])
def test_keyed_state_fixture(keyed, rpb):
    assert collect(R.running_sum(keyed, rows_per_bucket=rpb)) == [
        (1, "s1", 15), (2, "s1", 20), (3, "s2", 10), (4, "s1", 36), (5, "s1", 41), (6, "s1", 45)]
    assert collect(R.running_avg(keyed, rows_per_bucket=rpb), "seq", "vc_avg") == [
        (1, 15.0), (2, 10.0), (3, 10.0), (4, 12.0), (5, 10.25), (6, 9.0)]
    assert collect(R.running_top_k(keyed, 3, rows_per_bucket=rpb), "seq", "top") == [
        (1, (15,)), (2, (15, 5)), (3, (10,)), (4, (16, 15, 5)), (5, (16, 15, 5)), (6, (16, 15, 5))]
    assert collect(R.running_histogram(keyed, rows_per_bucket=rpb), "seq", "histogram") == [
        (1, ((15, 1),)), (2, ((5, 1), (15, 1))), (3, ((10, 1),)), (4, ((5, 1), (15, 1), (16, 1))),
        (5, ((5, 2), (15, 1), (16, 1))), (6, ((4, 1), (5, 2), (15, 1), (16, 1)))]
    assert collect(R.jump_alert(keyed, 10, rows_per_bucket=rpb), "seq") == [(1,), (4,), (5,)]
    assert collect(R.last_value_ttl(keyed, 10, 5.0, rows_per_bucket=rpb), "seq", "stored") == [
        (1, None), (2, 15), (3, None), (4, 15), (5, 16), (6, None)]


def test_rolling_max_keeps_first_row_fields(spark):
    df = spark.createDataFrame([(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s2", 2, 2), (4, "s2", 3, 3)],
                               "seq bigint, id string, ts bigint, vc int")
    assert collect(R.rolling_max(df)) == [(1, "s1", 1, 1), (2, "s1", 1, 11), (3, "s2", 2, 2), (4, "s2", 2, 3)]
    assert collect(R.rolling_max_by(df), "seq", "max_seq", "ts", "vc") == [
        (1, 1, 1, 1), (2, 2, 11, 11), (3, 3, 2, 2), (4, 4, 3, 3)]


def test_rolling_max_by_earliest_wins_tie(spark):
    df = spark.createDataFrame([(1, "s1", 1, 5), (2, "s1", 2, 5)], "seq bigint, id string, ts bigint, vc int")
    assert collect(R.rolling_max_by(df, rows_per_bucket=1), "seq", "max_seq", "ts", "vc") == [
        (1, 1, 1, 5), (2, 1, 1, 5)]


def test_rolling_reduce_sums_both_fields(spark):
    df = spark.createDataFrame([(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s1", 2, 2), (4, "s2", 3, 3)],
                               "seq bigint, id string, ts bigint, vc int")
    assert collect(R.rolling_reduce(df)) == [(1, "s1", 1, 1), (2, "s1", 12, 12), (3, "s1", 14, 14), (4, "s2", 3, 3)]


def test_sums_do_not_wrap(spark):
    big = 2**31 - 1
    df = spark.createDataFrame([(1, "s1", big), (2, "s1", big)], "seq bigint, id string, vc int")
    assert collect(R.running_sum(df, rows_per_bucket=1), "vc_sum") == [(big,), (2 * big,)]


def test_count_windows(spark):
    df = spark.createDataFrame([(i, "s1") for i in range(1, 13)] + [(100, "s2")], "seq bigint, id string")
    assert collect(R.count_window_tumbling(df, 5, rows_per_bucket=3)) == [
        ("s1", 0, 5, 1, 5), ("s1", 1, 5, 6, 10)]
    nine = spark.createDataFrame([(i, "s1") for i in range(1, 10)], "seq bigint, id string")
    assert collect(R.count_window_sliding(nine, 5, 2, rows_per_bucket=2), "fire_seq", "size", "first_seq") == [
        (2, 2, 1), (4, 4, 1), (6, 5, 2), (8, 5, 4)]


def test_running_count_is_global(spark):
    df = spark.createDataFrame([(s,) for s in (5, 1, 9, 3, 7)], "seq bigint")
    assert collect(R.running_count(df, rows_per_bucket=2)) == [(1, 1), (3, 2), (5, 3), (7, 4), (9, 5)]


def model(rows, k=3, limit=10):
    """Row-at-a-time reference for the running operators."""
    state: dict = {}
    out = {}
    for seq, key, vc in sorted(rows):
        s = state.setdefault(key, {"sum": None, "n": 0, "max": None, "vals": [], "prev": None, "hist": {}})
        prev = s["prev"] if s["prev"] is not None else 0
        jump = vc is not None and abs(vc - prev) > limit
        if vc is not None:
            s["sum"] = vc if s["sum"] is None else s["sum"] + vc
            s["n"] += 1
            s["max"] = vc if s["max"] is None else max(s["max"], vc)
            s["vals"].append(vc)
            s["prev"] = vc
            s["hist"][vc] = s["hist"].get(vc, 0) + 1
        out[seq] = (key, s["sum"], s["max"], tuple(sorted(s["vals"], reverse=True)[:k]),
                    tuple(sorted(s["hist"].items())), jump)
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["s1", "s1", "s1", "s2", "S1", " s1"]),
              st.one_of(st.none(), st.integers(-3, 40), st.just(2**31 - 1))),
    min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, rpb=st.sampled_from([1, 3, 7, None]), gaps=st.integers(1, 5))
def test_running_operators_match_model(spark, rows, rpb, gaps):
    rng = random.Random(len(rows) * 31 + gaps)
    seqs = sorted(rng.sample(range(0, len(rows) * gaps * 3 + 10), len(rows)))
    data = [(s, k, v) for s, (k, v) in zip(seqs, rows)]
    df = spark.createDataFrame(data, "seq bigint, id string, vc int").repartition(3)
    want = model(data)
    got_sum = dict((r[0], r[1]) for r in R.running_sum(df, rows_per_bucket=rpb).select("seq", "vc_sum").collect())
    got_max = dict((r[0], r[1]) for r in R.rolling_max(df.withColumn("ts", df.seq), rows_per_bucket=rpb)
                   .select("seq", "vc_max").collect())
    got_top = dict((r[0], tuple(r[1])) for r in R.running_top_k(df, 3, rows_per_bucket=rpb).collect()
                   for r in [(r["seq"], r["top"])])
    got_hist = dict((r["seq"], tuple(sorted(r["histogram"].items())))
                    for r in R.running_histogram(df, rows_per_bucket=rpb).collect())
    got_jump = {r["seq"] for r in R.jump_alert(df, 10, rows_per_bucket=rpb).collect()}
    for seq, (_, s, m, top, hist, jump) in want.items():
        assert got_sum[seq] == s
        assert got_max[seq] == m
        assert got_top[seq] == top
        assert got_hist[seq] == hist
        assert (seq in got_jump) == jump


def test_many_hot_keys_use_the_joined_key_table(spark, monkeypatch):
    monkeypatch.setattr(scan, "MAX_LISTED_HOT_KEYS", 2)
    rows = [(i, f"k{i % 5}", i % 13) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int")
    _, plan = scan.bucketize(df, ["id"], "seq", rows_per_bucket=20)
    assert plan.hot_keys == -1
    want = {}
    sums = {}
    for seq, k, v in rows:
        sums[k] = sums.get(k, 0) + v
        want[seq] = sums[k]
    got = dict((r.seq, r.vc_sum) for r in R.running_sum(df, rows_per_bucket=20).collect())
    assert got == want


@pytest.mark.parametrize("rpb", [None, 3])
def test_keyed_process_splits_hot_keys_and_matches_jump_alert(spark, rpb):
    from sluice.operators.process import JumpDetector, keyed_process

    rng = random.Random(8)
    rows = [(s, rng.choice(["s1", "s1", "s1", "s2"]), None if rng.random() < 0.1 else rng.randint(0, 40))
            for s in range(0, 400, 2)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int").repartition(3)
    got = collect(keyed_process(df, JumpDetector(10), rows_per_bucket=rpb))
    assert got == collect(R.jump_alert(df, 10)) and len(got) > 0


@pytest.mark.parametrize("broadcast_rows", [1 << 20, 0])
def test_many_hot_keys_are_joined_instead_of_listed(spark, monkeypatch, broadcast_rows):
    from sluice.operators import scan

    monkeypatch.setattr(scan, "MAX_LISTED_HOT_KEYS", 1)
    monkeypatch.setattr(scan, "BROADCAST_MAX_ROWS", broadcast_rows)
    rows = spark.range(300).selectExpr("id AS seq", "id % 3 AS id")
    got = scan.running(rows, {"n": scan.count_of("seq")}, keys=["id"], rows_per_bucket=20)
    assert {(r.seq, r.n) for r in got.collect()} == {(i, i // 3 + 1) for i in range(300)}


@pytest.mark.parametrize("keys", [[], ["id"]])
@pytest.mark.parametrize("most_ranges", [256, 1])
def test_distant_order_values_leave_no_crowded_bucket(spark, monkeypatch, keys, most_ranges):
    monkeypatch.setattr(scan, "MAX_CROWDED_RANGES", most_ranges)
    order = [*range(400), *range(10**6, 10**6 + 400), 10**12]
    df = spark.createDataFrame([(i, "a", i % 7) for i in order], "seq bigint, id string, vc int")
    bucketed, _ = scan.bucketize(df, keys, "seq", rows_per_bucket=20)
    assert max(r["count"] for r in bucketed.groupBy(scan._BUCKET).count().collect()) <= 40
    got = scan.running(df, {"total": scan.sum_of("vc")}, keys=keys, order=["seq"], rows_per_bucket=20)
    want, total = [], 0
    for i in order:
        total += i % 7
        want.append((i, total))
    assert collect(got, "seq", "total") == want


def test_histograms_leave_in_blocks():
    """A sensor's maps are never held together: with 1,000 levels, 20,000 of them take 200 MB."""
    n, levels = 20_000, 1_000
    table = pa.table({"seq": range(n), "id": ["s1"] * n, "vc": pa.array([i % levels for i in range(n)], pa.int32()),
                      "_row": [True] * n, "_ck": pa.array([[]] * n, pa.list_(pa.int32())), "_cv": pa.array([[]] * n, pa.list_(pa.int64()))})
    seen, last = 0, None
    for batch in R._histogram_blocks(table, "id", "seq", "vc"):
        assert batch["histogram"].nbytes < 10 << 20
        seen, last = seen + batch.num_rows, batch["histogram"][-1].as_py()
    assert seen == n and last == [(level, n // levels) for level in range(levels)]
