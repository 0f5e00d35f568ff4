"""The rolling file sink and its compaction, also after crashes at each step.

Lines are made up; some ids hold blanks, tabs and letters of several bytes."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from sluice.sources.files import RollingFileSink


def made_up(batch: int, n: int = 300) -> list[tuple]:
    dice = random.Random(batch)
    sensors = ["s1", " s1", "s１", "a\tb", "Ü" * 9]
    return [(i, dice.choice(["h1", "h1", "h1", f"h{2 + batch}"]), f"{dice.choice(sensors)},{i % 7},null") for i in range(n)]


def write(spark, sink, batch: int) -> list[tuple]:
    rows = made_up(batch)
    sink.write_batch(spark.createDataFrame(rows, "seq long, bucket string, line string"), batch)
    return [row[1:] for row in rows]


def lines(spark, sink) -> Counter:
    return Counter(map(tuple, sink.read(spark).collect()))


def sizes(spark, sink) -> dict:
    return {row.bucket: (row.lines, row.bytes, row.files) for row in sink.sizes(spark).collect()}


@pytest.fixture
def sink(tmp_path):
    return RollingFileSink(str(tmp_path / "out"), prefix="sensor-x", suffix=".log", max_bytes=256)


def test_part_files_roll_at_their_size_and_keep_the_order(spark, sink):
    rows = write(spark, sink, 0)
    write(spark, sink, 0)  # replayed
    assert lines(spark, sink) == Counter(rows)
    folder = f"{sink.root}/h1"
    names = sorted((n for n in os.listdir(folder) if n.endswith(".log")), key=lambda n: int(n[:-4].rsplit("-", 1)[1]))
    contents = [open(f"{folder}/{name}", "rb").read() for name in names]
    assert b"".join(contents).decode() == "".join(line + "\n" for bucket, line in rows if bucket == "h1")
    longest = max(len(line.encode()) + 1 for _, line in rows)
    assert all(256 - longest < len(c) < 256 + longest for c in contents[:-1])


def test_compaction_joins_files_and_changes_no_line(spark, sink):
    want = Counter(write(spark, sink, 0)) + Counter(write(spark, sink, 1))
    before = sizes(spark, sink)
    for target in (2000, 2000, 1 << 20):
        sink.compact(spark, target)
        after = sizes(spark, sink)
        assert lines(spark, sink) == want
        assert {b: s[:2] for b, s in after.items()} == {b: s[:2] for b, s in before.items()}
        assert all(files <= 1 + 2 * size / 2000 for _, size, files in after.values())
    assert after == sizes(spark, sink) and after["h1"][2] > 1  # compacted buckets stay as they are
    want += Counter(write(spark, sink, 2))
    assert lines(spark, sink) == want
    sink.compact(spark)
    assert lines(spark, sink) == want and sizes(spark, sink)["h1"][2] == 1
    kept = {row.path.rsplit("/", 1)[1] for row in sink.replaced(spark).collect()}
    assert any(name.startswith("sensor-x-0-") for name in kept) and any(name.startswith("sensor-x-c") for name in kept)


def test_a_crash_at_any_step_loses_and_doubles_nothing(spark, sink, monkeypatch):
    want = Counter(write(spark, sink, 0)) + Counter(write(spark, sink, 1))

    def crash(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as m:  # new files are written, the manifest is not
        m.setattr(sink, "_put", crash)
        with pytest.raises(RuntimeError):
            sink.compact(spark)
        with pytest.raises(RuntimeError):
            write(spark, sink, 2)  # files without a commit marker
    assert lines(spark, sink) == want
    sink._put("_manifest-1", "h1\tc0123")  # the manifest is cut off
    assert lines(spark, sink) == want
    sink.compact(spark)
    assert lines(spark, sink) == want and sizes(spark, sink)["h1"][2] == 1
    want += Counter(write(spark, sink, 2))
    assert lines(spark, sink) == want


def test_an_empty_sink_compacts_to_nothing(spark, sink):
    sink.compact(spark)
    assert sink.read(spark).count() == sink.replaced(spark).count() == 0


def test_lines_longer_than_a_block_and_empty_ones(spark, sink):
    rows = [(0, "h1", ""), (1, "h1", "ü" * (5 << 20)), (2, "h1", ""), (3, "h1", "x\ty")]
    sink.write_batch(spark.createDataFrame(rows, "seq long, bucket string, line string"), 0)
    sink.compact(spark)
    assert lines(spark, sink) == Counter(row[1:] for row in rows)
    assert sizes(spark, sink) == {"h1": (4, sum(len(line.encode()) + 1 for *_, line in rows), 1)}


def test_tasks_list_and_read_the_part_files(spark, sink):
    """Spark's own readers list every file on the driver and open few of them in a task."""
    want = Counter(write(spark, sink, 0))
    read = sink.read(spark)
    assert read.inputFiles() == [] and Counter(map(tuple, read.collect())) == want
    assert sink.sizes(spark).inputFiles() == [] and sink.replaced(spark).inputFiles() == []
