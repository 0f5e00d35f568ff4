"""Text files in and out: reading a folder of lines once, and a rolling file sink
that writes lines into hourly folders of size-limited part files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.format import sensor_line
from ..operators.scan import running, sum_of
from ..session import default_parallelism


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder`` once: ``value`` without its terminator.

    Lines end at ``\\n``, ``\\r`` or ``\\r\\n``.  Spark splits large files into
    tasks at line boundaries, so the rows do not depend on the split size."""
    return spark.read.format("text").load(folder)


def write_text_lines(df: DataFrame, folder: str, column: str = "line", files: int | None = None,
                     order: str | None = None) -> None:
    """Write one column as UTF-8 text files, each value followed by ``\\n``.

    With ``order``, rows are range-partitioned on it so that each file holds one
    contiguous slice, written in order."""
    out = df
    if order is not None:
        out = out.repartitionByRange(files or out.rdd.getNumPartitions(), F.col(order)).sortWithinPartitions(order)
    elif files:
        out = out.repartition(files)
    out.select(F.col(column).alias("value")).write.mode("append").text(folder)


# --- rolling file sink ------------------------------------------------------------------------

HOUR_BUCKET_FORMAT = "yyyy-MM-dd--HH"


def hour_bucket(time: str = "proc_time"):
    """Folder name of the UTC hour of ``time``: ``yyyy-MM-dd--HH``."""
    return F.date_format(F.col(time), HOUR_BUCKET_FORMAT)


def _open_root(root: str):
    """The file system and the plain path of a folder; a path without a scheme must lie on a
    disk that all machines share."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)


def _blocks(filesystem, path: str) -> Iterator[bytes]:
    """The content of a file in pieces of whole lines, of about 4 MB or one line."""
    with filesystem.open_input_stream(path) as stream:
        rest = []
        while block := stream.read(1 << 22):
            end = block.rfind(b"\n") + 1
            if end:
                yield b"".join([*rest, block[:end]])
                rest = []
            if end < len(block):
                rest.append(block[end:])
        if rest:
            yield b"".join(rest)


class RollingFileSink:
    """Lines in ``root/<bucket>/`` folders of part files named
    ``<prefix>-<batch>-<n><suffix>``; a new part file begins once one has ``max_bytes``.

    Running sums of line sizes say which part file a line belongs to, so that a bucket's
    files are written by many tasks, and a replayed batch writes the same files again.
    Tasks write through ``pyarrow.fs``.  A batch becomes visible to :meth:`read` with its
    ``_committed-<batch>`` marker, written after all its files.

    There can be very many small files, so tasks list the folders and read the files, and
    no list of them passes through the driver.

    :meth:`compact` joins small part files into large ones.  Which files of a bucket count
    from then on is said by a manifest, a single small file with a number of its own, and
    the manifest with the largest number holds.  Before it is complete, readers see
    the old files, and after that the new ones.  Replaced files stay on disk, as files of
    earlier runs are not this library's to remove; :meth:`replaced` lists them.
    """

    def __init__(self, root: str, prefix: str = "part", suffix: str = ".log", max_bytes: int = 1024,
                 tasks: int | None = None):
        self.root, self.prefix, self.suffix, self.max_bytes = root.rstrip("/"), prefix, suffix, int(max_bytes)
        self.tasks = [tasks] if tasks else []  # else as many as the session's shuffles have

    def _name(self, source, number):
        return F.concat(F.lit(f"{self.prefix}-"), source, F.lit("-"), number.cast("string"), F.lit(self.suffix))

    def write_batch(self, lines: DataFrame, batch_id: int, order: str = "seq") -> None:
        """Write ``bucket, line`` rows (in ``order`` inside each bucket) as batch ``batch_id``."""
        root = self.root

        def write(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filesystem, base = _open_root(root)
            path, stream, count, folders = None, None, 0, set()
            for pdf in chunks:
                new = (pdf["bucket"] + "/" + pdf["name"]).to_numpy()
                starts = [0, *[i for i in range(1, len(new)) if new[i] != new[i - 1]], len(new)]
                for a, b in zip(starts, starts[1:]):
                    if a < b and new[a] != path:
                        if stream is not None:
                            stream.close()
                        path = new[a]
                        folder = path.rsplit("/", 1)[0]
                        if folder not in folders:
                            filesystem.create_dir(f"{base}/{folder}", recursive=True)
                            folders.add(folder)
                        stream, count = filesystem.open_output_stream(f"{base}/{path}"), count + 1
                    stream.write("".join(line + "\n" for line in pdf["line"].iloc[a:b]).encode("utf-8"))
            if stream is not None:
                stream.close()
            yield pd.DataFrame({"files": [count]})

        sized = lines.select("bucket", "line", order, (F.octet_length("line") + 1).cast("bigint").alias("_size"))
        placed = running(sized, {"_before": sum_of("_size")}, keys=["bucket"], order=[order], inclusive=False)
        number = F.expr(f"coalesce(_before, 0) div {self.max_bytes}")
        placed = placed.withColumn("name", self._name(F.lit(str(int(batch_id))), number)).repartition(*self.tasks, "bucket", "name")
        placed = placed.sortWithinPartitions("bucket", "name", order).select("bucket", "name", "line")
        placed.mapInPandas(write, "files bigint").agg(F.sum("files")).collect()
        self._put(f"_committed-{int(batch_id)}", "")

    def _put(self, name: str, text: str) -> None:
        filesystem, base = _open_root(self.root)
        filesystem.create_dir(base, recursive=True)
        with filesystem.open_output_stream(f"{base}/{name}") as stream:
            stream.write(text.encode("utf-8"))

    def start(self, readings: DataFrame, checkpoint: str, available_now: bool = True,
              interval: str | None = "2 seconds") -> StreamingQuery:
        """Render sensor readings as ``id,ts,vc`` lines into hourly folders by arrival time."""
        lines = readings.select("seq", hour_bucket("proc_time").alias("bucket"),
                                sensor_line("id", "ts", "vc").alias("line"))
        w = lines.writeStream.foreachBatch(lambda b, i: self.write_batch(b, i)).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
        return w.start()

    # --- which files count ---

    def _listing(self) -> tuple[list[str], list[int], int, dict[str, tuple[str, int]]]:
        """Bucket folders, committed batches, the number of the manifest that holds, and what
        it says: for each compacted bucket the name of its new files, and the last batch in
        them."""
        from pyarrow import fs as pafs

        filesystem, base = _open_root(self.root)
        found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        folders = [i.base_name for i in found if i.type == pafs.FileType.Directory and not i.base_name.startswith(("_", "."))]
        committed = sorted(int(i.base_name.split("-", 1)[1]) for i in found if i.base_name.startswith("_committed-"))
        manifests = sorted((int(i.base_name.split("-", 1)[1]) for i in found if i.base_name.startswith("_manifest-")), reverse=True)
        for number in manifests:
            with filesystem.open_input_stream(f"{base}/_manifest-{number}") as stream:
                *rows, end = stream.read().decode("utf-8").split("\n")
            if end == "end":  # else its writer crashed halfway
                parts = (row.split("\t") for row in rows)
                return folders, committed, number, {bucket: (source, int(last)) for bucket, source, last in parts}
        return folders, committed, 0, {}

    def _files(self, spark: SparkSession, folders: list[str], committed: list[int], compacted: dict) -> DataFrame:
        """All part files: ``bucket, name, length``, the ``batch`` (none for compacted files) and
        ``number`` in the name, and whether the file ``counts``."""
        root, prefix, suffix = self.root, f"{self.prefix}-", self.suffix

        def listed(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            from pyarrow import fs as pafs

            filesystem, base = _open_root(root)
            for pdf in chunks:
                for folder in pdf["bucket"]:
                    found = [(folder, i.base_name, i.size) for i in filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}"))
                             if i.type == pafs.FileType.File and i.base_name.startswith(prefix) and i.base_name.endswith(suffix)]
                    yield pd.DataFrame(found, columns=["bucket", "name", "length"])

        said = [(folder, *compacted.get(folder, (None, -1))) for folder in folders]
        said = spark.createDataFrame(said, "bucket string, _said string, _last bigint")
        tasks = spark.createDataFrame([(folder,) for folder in folders], "bucket string").repartition(len(folders))
        named = tasks.mapInPandas(listed, "bucket string, name string, length bigint")
        inner = F.split(F.expr(f"substring(name, {len(prefix) + 1}, length(name) - {len(prefix) + len(suffix)})"), "-")
        batch = inner[0].try_cast("bigint")
        counts = F.coalesce(inner[0] == F.col("_said"), F.lit(False)) | (
            F.coalesce(batch.isin(committed), F.lit(False)) & (batch > F.col("_last")))
        return named.join(F.broadcast(said), "bucket").select(
            "bucket", "name", "length", batch.alias("batch"), inner[1].cast("bigint").alias("number"), counts.alias("counts"))

    def _counting(self, spark: SparkSession) -> DataFrame | None:
        """``bucket, name`` of the files that count, dealt to many tasks; None while there are none."""
        folders, committed, _, compacted = self._listing()
        if not committed or not folders:
            return None
        tasks = self.tasks or [max(4 * default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))]
        return self._files(spark, folders, committed, compacted).where("counts").select("bucket", "name").repartition(*tasks, "bucket", "name")

    def read(self, spark: SparkSession) -> DataFrame:
        """Lines of committed batches: ``bucket`` (folder name) and ``line``."""
        files, root = self._counting(spark), self.root
        if files is None:
            return spark.createDataFrame([], "bucket string, line string")

        def lines(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base = _open_root(root)

            def batch(buckets: list[str], texts: list[bytes]) -> pa.RecordBatch:
                split = pc.split_pattern(pa.array(texts, pa.string()), "\n")
                return pa.record_batch([pa.array(buckets, pa.string()).take(pc.list_parent_indices(split)), split.flatten()],
                                       ["bucket", "line"])

            buckets, texts, size = [], [], 0
            for chunk in chunks:
                for bucket, name in zip(chunk["bucket"].to_pylist(), chunk["name"].to_pylist()):
                    for block in _blocks(filesystem, f"{base}/{bucket}/{name}"):
                        buckets.append(bucket)
                        texts.append(block.removesuffix(b"\n"))
                        size += len(block)
                        if size >= 1 << 22:
                            yield batch(buckets, texts)
                            buckets, texts, size = [], [], 0
            if texts:
                yield batch(buckets, texts)

        return files.mapInArrow(lines, "bucket string, line string")

    def replaced(self, spark: SparkSession) -> DataFrame:
        """Paths of part files that larger ones have replaced, or that a crash left over."""
        folders, committed, _, compacted = self._listing()
        if not folders:
            return spark.createDataFrame([], "path string")
        files = self._files(spark, folders, committed, compacted).where("NOT counts")
        return files.select(F.concat_ws("/", F.lit(self.root), "bucket", "name").alias("path"))

    def compact(self, spark: SparkSession, target_bytes: int = 128 << 20) -> None:
        """Join the part files of each bucket into files of ``target_bytes`` or somewhat more,
        in the order in which they were written.  Buckets without new files stay as they are.

        Files are copied whole, by many tasks.  One compaction at a time may run; batches
        may go on being written meanwhile."""
        folders, committed, manifest, compacted = self._listing()
        if not committed or not folders:
            return
        root, source = self.root, f"c{uuid.uuid4().hex[:12]}"
        files = self._files(spark, folders, committed, compacted).where("counts")
        fresh = files.where(F.col("batch").isNotNull()).select("bucket").distinct()
        age = F.coalesce("batch", F.lit(-1).cast("bigint"))
        files = files.join(fresh, "bucket", "left_semi").withColumn("age", age).select("bucket", "name", "length", "age", "number")
        placed = running(files, {"_before": sum_of("length")}, keys=["bucket"], order=["age", "number"], inclusive=False)
        number = F.expr(f"coalesce(_before, 0) div {int(target_bytes)}")
        placed = placed.withColumn("target", self._name(F.lit(source), number)).repartition(*self.tasks, "bucket", "target")
        placed = placed.sortWithinPartitions("bucket", "target", "age", "number").select("bucket", "target", "name")

        def copy(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filesystem, base = _open_root(root)
            path, out, buckets = None, None, set()
            for pdf in chunks:
                for bucket, target, name in zip(pdf["bucket"], pdf["target"], pdf["name"]):
                    if (bucket, target) != path:
                        if out is not None:
                            out.close()
                        path, out = (bucket, target), filesystem.open_output_stream(f"{base}/{bucket}/{target}")
                        buckets.add(bucket)
                    with filesystem.open_input_stream(f"{base}/{bucket}/{name}") as part:
                        while block := part.read(1 << 22):
                            out.write(block)
            if out is not None:
                out.close()
            yield pd.DataFrame({"bucket": sorted(buckets)}, dtype=object)

        done = placed.mapInPandas(copy, "bucket string").distinct().collect()
        if done:
            said = compacted | {row.bucket: (source, committed[-1]) for row in done}
            rows = [f"{bucket}\t{name}\t{last}" for bucket, (name, last) in sorted(said.items())]
            self._put(f"_manifest-{manifest + 1}", "\n".join([*rows, "end"]))

    def sizes(self, spark: SparkSession) -> DataFrame:
        """``bucket, lines, bytes, files`` of every folder, measured on the files that count."""
        files, root = self._counting(spark), self.root
        if files is None:
            return spark.createDataFrame([], "bucket string, lines bigint, bytes bigint, files bigint")

        def measured(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            filesystem, base = _open_root(root)
            for pdf in chunks:
                rows = []
                for bucket, name in zip(pdf["bucket"], pdf["name"]):
                    lines = size = 0
                    for block in _blocks(filesystem, f"{base}/{bucket}/{name}"):
                        lines, size = lines + block.count(b"\n"), size + len(block)
                    rows.append((bucket, lines, size))
                yield pd.DataFrame(rows, columns=["bucket", "lines", "bytes"])

        return files.mapInPandas(measured, "bucket string, lines bigint, bytes bigint").groupBy("bucket").agg(
            F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.count("*").alias("files"))
