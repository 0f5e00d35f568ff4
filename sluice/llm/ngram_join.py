"""Near duplicates by an n-gram Jaccard join over prefix trees.

A document's set of word shingles is kept in one global order, that of the hashes, read
as a ring.  If two sets have at least four shared elements for each one they don't share,
as at a similarity of 0.8, some four neighbours on the ring of their union are all
shared, and so are neighbours in both sets.  Runs of four neighbours therefore lead every
similar pair to a common group: sets of up to 192 elements send all of their runs, larger
ones those that follow 96 fixed places of the ring (a pair at exactly 0.8 misses all of
them about once in 10^9).  On request, sets of any size send all of their runs, and then no
pair can be missed.  The smallest member of a run's sets names the group, so that
sets which share many runs meet once.

In a group, sets go into a prefix tree with the group's common shingles first.  Blocks of
sets walk the tree together, which counts shared prefixes once.  A set leaves a branch when
its remaining length can no longer give the similarity, or when all of the branch is linked
to it already.  Equal sets are one set from the start."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import fresh_names, text_of, written
from .components import components
from .shingles import digest, run_hashes, shingle_set

RUN = 4
#: Bytes of the table that says which sets of a block have which shingles.
CELLS = 2**26


def ring_runs(values: np.ndarray, places: int | None = 96) -> np.ndarray:
    """Hashes of the runs by which a sorted set is found: those that follow some ``places`` of
    the ring in sets of over twice as many elements, or all of them."""
    if len(values) < RUN:
        return values[:0]  # as small, only equal sets are similar
    ring = np.concatenate([values, values[: RUN - 1]])
    runs = run_hashes(ring, RUN)
    if places is not None and len(values) > 2 * places:
        fixed = np.arange(places, dtype=np.uint64) * np.uint64(2**64 // places)
        runs = runs[np.unique(np.searchsorted(values, fixed) % len(values))]
    return np.unique(runs)


class Node:
    __slots__ = ("tokens", "children", "least", "most", "end", "one", "member")

    def __init__(self, tokens: np.ndarray, end: int, least: int, most: int, one: int):
        self.tokens, self.end, self.least, self.most = tokens, end, least, most
        self.one = one  # a member, once all members below are linked to each other
        self.member: int | None = None
        self.children: list[Node] = []


def build(sets: list[np.ndarray], order: list[int]) -> Node:
    """The prefix tree of sets of ranks; ``order`` lists them sorted, each of them once."""
    root = Node(sets[0][:0], 0, 0, 0, -1)
    work = [(root, 0, len(order))]
    while work:
        node, low, high = work.pop()
        sizes = [len(sets[order[i]]) for i in range(low, high)]
        node.least, node.most = min(sizes), max(sizes)
        if node.end == len(sets[order[low]]):
            node.member, low = order[low], low + 1
        while low < high:
            first, split = sets[order[low]], low + 1
            token = first[node.end]
            while split < high and sets[order[split]][node.end] == token:
                split += 1
            last = sets[order[split - 1]]
            shared = min(len(first), len(last)) - node.end
            differ = first[node.end : node.end + shared] != last[node.end : node.end + shared]
            length = int(differ.argmax()) if differ.any() else shared
            child = Node(first[node.end : node.end + length], node.end + length, 0, 0, order[low] if split == low + 1 else -1)
            node.children.append(child)
            work.append((child, low, split))
            low = split
    return root


def linked_sets(sets: list[np.ndarray], percent: int = 80) -> list[int]:
    """For each of some different sets, the first set that links lead to."""
    values, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    ranks = rank[ranks]
    lengths = np.array([len(s) for s in sets])
    ordered = [np.sort(part) for part in np.split(ranks, np.cumsum(lengths)[:-1])]
    root = build(ordered, sorted(range(len(sets)), key=lambda i: ordered[i].astype(">u4").tobytes()))
    first = np.arange(len(sets))  # of each set, the first one that links found so far lead to

    def settle(node: Node) -> None:
        """Notes that a node's members are all linked, as far as its children show it."""
        ones = [child.one for child in node.children] + ([] if node.member is None else [node.member])
        if min(ones) >= 0 and len({int(first[one]) for one in ones}) == 1:
            node.one = ones[0]

    width = int(np.clip(CELLS // len(values), 1, 256))
    has = np.zeros((len(values), width), np.uint8)
    for low in range(0, len(sets), width):
        block = ordered[low : low + width]
        for column, own in enumerate(block):
            has[own, column] = 1
        columns = np.arange(len(block))
        stack, seen = [(root, columns, np.zeros(len(block), np.int64))], []
        while stack:
            node, columns, shared = stack.pop()
            if node.one >= 0:
                apart = first[low + columns] != first[node.one]
                columns, shared = columns[apart], shared[apart]
            if not len(columns):
                continue
            if 4 * len(columns) < width:
                shared = shared + has[node.tokens[:, None], columns].sum(0, np.int64)
            else:
                shared = shared + has[node.tokens].sum(0, np.int64)[columns]
            size = lengths[low + columns]
            most = shared + np.minimum(size - shared, node.most - node.end)
            # intersection / union >= percent / 100, with the union written by the sizes
            able = (100 + percent) * most >= percent * (size + node.least)
            columns, shared, size = columns[able], shared[able], size[able]
            if node.member is not None:
                similar = columns[(100 + percent) * shared >= percent * (size + node.end)]
                joined = np.unique(first[np.append(low + similar, node.member)])
                if len(joined) > 1:
                    first[np.isin(first, joined)] = joined[0]
            if node.children and len(columns):
                seen.append(node)
                stack.extend((child, columns, shared) for child in node.children)
        for node in reversed(seen):
            if node.one < 0:
                settle(node)
        for column, own in enumerate(block):
            has[own, column] = 0
    return first.tolist()


def _describe(batches: Iterator[pa.RecordBatch], places: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            sizes, digests, runs = [], [], []
            for text in part.column(1).cast(pa.binary()):
                values = shingle_set(text.as_py())
                sizes.append(len(values))
                digests.append(digest(values))
                runs.append(ring_runs(values, places).view(np.int64))
            ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(runs)))],
                ["doc_id", "n_shingles", "digest", "runs"],
            )


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group; the rows of a group follow one another."""

    def links(nodes: list[int], texts: list[bytes]) -> pa.RecordBatch:
        places: dict[bytes, int] = {}  # rows that share an id may share the text as well
        sets, owners, pairs = [], [], []
        for node, values in zip(nodes, map(shingle_set, texts)):
            if (at := places.setdefault(values.tobytes(), len(sets))) == len(sets):
                sets.append(values)
                owners.append(node)
            pairs.append((node, owners[at]))
        if len(sets) > 1:
            pairs += [(owners[i], owners[j]) for i, j in enumerate(linked_sets(sets))]
        pairs = [(a, b) for a, b in pairs if a != b]
        return pa.RecordBatch.from_pydict(
            {"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())}
        )

    now, nodes, texts = None, [], []
    for batch in batches:
        for group, node, text in zip(*(batch.column(i) for i in range(3))):
            if (group := group.as_py()) != now:
                if nodes:
                    yield links(nodes, texts)
                now, nodes, texts = group, [], []
            nodes.append(node.as_py())
            texts.append(text.as_py())
    if nodes:
        yield links(nodes, texts)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_shingles: int = 20_000_000,
    places: int | None = 96,
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Two documents link when their sets of five-word shingles have a Jaccard similarity of
    0.8 or more; ``component_id`` is the smallest id that links lead to.  Documents without
    words are linked with nothing.  Rows that share an id are one document: they are linked.
    A row without an id has no component of its own, and gets that of documents equal to it.

    Sets of over twice as many shingles as there are ``places`` look for each other there alone,
    which at 96 places misses a pair at exactly 0.8 about once in 10^9.  With ``None`` every
    run of every set is looked up: nothing is missed, for a row of shuffle a shingle.

    Groups of over ``most_shingles`` shingles are cut into blocks, and each pair of blocks is
    joined in a task of its own."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    rows = written(texts.mapInArrow(lambda batches: _describe(batches, places), "doc_id long, n_shingles long, digest binary, runs array<long>"), "shingles")
    # One node for each distinct set: the smallest id that has it.
    sets = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("runs").alias("runs")
    ).where("node IS NOT NULL")
    runs = sets.select("node", "size", F.explode("runs").alias("run"))
    in_run = Window.partitionBy("run").orderBy("node")
    met = runs.select("node", "size", F.first("node").over(in_run).alias("group"), F.first("size").over(in_run).alias("group_size"))
    met = met.where("node != group")
    members = written(
        met.select("group", "node", "size").union(met.select("group", F.col("group").alias("node"), F.col("group_size").alias("size"))).distinct(),
        "groups",
    )
    blocks = members.groupBy("group").agg(F.ceil(F.sum("size") / most_shingles).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = members.join(blocks, "group").select("node", "group", "blocks", block.alias("block"), other.alias("other")).select(
        "node", F.struct("group", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("place")
    )
    # Rows that share an id may have different texts; each of them stands for the id.
    # Their number grows with the table, so they are never broadcast, at any size.
    wanted = placed.groupBy("node").agg(F.collect_list("place").alias("places")).hint("merge")
    with_text = texts.withColumnRenamed("doc_id", "node").join(wanted, "node")
    grouped = with_text.select(F.explode("places").alias("place"), "node", "text").select(
        F.concat_ws("-", "place.group", "place.i", "place.j").alias("place"), "node", F.encode("text", "utf-8").alias("text")
    ).repartition("place").sortWithinPartitions("place")
    links = grouped.mapInArrow(_join_groups, "a long, b long")
    found = components(links)
    classes = sets.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")
    )
    return rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that of its smallest id.

    Of rows that share this id one stays, and rows without an id all stay."""
    n_id, n_turn = fresh_names(docs, "kept_id", "turn")
    groups = near_duplicates(docs, id_col, text_col, **options)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(n_id)).distinct().hint("merge")
    named = docs.where(F.col(id_col).isNotNull())
    turn = F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col)))
    one = named.join(kept, F.col(id_col).cast("long") == F.col(n_id), "left_semi").withColumn(n_turn, turn)
    return one.where(F.col(n_turn) == 1).drop(n_turn).union(docs.where(F.col(id_col).isNull()))
