"""The trie of shared beginnings of conversations, with totals over every subtree.

A node stands for a distinct sequence of first turns. Its key is a 128-bit sum of one hash for each
turn and its position, so keys come from running sums and no sequence is ever put together.

Totals over subtrees come from a centroid decomposition of the parent edges. Every tree is cut at
its centroid, the deepest node with at least half of the tree's turns below it; the total of what
hangs there is added to the nodes on the way from the centroid up to the top, and the pieces are
cut again. Weights halve each time, so a chain of many turns takes no more cuts than a bushy tree.
Trees too large for one task are cut by Spark joins, the rest in the tasks that hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix
from strata.session import checkpoint_root, scratch_dir, ship_package

#: Rows of whole trees that one step in a task takes together.
TOGETHER = 1 << 16
KEY = "struct<a: long, b: long>"
SUMS = ["leaves", "saved"]


def _in_order(rows: DataFrame, by: Sequence) -> DataFrame:
    """``rows`` sorted over all partitions and stored, with the number of each row's partition as ``part``."""
    checkpoint_root(rows.sparkSession)
    return rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("part", F.spark_partition_id()).checkpoint()


def _running_sums(rows: DataFrame, terms: Callable[[pa.RecordBatch], list[np.ndarray]], names: Sequence[str]) -> DataFrame:
    """``rows`` (in order, those of a conversation together) with running sums of ``terms`` per conversation.

    A conversation may lie in many partitions. Each partition tells the sums of its last
    conversation, one row a partition, and starts with what the ones before it add up to.
    """

    def sums(batch: pa.RecordBatch, conv: int | None, carry: np.ndarray) -> tuple[np.ndarray, int, np.ndarray]:
        ids, values = batch.column("conv_id").to_numpy(), np.stack(terms(batch)).astype(np.uint64)
        total = np.cumsum(values, axis=1)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        before = np.where(starts > 0, total[:, starts - 1], np.uint64(0))
        if ids[0] == conv:
            before[:, 0] -= carry
        total -= np.repeat(before, np.diff(np.concatenate([starts, [len(ids)]])), axis=1)
        return total, int(ids[-1]), total[:, -1]

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, conv, carry = None, None, None, np.zeros(len(names), np.uint64)
        for batch in batches:
            if len(batch):
                if first is None:
                    part, first = (batch.column(c)[0].as_py() for c in ("part", "conv_id"))
                _, conv, carry = sums(batch, conv, carry)
        if first is not None:
            values = pa.array([carry.view(np.int64).tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first]), pa.array([conv]), values], ["part", "first", "last", "sums"])

    starts, conv, carry = {}, None, np.zeros(len(names), np.uint64)
    for row in sorted(rows.mapInArrow(last, "part int, first long, last long, sums array<long>").toArrow().to_pylist(), key=lambda r: r["part"]):
        starts[row["part"]] = conv, carry
        goes_on = row["first"] == row["last"] == conv
        carry = np.array(row["sums"], np.int64).view(np.uint64) + (carry if goes_on else np.uint64(0))
        conv = row["last"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = carry = None
        for number, batch in enumerate(b for b in batches if len(b)):
            if not number:
                conv, carry = starts[batch.column("part")[0].as_py()]
            total, conv, carry = sums(batch, conv, carry)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, total.view(np.int64))], [*batch.schema.names, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(add, fields + "".join(f", {name} long" for name in names))


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, role, text, position) of ``turns``: positions count from 1 by turn (null first), role and text.

    A null role or text is empty; rows without a conv_id go; repeated rows each have a position.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    ordered = _in_order(rows.where("conv_id IS NOT NULL"), ["conv_id", "turn", "role", "text"])
    return _running_sums(ordered, lambda batch: [np.ones(len(batch))], ["position"]).drop("turn", "part")


def subtree_sums(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` (one row a measure) summed over the subtree of each node, by centroid decomposition.

    ``parent`` is the node itself for a top; parents come before their children and deeper nodes
    after higher ones of the same tree. ``weight`` is the weight of each node's subtree.
    """
    weight, found, itself = weight.copy(), values.copy(), np.arange(len(parent))

    def tops(link: np.ndarray) -> np.ndarray:
        while not np.array_equal(further := link[link], link):
            link = further
        return link

    top = tops(parent)
    open_ = np.ones(len(parent), bool)  # not yet a centroid
    while open_.any():
        half = np.flatnonzero(open_ & (2 * weight >= weight[top]))
        centre = np.full(len(parent), -1)
        centre[top[half]] = half  # of several, the last is the deepest
        mine = centre[top]
        cut = (mine == itself) | (mine == parent) | (top == itself)
        pieces = tops(np.where(cut, itself, parent))
        # Everything in the centroid's subtree has a new top, unless the centroid was the top.
        hangs = np.flatnonzero(open_ & ((pieces != top) | (mine == top)))
        total = np.zeros_like(values)
        for measure, sums in zip(values, total):
            np.add.at(sums, mine[hangs], measure[hangs])
        centres = np.unique(mine[open_])
        found[:, centres] += total[:, centres] - values[:, centres]
        at, end = centres[top[centres] != centres], top
        upward = at
        while len(at):
            upward = parent[upward]
            found[:, upward] += total[:, at]
            weight[upward] -= weight[at]
            going = upward != end[at]
            at, upward = at[going], upward[going]
        open_[centres] = False
        top = pieces
    return found


def _cut(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``nodes`` of whole trees, each tree cut once at its centroid."""
    whole = nodes.groupBy("top").agg(F.max("weight").alias("whole"))
    half = nodes.join(whole, "top").where("2 * weight >= whole")
    centre = half.groupBy("top").agg(F.max_by(F.struct("node", "conv_id", "depth", "weight"), "depth").alias("centre"))
    # A node lies under the child of the centroid that its own conversation passes.
    pieces = prefixes.drop("top").join(centre, F.col("parent") == F.col("centre.node")).select("top", "conv_id", F.col("node").alias("piece"))
    piece = F.when(F.col("depth") > F.col("centre.depth"), F.col("piece")).when(F.col("node") == F.col("centre.node"), F.col("node"))
    marked = nodes.join(centre, "top").join(pieces, ["top", "conv_id"], "left").withColumn("piece", piece)
    totals = marked.where("piece IS NOT NULL").groupBy("top").agg(*(F.sum(c).alias(f"hanging_{c}") for c in SUMS))
    way = prefixes.select("conv_id", "node", "depth").join(centre.select("top", "centre", "centre.conv_id"), "conv_id")
    way = way.where("depth < centre.depth").select("top", "node", F.lit(True).alias("above"))
    marked = marked.join(totals, "top").join(way, ["top", "node"], "left")
    added = [
        (F.col(f"more_{c}") + F.when(F.col("above"), F.col(f"hanging_{c}")).when(F.col("node") == F.col("centre.node"), F.col(f"hanging_{c}") - F.col(c)).otherwise(0)).alias(f"more_{c}")
        for c in SUMS
    ]
    weight = (F.col("weight") - F.when(F.col("above"), F.col("centre.weight")).otherwise(0)).alias("weight")
    changed = {"top": F.coalesce("piece", "top").alias("top"), "weight": weight, **dict(zip((f"more_{c}" for c in SUMS), added))}
    return marked.select(*(changed.get(c, F.col(c)) for c in nodes.columns))


def _sum_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of rows sorted by top and depth; each tree lies in one partition."""

    def summed(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        (a, b), (pa_, pb), top = (np.stack([x.to_numpy() for x in rows.column(c).combine_chunks().flatten()]) for c in ("node", "parent", "top"))
        order = np.argsort(a)
        parent = order[np.minimum(np.searchsorted(a, pa_, sorter=order), len(a) - 1)]
        known = (a[parent] == pa_) & (b[parent] == pb) & (top[:, parent] == top).all(axis=0)
        parent = np.where(known, parent, np.arange(len(a)))
        sums = subtree_sums(parent, rows.column("weight").to_numpy(), np.stack([rows.column(c).to_numpy() for c in SUMS]))
        more = [pa.array(total + rows.column(f"more_{c}").to_numpy()) for c, total in zip(SUMS, sums)]
        return pa.RecordBatch.from_arrays([rows.column("node").combine_chunks(), *more], ["node", "n_leaves", "saved_tokens"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            rows = pa.Table.from_batches(held)
            top = np.stack([x.to_numpy() for x in rows.column("top").combine_chunks().flatten()])
            whole = np.flatnonzero((top[:, 1:] != top[:, :-1]).any(axis=0))
            if len(whole):  # the last tree may go on
                yield summed(rows.slice(0, whole[-1] + 1))
                held = rows.slice(whole[-1] + 1).to_batches()
    if sum(map(len, held)):
        yield summed(pa.Table.from_batches(held))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by node and conv_id: the ids of each node, joined by commas, in pieces."""
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([x.to_numpy() for x in batch.column("node").flatten()])
        starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(batch)), pa.int32()), batch.column("conv_id").cast(pa.string()))
        rows = batch.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("conv_id"), pc.binary_join(lists, ",")], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order; no more than one batch is held."""
    node, digest = None, None

    def out(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array([d for _, d in found], pa.string())], ["node", "ends_sha256"])

    for batch in batches:
        found = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                found.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield out(found)
    if digest:
        yield out([(node, digest.hexdigest())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = 1 << 15) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    conv_id is the smallest member, parent_conv_id that of the node one turn higher (null for the
    root, which has no turn), n_convs counts members and n_children children. Over the node's
    subtree, n_leaves counts nodes without children and saved_tokens adds up the UTF-8 bytes of a
    node's last text for every member but one. ends_sha256 is the digest of the sorted ids of the
    conversations that end here.

    Turns are ordered as in ``number_turns``. ``conversations`` (conv_id) may name more, without
    turns; they end at the root. Without any conversation there is no node. Trees of more than
    ``most`` nodes are cut by joins before a task takes them whole.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "prefix-trie")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), role, text).alias("i"), F.octet_length(text).alias("bytes")
    )
    ordered = _in_order(hashed.where("conv_id IS NOT NULL"), ["conv_id", "turn", "role", "h", "i"])
    placed = _running_sums(ordered.drop("role", "turn"), lambda batch: [np.ones(len(batch))], ["depth"])

    def terms(batch: pa.RecordBatch) -> list[np.ndarray]:
        depth = batch.column("depth").to_numpy().astype(np.uint64)
        both = [mix(batch.column(c).to_numpy().view(np.uint64) + mix(depth)) for c in ("h", "i")]
        return [*both, *(np.where(depth == 1, x, np.uint64(0)) for x in both)]

    def without_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last = terms(batch)[:2]
            sums = [batch.column(c).to_numpy() for c in ("a", "b", "top_a", "top_b")]
            keys = [sums[:2], [(s.view(np.uint64) - t).view(np.int64) for s, t in zip(sums, last)], sums[2:]]
            structs = [pa.StructArray.from_arrays([pa.array(x) for x in key], ["a", "b"]) for key in keys]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "depth", "bytes")), *structs], ["conv_id", "depth", "bytes", "node", "parent", "top"])

    summed = _running_sums(placed, terms, ["a", "b", "top_a", "top_b"])
    prefixes = stored(summed.mapInArrow(without_last, f"conv_id long, depth long, bytes int, node {KEY}, parent {KEY}, top {KEY}"), "prefixes")

    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = prefixes.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        ends = known.join(ends, "conv_id", "full").select("conv_id", F.coalesce("length", F.lit(0)).alias("length"), F.coalesce("node", root).alias("node"))
    ends = stored(ends, "ends")

    nodes = prefixes.join(ends.select("conv_id", "length"), "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        *(F.struct(*(F.min(f"{c}.{x}").alias(x) for x in "ab")).alias(c) for c in ("parent", "top")),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    values = [(F.col("n_children") == 0).cast("long").alias("leaves"), saved.alias("saved"), *(F.lit(0).cast("long").alias(f"more_{c}") for c in SUMS)]
    nodes = stored(nodes.select("*", *values), "trees")

    sizes = nodes.groupBy("top").count().where(F.col("count") > most).select("top")
    shape = ["node", "parent", "top", "conv_id", "depth", "weight", *SUMS, *(f"more_{c}" for c in SUMS)]
    large, step = stored(sizes, "large-0"), 0
    trees = nodes.select(*shape)
    ready = [trees.join(large, "top", "left_anti")]
    trees = trees.join(large, "top", "left_semi")
    while not large.isEmpty():
        step += 1
        trees = stored(_cut(trees, prefixes), f"cut-{step}")
        large = stored(trees.groupBy("top").count().where(F.col("count") > most).select("top"), f"large-{step}")
        ready.append(trees.join(large, "top", "left_anti"))
        trees = trees.join(large, "top", "left_semi")
    together = ready[0]
    for more in ready[1:]:
        together = together.unionByName(more)
    totals = together.repartition("top").sortWithinPartitions("top", "depth").mapInArrow(_sum_trees, f"node {KEY}, n_leaves long, saved_tokens long")

    pieces = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = pieces.mapInArrow(_joined_ids, f"node {KEY}, first long, ids string")
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, f"node {KEY}, ends_sha256 string")

    # The root joins all trees.
    whole = nodes.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.sum((F.col("depth") == 1).cast("long")).alias("n"))
    members = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    top = members.join(F.broadcast(whole)).select(
        root.alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", F.coalesce("n", F.lit(0)).alias("n_children"),
        F.coalesce("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
    )
    smallest = members.select(F.col("conv_id").alias("least"))
    found = nodes.join(totals, "node").join(F.broadcast(smallest)).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least")).select(*top.columns)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return found.unionByName(top).join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).drop("node")
