"""The trie of shared beginnings of conversations, to see what a cache of common prefixes would save.

Equal conversations are merged first. The distinct ones are dealt to shards by ranges of their turn
sequence. Each shard writes its sequences into matrices of turn ids, sorts the rows, and marks in
each column where a row differs from the one above it, there or further left: a node of the trie
begins at each mark. One ``reduceat`` for each depth then adds up all nodes of that depth. Nodes
that continue in the next shard come out in parts, which Spark adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of one matrix; longer conversations go on in further ones.
TILE = 32
#: Turns in a shard, on average.
SHARD_TURNS = 1 << 20
#: Conversation ids that are joined into one text before they are hashed.
ID_BLOCK = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
PATHS = "path array<struct<id: long, words: long>>, n long, first long, ends string"
NODES = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, open_key long, parent_key long")


class Paths:
    """Rows of an Arrow batch of PATHS as flat arrays."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        path = batch.column("path")
        path = path.combine_chunks() if isinstance(path, pa.ChunkedArray) else path
        lengths = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts, self.lengths, turns = np.cumsum(lengths) - lengths, lengths, path.flatten()
        self.ids, self.words = (turns.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("id", "words"))

    def ids_of(self, row: int) -> np.ndarray:
        return self.ids[self.starts[row]:self.starts[row] + self.lengths[row]]


def merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from blocks of its conversation ids, which come in order."""
    path, count, least, digest = None, 0, 0, None

    def row():
        return pa.RecordBatch.from_arrays([path, pa.array([count]), pa.array([least]), pa.array([digest.hexdigest()])], ["path", "n", "first", "ends"])

    for batch in batches:
        found = []
        for i, (n, first, ids) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("n", "first", "ids")), strict=True)):
            here = batch.column("path").slice(i, 1)
            if path is not None and here.equals(path):
                count += n
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                found.append(row())
            path, count, least, digest = here, n, first, hashlib.sha256(ids.encode())
        if found:
            yield pa.Table.from_batches(found).combine_chunks().to_batches()[0]
    if path is not None:
        yield row()


def tile(paths: Paths, rows: np.ndarray, start: int) -> np.ndarray:
    """Turns ``start`` and later of the given rows, one row each, with -1 after the last."""
    columns = start + np.arange(min(TILE, int(paths.lengths[rows].max()) - start))
    real = columns < paths.lengths[rows][:, None]
    return np.where(real, paths.ids[np.where(real, paths.starts[rows][:, None] + columns, 0)], -1)


def sort_paths(paths: Paths) -> np.ndarray:
    """The order of the rows by their turn ids, a path before those that continue it."""
    order = np.array([], np.int64)
    last = (int(paths.lengths.max()) - 1) // TILE * TILE if len(paths.lengths) and paths.lengths.max() else -1
    for start in range(last, -1, -TILE):
        ending = np.flatnonzero((paths.lengths > start) & (paths.lengths <= start + TILE))
        rows = np.concatenate((ending, order))
        order = rows[np.lexsort(tile(paths, rows, start).T[::-1])]
    return np.concatenate((np.flatnonzero(paths.lengths == 0), order))


def shared_turns(paths: Paths, order: np.ndarray) -> np.ndarray:
    """How many first turns each row, in this order, shares with the one before it."""
    shared = np.zeros(len(order), np.int64)
    rows = np.flatnonzero(paths.lengths[order] > 0)
    start = 0
    while len(rows):
        cells = tile(paths, order[rows], start)
        changed = np.ones(cells.shape, bool)
        changed[1:] = cells[1:] != cells[:-1]
        changed[1:, 0] |= np.diff(rows) > 1
        changed[:, 0] |= shared[rows] < start
        changed = np.logical_or.accumulate(changed, axis=1)
        shared[rows] += (~changed & (cells >= 0)).sum(axis=1)
        start += TILE
        rows = rows[paths.lengths[order[rows]] > start]
    return shared


def common(a: np.ndarray | None, b: np.ndarray | None) -> int:
    """First turns that two neighbours share; -1 if there is no neighbour."""
    if a is None or b is None:
        return -1
    size = min(len(a), len(b))
    return int(np.argmin(np.append(a[:size] == b[:size], False)))


def keys(ids: np.ndarray, most: int) -> list[int]:
    """A key for each beginning of 0 to ``most`` turns."""
    found = [0]
    for turn in ids[:max(most, 0)].tolist():
        found.append(int.from_bytes(hashlib.blake2b(f"{found[-1]} {turn}".encode(), digest_size=8).digest(), "little", signed=True))
    return found


def shard_nodes(batch: pa.Table, before: np.ndarray | None, after: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard, given the last sequence of the shard before it and the first of the one after.

    What a node counts is a sum over its conversations: a turn's words are saved for each conversation
    but the first to bring it. So the parts of a node in several shards add up.
    """
    paths = Paths(batch)
    order = sort_paths(paths)
    lengths, starts = paths.lengths[order], paths.starts[order]
    n, first = (batch.column(name).to_numpy()[order] for name in ("n", "first"))
    ends = batch.column("ends").take(pa.array(order)).to_pylist()
    shared = shared_turns(paths, order)
    top, bottom = paths.ids_of(order[0]), paths.ids_of(order[-1])
    open_before, open_after = common(before, top), common(bottom, after)
    shared[0] = open_before
    leaf = np.append(shared[1:], open_after) < lengths
    before_words = np.concatenate(([0], np.cumsum(paths.words)))
    whole = before_words[starts + lengths]
    top_keys, bottom_keys = keys(top, open_before), keys(bottom, open_after)
    parents, parent_first, parent_keys = np.array([0]), np.array([0]), [None]
    for depth in range(int(lengths.max()) + 1):
        rows = np.flatnonzero(lengths >= depth)
        begins = shared[rows] < depth
        begins[0] = True
        edges = np.flatnonzero(begins)
        at = starts[rows] + max(depth - 1, 0)
        kept = n[rows] * (whole[rows] - before_words[at])
        new = whole[rows] - before_words[np.maximum(at, starts[rows] + shared[rows])]
        least = np.minimum.reduceat(first[rows], edges)
        open_keys = [None] * len(edges)
        if rows[0] == 0 and depth <= open_before:
            open_keys[0] = top_keys[depth]
        if rows[-1] == len(lengths) - 1 and depth <= open_after:
            open_keys[-1] = bottom_keys[depth]
        parent = np.searchsorted(parents, rows[edges], "right") - 1
        sums = [np.add.reduceat(values.astype(np.int64), edges) for values in (
            n[rows], (lengths[rows] > depth) & (shared[rows] <= depth), leaf[rows], kept - new)]
        columns = [pa.array([depth] * len(edges), pa.int32()), pa.array(least),
                   pa.array(parent_first[parent], mask=np.full(len(edges), depth == 0)), *map(pa.array, sums),
                   pa.array([ends[row] if lengths[row] == depth else None for row in rows[edges].tolist()], pa.string()),
                   pa.array(open_keys, pa.int64()), pa.array([parent_keys[p] for p in parent.tolist()], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NODES.split(", ")])
        parents, parent_first, parent_keys = rows[edges], least, open_keys


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path, its turns in order as ids with their number of words."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.xxhash64(role, text).bitwiseAND(F.lit((1 << 63) - 1)).alias("id")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    ordered = F.sort_array(F.collect_list(F.struct("turn", "id", "words")))
    paths = turns.select("conv_id", "turn", content, words).groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("path"))
    if conversations is None:
        return paths
    nothing = F.array().cast("array<struct<id: long, words: long>>")
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", nothing).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are taken in order
    of ``turn``, null first; equal numbers and repeated rows stay, in an order that depends only on
    what they say. Null roles and texts count as empty. ``conversations`` can name conv_ids without
    any turn. Turns are told apart by a 63-bit hash of role and text. One conversation must fit in a
    task, with 16 bytes for each turn.

    conv_id is the smallest conversation that begins so, parent_conv_id that of the beginning one
    turn shorter. saved_tokens counts the words in this subtree that a cache would not read again.
    ends_sha256 covers the ascending ids of the conversations that end here, with commas between.
    Without conversations the result is empty.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"))
    distinct = blocks.repartition("path").sortWithinPartitions("path", "block").mapInArrow(merge_equal, PATHS).checkpoint()
    total = distinct.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = distinct.repartitionByRange(total // shard_turns + 1, "path").checkpoint()

    edges = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min("path").alias("low"), F.max("path").alias("high"))
    ranges = edges.select("shard", F.col("low.id").alias("low"), F.col("high.id").alias("high")).orderBy("shard").collect()
    number = {row.shard: i for i, row in enumerate(ranges)}

    def nodes_of(batches):
        found = [batch for batch in batches if batch.num_rows]
        if found:
            i = number[TaskContext.get().partitionId()]
            before = np.array(ranges[i - 1].high, np.int64) if i else None
            after = np.array(ranges[i + 1].low, np.int64) if i + 1 < len(ranges) else None
            yield from shard_nodes(pa.Table.from_batches(found), before, after)

    nodes = shards.mapInArrow(nodes_of, NODES)
    parts = nodes.where("open_key IS NOT NULL").groupBy("depth", "open_key").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMS], F.max("ends_sha256").alias("ends_sha256"),
        F.max("parent_key").alias("parent_key"))
    merged = parts.withColumn("parent_conv_id", F.lit(None).cast("long"))
    split = parts.select((F.col("depth") + 1).alias("depth"), F.col("open_key").alias("parent_key"), F.col("conv_id").alias("split_parent"))
    columns = ["depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256", "parent_key"]
    rows = nodes.where("open_key IS NULL").select(columns).union(merged.select(columns)).join(split, ["depth", "parent_key"], "left")
    return rows.select("conv_id", "depth", F.coalesce("split_parent", "parent_conv_id").alias("parent_conv_id"), *SUMS,
                       F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
