"""Prefix trie of conversations, packed as double arrays.

Conversations that begin with the same turns share those nodes, which tells what a prompt cache
or a shared-prefix attention kernel would save. Distinct turn sequences are sorted and cut into
shards, so a shard holds neighbouring prefixes and even a very common first turn is spread
over many of them. A shard numbers its turns densely and packs its nodes into two arrays: the
child of node s by turn c lies at BASE[s] + c, and CHECK there names s. Walking all sequences
through the arrays, turn by turn, gives every node's members.

Only nodes on the paths of a shard's first and last sequence can go on in other shards. Their
figures are merged by a hash of their path; all others are complete where they are.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.operators.relational import is_small
from millrace.session import scratch_path

# Functions run on executors are shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Turns in a shard; a longer conversation is a shard of its own.
SHARD_TURNS = 1 << 20
#: Ids in a bucket when the conversations that end at a node are listed.
BUCKET_IDS = 4096
#: Rows of merged nodes that may be broadcast.
SMALL = 1_000_000
_NODE = (
    "open boolean, path_a long, path_b long, above_a long, above_b long, depth long, conv_id long, parent_conv_id long,"
    " n_convs long, n_children long, n_leaves long, saved long, size long, ends string"
)
_ROOT = (0, 0)


class DoubleArray:
    """BASE and CHECK of a trie whose root is slot 0."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, np.int64)
        self.check = np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.next_free, self.end = 1, 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _free(self, count: int) -> np.ndarray:
        """The first free slots from the cursor on."""
        self._reach(self.end + count)
        width = 2 * count + 64
        while True:
            found = np.flatnonzero(self.check[self.next_free : self.next_free + width] < 0)
            if len(found) >= count:
                return found[:count] + self.next_free
            width *= 4

    def _base_for(self, codes: np.ndarray) -> int:
        """Where all children find a free slot: near the cursor, else behind the last node."""
        for slot in self._free(32):
            at = codes + (slot - codes[0])
            self._reach(int(at[-1]) + 1)
            if (self.check[at] < 0).all():
                return int(slot - codes[0])
        return int(self.end - codes[0])

    def add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Add the children (parent slot, turn), sorted and distinct; returns their slots."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        ends = np.append(starts[1:], len(parents))
        for low, high in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            base = self._base_for(codes[low:high])
            at = base + codes[low:high]
            self._reach(int(at[-1]) + 1)
            self.base[parents[low]], self.check[at] = base, parents[low]
            self.end = max(self.end, int(at[-1]) + 1)
        alone = starts[ends - starts == 1]
        if len(alone):
            slots = self._free(len(alone))
            self.base[parents[alone]], self.check[slots] = slots - codes[alone], parents[alone]
            self.next_free, self.end = int(slots[-1]) + 1, max(self.end, int(slots[-1]) + 1)
        return self.walk(parents, codes)

    def walk(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of the given nodes by the given turns; -1 where there is none."""
        at = self.base[states] + codes
        inside = (at >= 0) & (at < len(self.check))
        at = np.where(inside, at, 0)
        return np.where(inside & (self.check[at] == states) & (at > 0), at, -1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shard_nodes(keys: np.ndarray, sizes: np.ndarray, first: np.ndarray, conv: np.ndarray, n: np.ndarray, ends: list[str]) -> dict[str, np.ndarray]:
    """All nodes of sorted distinct sequences; sequence i is keys[first[i]:first[i + 1]].

    Sums over a subtree hold what this shard knows. Those of open nodes leave open nodes out.
    """
    turns, codes = np.unique(keys, return_inverse=True)
    lengths, trie, last = np.diff(first), DoubleArray(), len(conv) - 1
    state = np.zeros(len(conv), np.int64)
    number = np.zeros(1, np.int64)
    levels = [{
        "parent": np.zeros(1, np.int64), "open": np.ones(1, bool), "n_convs": np.array([n.sum()]), "conv_id": np.array([conv.min()]),
        "size": np.zeros(1, np.int64), "a": np.array([_ROOT[0]], np.uint64), "b": np.array([_ROOT[1]], np.uint64), "depth": np.zeros(1, np.int64),
    }]
    end_node = np.zeros(len(conv), np.int64)
    total, depth, active = 1, 0, np.flatnonzero(lengths > 0)
    while len(active):
        at = first[active] + depth
        pairs, one, inverse = np.unique(state[active] * len(turns) + codes[at], return_index=True, return_inverse=True)
        parents = pairs // len(turns)
        slots = trie.add(parents, pairs % len(turns))
        state[active] = trie.walk(state[active], codes[at])
        if len(number) < len(trie.check):
            number = np.append(number, np.zeros(len(trie.check) - len(number), np.int64))
        number[slots] = total + np.arange(len(slots))
        depth += 1
        above, low = number[parents], total - len(levels[-1]["parent"])
        smallest = np.full(len(slots), np.iinfo(np.int64).max)
        np.minimum.at(smallest, inverse, conv[active])
        members = np.zeros(len(slots), np.int64)
        np.add.at(members, inverse, n[active])
        edge = [state[i] for i in (0, last) if lengths[i] >= depth]
        turn = turns[pairs % len(turns)].astype(np.uint64)
        levels.append({
            "parent": above, "open": np.isin(slots, edge), "n_convs": members, "conv_id": smallest, "size": sizes[at[one]],
            "a": _mixed(levels[-1]["a"][above - low] * np.uint64(3) + turn), "b": _mixed(levels[-1]["b"][above - low] * np.uint64(5) ^ turn),
            "depth": np.full(len(slots), depth),
        })
        end_node[active] = number[state[active]]
        total += len(slots)
        active = active[lengths[active] > depth]
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    parent, is_open = nodes["parent"], nodes["open"]
    children = np.zeros(total, np.int64)
    np.add.at(children, parent[1:], ~is_open[1:])
    has_child = np.zeros(total, bool)
    has_child[parent[1:]] = True
    leaves = (~has_child & ~is_open).astype(np.int64)
    saved = np.where(is_open, 0, (nodes["n_convs"] - 1) * nodes["size"])
    high = total
    for level in reversed(levels[1:]):
        low = high - len(level["parent"])
        done = np.arange(low, high)[~is_open[low:high]]
        np.add.at(leaves, parent[done], leaves[done])
        np.add.at(saved, parent[done], saved[done])
        high = low
    closing = np.full(total, None, dtype=object)
    closing[end_node] = ends
    return nodes | {"n_children": children, "n_leaves": leaves, "saved": saved, "ends": closing}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive sequences with about SHARD_TURNS turns in all."""
    held, turns = [], 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch.column("keys")).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + SHARD_TURNS - turns, "right")))
            held.append(batch.slice(low, high - low))
            turns += int(ends[high - 1] - before)
            low = high
            if turns >= SHARD_TURNS or low < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, turns = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _trie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _shards(batches):
        keys, sizes = (rows.column(c).combine_chunks() for c in ("keys", "sizes"))
        first = np.append(0, np.cumsum(pc.list_value_length(keys).to_numpy(zero_copy_only=False))).astype(np.int64)
        nodes = shard_nodes(
            keys.flatten().to_numpy(zero_copy_only=False).view(np.uint64), sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64), first,
            rows.column("conv_id").to_numpy(), rows.column("n").to_numpy(), rows.column("ends").to_pylist(),
        )
        parent = nodes["parent"]
        waits = nodes["open"][parent]
        columns = {
            "open": nodes["open"], "path_a": nodes["a"].view(np.int64), "path_b": nodes["b"].view(np.int64),
            "above_a": nodes["a"].view(np.int64)[parent], "above_b": nodes["b"].view(np.int64)[parent], "depth": nodes["depth"],
            "conv_id": nodes["conv_id"], "parent_conv_id": pa.array(nodes["conv_id"][parent], mask=waits),
            **{name: nodes[name] for name in ("n_convs", "n_children", "n_leaves", "saved", "size")}, "ends": pa.array(nodes["ends"], pa.string()),
        }
        table = pa.table({name: pa.array(column) if isinstance(column, np.ndarray) else column for name, column in columns.items()})
        yield from table.to_batches(max_chunksize=1 << 16)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per sequence over its pieces of the id list, which come sorted."""

    def pieces() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("path_a", "path_b", "conv_id", "n", "ids")), strict=True)

    rows = []
    for _, group in groupby(pieces(), key=lambda p: p[:2]):
        digest, total, smallest = hashlib.sha256(), 0, None
        for _, _, conv, n, ids in group:
            digest.update((ids if smallest is None else "," + ids).encode())
            smallest, total = conv if smallest is None else smallest, total + n
        rows.append((smallest, total, digest.hexdigest()))
        if len(rows) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["conv_id", "n", "ends"])
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["conv_id", "n", "ends"])


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, f"trie-{name}")
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _distinct_sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Every distinct sequence of turns: keys, sizes, its smallest conv_id, n and ends."""
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    key = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.select("conv_id", F.struct(F.col("turn").alias("turn"), key.alias("key"), size.alias("size")).alias("at"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    listed = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    sequences = _stored(listed.select("conv_id", F.col("at.key").alias("keys"), F.col("at.size").alias("sizes")), "sequences")
    path = [F.xxhash64("keys", F.size("keys")).alias("path_a"), F.xxhash64(F.lit(7), "keys").alias("path_b")]
    pieces = sequences.select(*path, "conv_id").groupBy("path_a", "path_b", F.floor(F.col("conv_id") / BUCKET_IDS).alias("bucket")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    pieces = pieces.withColumn("ids", F.array_join(F.transform("ids", lambda x: x.cast("string")), ","))
    ordered = pieces.repartition("path_a", "path_b").sortWithinPartitions("path_a", "path_b", "bucket")
    return sequences.join(ordered.mapInArrow(_digests, "conv_id long, n long, ends string"), "conv_id")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up n_leaves and saved over the subtrees of merged nodes, doubling the reach each round."""
    sums = nodes.select("path_a", "path_b", "above_a", "above_b", "n_leaves", "saved")
    while True:
        upward = sums.filter("above_a IS NOT NULL").groupBy(F.col("above_a").alias("path_a"), F.col("above_b").alias("path_b")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
        )
        if upward.isEmpty():
            return sums.select("path_a", "path_b", "n_leaves", "saved")
        jumps = sums.select(
            F.col("path_a").alias("above_a"), F.col("path_b").alias("above_b"), F.col("above_a").alias("next_a"), F.col("above_b").alias("next_b")
        )
        sums = _stored(
            sums.join(upward, ["path_a", "path_b"], "left").join(jumps, ["above_a", "above_b"], "left").select(
                "path_a", "path_b", F.col("next_a").alias("above_a"), F.col("next_b").alias("above_b"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            ),
            "sums",
        )


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of conversations, one row each.

    `turns` holds conv_id (an integer), turn, role and text; other columns don't matter. A NULL
    role or text counts as empty, a NULL turn comes first, and turns of one number keep a fixed
    order. `ids` may name more conversations (conv_id) that have no turns. Rows with a NULL conv_id
    belong to no conversation. No conversations give no rows.

    A node is a distinct sequence of first turns; its members are the conversations that begin
    with it. Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs, members;
    n_children; n_leaves, childless nodes in its subtree; saved_bytes, what members share with
    the node's first member, over its subtree; ends_sha256, a digest of the sorted ids of those
    that end there. A task holds a conversation's turns as 20 bytes each.
    """
    spark: SparkSession = turns.sparkSession
    sequences = _distinct_sequences(turns, ids)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = sequences.repartitionByRange(parts, "keys").sortWithinPartitions("keys")
    nodes = _stored(sorted_rows.mapInArrow(_trie, _NODE), "nodes")

    own = F.when(F.col("depth") > 0, F.col("above_a")), F.when(F.col("depth") > 0, F.col("above_b"))
    merged = nodes.filter("open").withColumns({"above_a": own[0], "above_b": own[1]}).groupBy("path_a", "path_b").agg(
        *(F.max(c).alias(c) for c in ("above_a", "above_b", "depth", "size", "ends")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")),
    )
    merged = _stored(merged, "merged")
    below = merged.filter("above_a IS NOT NULL").groupBy(F.col("above_a").alias("path_a"), F.col("above_b").alias("path_b")).agg(F.count(F.lit(1)).alias("more"))
    merged = merged.join(below, ["path_a", "path_b"], "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    merged = _stored(merged.withColumns({
        "n_leaves": F.when(F.col("n_children") == 0, F.lit(1)).otherwise(F.col("n_leaves")),
        "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("size"),
    }), "upper")
    upper = merged.drop("n_leaves", "saved", "more").join(_subtree_sums(merged), ["path_a", "path_b"])

    above = merged.select(F.col("path_a").alias("above_a"), F.col("path_b").alias("above_b"), F.col("conv_id").alias("above_conv"))
    if is_small(above, SMALL):
        above = F.broadcast(above)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    complete = nodes.filter("NOT open AND parent_conv_id IS NOT NULL").select(*columns)
    waiting = nodes.filter("NOT open AND parent_conv_id IS NULL").select("above_a", "above_b", *columns).unionByName(
        upper.withColumn("parent_conv_id", F.lit(None).cast("long")).select("above_a", "above_b", *columns)
    )
    waiting = waiting.join(above, ["above_a", "above_b"], "left").withColumn("parent_conv_id", F.col("above_conv")).select(*columns)
    none = F.sha2(F.lit(""), 256)
    return complete.unionByName(waiting).select(
        *columns[:-2], F.col("saved").alias("saved_bytes"), F.coalesce("ends", none).alias("ends_sha256")
    )
