"""Conversations that begin alike, as a tree of shared turns.

Every distinct beginning of a conversation is a node: the root stands for no
turn, its children for the first turns, and so on.  Text below a node has to be
stored or processed only once for all conversations that pass it.

Conversations are split into shards by id.  A shard indexes each (position,
turn) as a bitset of the conversations that have it, and walks its tree depth
first: a node's bitset intersected with the postings of the next position gives
its children.  Counts come from the bitsets, so a beginning that a third of all
conversations share costs each shard one number.  A second walk over the stored
nodes sums what lies below each of them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstream.session import fresh_work_dir

# Conversations in a shard: the width of its bitsets.
SHARD = 4096

_NODES = (
    "shard bigint, at int, stop int, parent int, node binary, depth bigint, n_bytes bigint, "
    "first bigint, n bigint, ends array<bigint>"
)
_BELOW = "node binary, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_bytes bigint"


def gather_turns(rows: DataFrame) -> DataFrame:
    """conv_id and its ``turns`` (role, text) in order, from one row for each turn.

    Turns without a number come first; turns of the same number are ordered by
    role and text.  A NULL role or text counts as empty.  Rows without a
    conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_list(turn))
    return (
        rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(turns.alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))
    )


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _members(bits: int) -> Iterator[int]:
    """Positions of the set bits, ascending."""
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def shard_nodes(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The tree of one shard, each node before its children.

    ``ids`` ascend; ``turns`` are the digests of their turns and ``sizes`` the
    bytes of their texts.  A node's ``stop`` is the number behind its subtree.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        ending[len(conversation)] |= 1 << i
        for position, turn in enumerate(conversation):
            postings[position, turn] |= 1 << i
    nodes: list[list] = []
    waiting = [((1 << len(ids)) - 1, 0, -1, b"")]
    while waiting:
        bits, depth, parent, path = waiting.pop()
        first = _lowest(bits)
        node = hashlib.blake2b(path, digest_size=16).digest()
        ends = bits & ending[depth]
        size = sizes[first][depth - 1] if depth else 0
        at = len(nodes)
        nodes.append([at, at + 1, parent, node, depth, size, ids[first], bits.bit_count(), [ids[i] for i in _members(ends)]])
        rest = bits ^ ends
        while rest:
            turn = turns[_lowest(rest)][depth]
            child = rest & postings[depth, turn]
            waiting.append((child, depth + 1, at, node + turn))
            rest ^= child
    for node in reversed(nodes[1:]):
        nodes[node[2]][1] = max(nodes[node[2]][1], node[1])
    return map(tuple, nodes)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _NODES.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    for batch in batches:
        for start in range(0, batch.num_rows, SHARD):
            ids, turns, sizes = (c.to_pylist() for c in batch.slice(start, SHARD).columns)
            nodes = [(ids[0], *node) for node in shard_nodes(ids, turns, sizes)]
            columns = zip(zip(*nodes, strict=True), kinds, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in columns], names)


def _sum_below(nodes: pa.Table) -> pa.Table:
    """What lies below each node of a shard, as far as the shard answers for it.

    A node of the whole tree counts in one shard only: in that of its smallest
    conversation, ``conv_id``.
    """
    nodes = nodes.sort_by("at")
    at = {name: nodes[name].to_numpy() for name in nodes.column_names if name != "node"}
    own = at["first"] == at["conv_id"]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return total[at["stop"]] - total[:-1]

    child = own & (at["parent"] >= 0)
    return pa.table({
        "node": nodes["node"],
        "parent_conv_id": pa.array(at["conv_id"][at["parent"]], mask=~child),
        "n_children": np.bincount(at["parent"][child], minlength=len(own)),
        "n_leaves": below((at["n_convs"] == at["n_ended"]).astype(np.int64)),
        "saved_bytes": below((at["n_convs"] - 1) * at["n_bytes"]),
    })


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of all conversations, and who ends at them.

    ``conversations`` has conv_id, each once and never NULL, and ``turns`` as
    from ``gather_turns``; a conversation may have no turn at all.

    Nodes have ``node`` (a digest of their turns), ``conv_id`` (the smallest
    that begins so), ``depth``, ``parent_conv_id`` (that of the node above),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree) and ``saved_bytes``: the UTF-8 bytes of text that need not be
    stored again in the subtree.  No conversations, no nodes.

    The second table has the conversations that end at a node as ascending
    lists ``ends``, one for each ``shard``; so do the shards.
    """
    key = F.transform("turns", lambda t: F.unhex(F.md5(F.concat(F.octet_length(t["role"]), F.lit(":"), t["role"], t["text"]))))
    size = F.transform("turns", lambda t: F.octet_length(t["text"]))
    narrow = conversations.select("conv_id", key.alias("keys"), size.alias("sizes"))
    path = fresh_work_dir(conversations.sparkSession, "prefix-tree")
    split = narrow.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    split.mapInArrow(_walk, _NODES).write.parquet(path)
    nodes = conversations.sparkSession.read.parquet(path)

    whole = nodes.groupBy("node").agg(
        F.min("first").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.sum("n").alias("n_convs"),
        F.sum(F.size("ends")).alias("n_ended"),
    )
    local = nodes.select("shard", "at", "stop", "parent", "node", "n_bytes", "first")
    below = (
        local.join(whole.drop("depth"), "node").groupBy("shard").applyInArrow(_sum_below, _BELOW)
        .groupBy("node").agg(
            F.max("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")],
        )
    )
    return whole.drop("n_ended").join(below, "node"), nodes.filter(F.size("ends") > 0).select("node", "shard", "ends")


def digest_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: of the ids that end there, ascending, with commas.

    The lists of a node are read one after the other, so that it may have any
    number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(node: bytes, total: hashlib._Hash) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node]), pa.array([total.hexdigest()])], ["node", "ends_sha256"])

        last = total = None
        for batch in batches:
            for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = ",".join(map(str, ids)).encode()
                if node == last:
                    total.update(b"," + text)
                    continue
                if last is not None:
                    yield row(last, total)
                last, total = node, hashlib.sha256(text)
        if last is not None:
            yield row(last, total)

    ordered = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")
