"""The tree of all beginnings that conversations share, with what could be saved by storing each only once.

Conversations are dealt out in the order of their turns, so that nearly every node lies in one shard.  A shard sorts
its conversations as a padded matrix of turn numbers; where a row first differs from the one above, new nodes start.
Only the nodes along a shard's first and last path can go on in its neighbours; these few are combined at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.spans import changes
from tableferry.llm.storage import stored

SHARD_TURNS = 1_000_000
MATRIX_COLUMNS = 8
PIECE_IDS = 1000
LARGEST = (1 << 63) - 1

PARTS = ("shard int, node long, above long, conv_id long, depth long, parent_conv_id long, turn long, size long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string, piece int")
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(conv: np.ndarray, length: np.ndarray, turn: np.ndarray) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray]:
    """Parent, least id, number of rows and first row of the nodes of each depth, in order, and the node at which each row ends.

    Nodes are numbered through all depths; the root is 0.
    """
    begin = np.cumsum(length) - length
    ends = np.zeros(len(conv), np.int64)
    levels, made, done = [], 1, 0
    left = np.flatnonzero(length > 0)
    node = np.zeros(len(left), np.int64)
    while len(left):
        column = done + np.arange(MATRIX_COLUMNS)
        inside = column < length[left, None]
        matrix = np.where(inside, turn[np.where(inside, begin[left, None] + column, 0)], 0)
        order = np.lexsort((*matrix.T[::-1], node))
        left, node, matrix = left[order], node[order], matrix[order]
        new = np.ones(matrix.shape, bool)
        new[1:] = matrix[1:] != matrix[:-1]
        new[:, 0] |= changes(node)
        new = np.logical_or.accumulate(new, axis=1)
        for k in range(MATRIX_COLUMNS):
            at = np.flatnonzero(new[:, k])
            real = matrix[at, k] > 0
            if not real.any():
                break
            rows = np.diff(np.append(at, len(left)))
            number = np.where(real, made - 1 + np.cumsum(real), -1)
            levels.append((node[at][real], np.minimum.reduceat(conv[left], at)[real], rows[real], left[at][real]))
            here = np.repeat(number, rows)
            node = np.where(here >= 0, here, node)
            last = length[left] == done + k + 1
            ends[left[last]] = node[last]
            made += int(real.sum())
        done += MATRIX_COLUMNS
        more = length[left] > done
        left, node = left[more], node[more]
    return levels, ends


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard; those on its first and last path carry a number, and leave each other out of their sums."""
    given = [b for b in batches if b.num_rows]
    if not given:
        return
    table = pa.Table.from_batches(given).combine_chunks()
    conv, path = table.column("conv_id").to_numpy(), table.column("path").combine_chunks()
    length = pc.list_value_length(path).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = path.flatten()
    hash_, size = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
    order = np.lexsort((size, hash_))
    turn = np.empty(len(order), np.int64)
    turn[order] = np.cumsum(changes(hash_[order], size[order]))
    levels, ends = _levels(conv, length, turn)

    begin = np.cumsum(length) - length
    places = [begin[row] + d for d, (_, _, _, row) in enumerate(levels)]
    place = np.concatenate([np.zeros(0, np.int64), *places])
    parent = np.concatenate([[-1], *(x[0] for x in levels)])
    least = np.concatenate([[conv.min()], *(x[1] for x in levels)])
    n = np.concatenate([[len(conv)], *(x[2] for x in levels)])
    depth = np.repeat(np.arange(len(levels) + 1), [1, *(len(x[0]) for x in levels)])
    key, bytes_ = np.append(0, hash_[place]), np.append(0, size[place])

    shared = np.zeros(len(parent), bool)
    shared[0] = True
    starts = np.searchsorted(depth, np.arange(len(levels) + 2))
    for side in (0, -1):
        above = 0
        for a, b in zip(starts[1:-1], starts[2:]):
            node = a if side == 0 else b - 1
            if parent[node] != above:
                break
            shared[node], above = True, node
    own = ~shared
    children = np.bincount(parent[own], minlength=len(parent))
    leaves = (own & (children == 0)).astype(np.int64)
    saved = np.where(own, (n - 1) * bytes_, 0)
    for a, b in zip(starts[-2:0:-1], starts[:1:-1]):
        inner = a + np.flatnonzero(own[a:b])
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])

    by_node = np.lexsort((conv, ends))
    names = pc.cast(pa.array(conv[by_node]), pa.string()).to_pylist()
    cuts = np.append(np.flatnonzero(changes(ends[by_node])), len(by_node))
    members = {int(ends[by_node[a]]): names[a:b] for a, b in zip(cuts[:-1], cuts[1:])}
    none, shard = _sha256(""), TaskContext.get().partitionId()

    def rows(nodes: np.ndarray, listed: list[str | None], piece: np.ndarray) -> pa.RecordBatch:
        inner, top = own[nodes], own[parent[nodes]] & (nodes > 0)
        number = lambda x, keep=True: pa.array(np.asarray(x, np.int64), mask=np.broadcast_to(~np.asarray(keep), len(nodes)))
        return pa.record_batch([
            pa.array(np.full(len(nodes), shard, np.int32)), number(nodes, ~inner), number(parent[nodes], ~top & (nodes > 0)),
            number(least[nodes]), number(depth[nodes]), number(least[parent[nodes]], top), number(key[nodes]), number(bytes_[nodes]),
            *(number(np.where(piece == 0, x[nodes], 0)) for x in (n, children, leaves, saved)), pa.array(listed, pa.string()), pa.array(piece, pa.int32())],
            names=[c.split()[0] for c in PARTS.split(", ")])

    inner = np.flatnonzero(own)
    for a in range(0, len(inner), 10_000):
        some = inner[a:a + 10_000]
        yield rows(some, [_sha256(",".join(members[k])) if k in members else none for k in some.tolist()], np.zeros(len(some), int))
    for node in np.flatnonzero(shared).tolist():
        ids = members.get(node, [])
        pieces = [",".join(ids[a:a + PIECE_IDS]) for a in range(0, len(ids), PIECE_IDS)] or [None]
        yield rows(np.full(len(pieces), node), pieces, np.arange(len(pieces)))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the parts of nodes that several shards hold together; rows come by shard, node and piece of its list.

    Every part gets a row with the whole node, the first one marked, so that children elsewhere find their parent.
    """
    known: dict[tuple[int, int, int], int] = {}
    nodes, parts, local, shard = [], [], {}, None
    for batch in batches:
        for r in batch.to_pylist():
            if r["shard"] != shard:
                shard, local = r["shard"], {}
            if r["node"] not in local:
                above = local.get(r["above"], -1)
                at = known.setdefault((above, r["turn"], r["size"]), len(nodes))
                if at == len(nodes):
                    nodes.append({"above": above, "conv_id": LARGEST, "depth": r["depth"], "size": r["size"], "n_convs": 0, "n_children": 0,
                                  "n_leaves": 0, "saved_tokens": 0, "sha": hashlib.sha256(), "listed": False})
                local[r["node"]] = at
                parts.append((shard, r["node"], at))
            node = nodes[local[r["node"]]]
            node["conv_id"] = min(node["conv_id"], r["conv_id"])
            for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[c] += r[c]
            if r["ends"] is not None:
                node["sha"].update((("," if node["listed"] else "") + r["ends"]).encode())
                node["listed"] = True
    for node in reversed(nodes):  # parents come before their children
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["above"] >= 0:
            above = nodes[node["above"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    seen: set[int] = set()
    for a in range(0, len(parts), 10_000):
        out = []
        for shard, number, at in parts[a:a + 10_000]:
            node = nodes[at]
            out.append({"shard": shard, "node": number, "main": at not in seen, **{c: node[c] for c in (
                "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")},
                "parent_conv_id": nodes[node["above"]]["conv_id"] if node["above"] >= 0 else None, "ends_sha256": node["sha"].hexdigest()})
            seen.add(at)
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("shard", pa.int32()), ("node", pa.int64()), ("main", pa.bool_()), *((c, pa.int64()) for c in (
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())]))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of ``conversations``: conv_id long, turns array of (role, text), one row each.

    A node is a distinct sequence of first turns; the root is the empty one.  It has the least conv_id of its members
    (the conversations that begin so), its depth, its parent's conv_id, the numbers of members, children and childless
    nodes below or at it, the UTF-8 bytes that its members' repeated last turns take, summed over its subtree, and a
    digest of the members that end there.  A null role or text counts as empty, null turns as none.  Repeated rows count
    as conversations of their own; without any row there is no node.  Other columns are not used.  Turns are told apart
    by a 64-bit hash and their length.  A task holds the hashes of about a million turns, and at least one conversation.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    text = lambda x: F.coalesce(x["text"], F.lit(""))
    path = F.transform(turns, lambda x: F.struct(F.xxhash64(F.coalesce(x["role"], F.lit("")), text(x)).alias("hash"),
                                                 F.octet_length(text(x)).cast("long").alias("size")))
    paths = stored(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path")), "paths")
    total = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS)
    parts = stored(paths.repartitionByRange(shards, "path", "conv_id").mapInArrow(_shard_nodes, PARTS), "nodes")
    # Two paths from each shard at most.
    edge = stored(parts.where("node is not null").repartition(1).sortWithinPartitions("shard", "node", "piece")
                  .mapInArrow(_combine, "shard int, node long, main boolean, " + NODES), "shared-nodes")
    above = edge.select("shard", F.col("node").alias("above"), F.col("conv_id").alias("above_id"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    inner = (parts.where("node is null").join(above, ["shard", "above"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_id")).withColumn("ends_sha256", F.col("ends")))
    return inner.select(columns).unionByName(edge.where("main").select(columns))
