"""Shared prefixes of conversations, counted in double-array tries.

Conversations that begin with the same turns share the nodes of these turns.
Distinct conversations are sorted by their turns and cut into shards, so that a
shard holds neighbours in the trie.  Each shard packs its part into the two
arrays BASE and CHECK: the child of node ``s`` for turn ``c`` lies at
``BASE[s] + c`` and is there if ``CHECK`` of that place is ``s``.  Only the
nodes along a shard's first and last conversation can also be in other shards;
these upper nodes are merged at the end.  A turn or a whole conversation that
occurs very often is therefore spread over many shards like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored
from quarry.session import ship_package

#: Turns in a shard; a longer conversation is a shard of its own.
SHARD_TURNS = 200_000
TURNS = "array<struct<high:bigint,low:bigint,bytes:bigint>>"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, each turn as a 128-bit hash and its text's length in bytes.

    Turns follow the column ``turn``, null first; equal ones follow their
    hashes.  A null role or text is empty.  Rows without ``conv_id`` belong to
    no conversation and are left out; repeated rows are repeated turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("high"),
                    F.xxhash64(F.lit(1), text, role).alias("low"), F.octet_length(text).cast("bigint").alias("bytes"))
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["high"].alias("high"), t["low"].alias("low"), t["bytes"].alias("bytes"))).alias("turns")))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each run of equal conversations, over sorted rows, whatever the length of a run."""
    key, digest = None, None
    done: list[tuple] = []

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array([k[0] for k, _ in done], pa.int64()), pa.array([k[1] for k, _ in done], pa.int64()),
                                          pa.array([d for _, d in done], pa.string())], names=["high", "low", "ends_sha256"])
        done.clear()
        return out

    for batch in batches:
        for high, low, conv_id in zip(*(batch[c].to_pylist() for c in ("high", "low", "conv_id"))):
            if (high, low) != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = (high, low), hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(b",%d" % conv_id)
        yield flush()
    if key is not None:
        done.append((key, digest.hexdigest()))
        yield flush()


def distinct_conversations(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of turns once, with how many conversations have it, the smallest and a hash of all their ids."""
    hashed = conversations.select("conv_id", "turns", F.xxhash64("turns").alias("high"), F.xxhash64(F.lit(1), "turns").alias("low"))
    ends = (hashed.select("high", "low", "conv_id").repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
            .mapInArrow(_ends, "high bigint, low bigint, ends_sha256 string"))
    return (hashed.groupBy("high", "low", "turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
            .join(ends, ["high", "low"]).select("turns", "n", "least", "ends_sha256"))


@dataclass
class Sequences:
    """Conversations of a shard: turns of row ``r`` are ``first[r]`` to ``first[r + 1]``."""

    first: np.ndarray
    keys: np.ndarray
    size: np.ndarray
    n: np.ndarray
    least: np.ndarray
    ends: np.ndarray


class DoubleArray:
    """A trie in two arrays, filled level by level."""

    def __init__(self, size: int):
        self.base = np.zeros(size, dtype=np.int64)
        self.check = np.full(size, -1, dtype=np.int64)
        self.check[0] = 0  # the root's place is taken
        self.hole = 1  # no place before it is free

    def _reach(self, top: int) -> None:
        if top >= len(self.check):
            more = max(top + 1, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def place(self, node: int, codes: np.ndarray) -> None:
        """Give ``node`` children for ``codes`` (ascending): the first base at which all their places are free."""
        while self.hole < len(self.check) and self.check[self.hole] >= 0:
            self.hole += 1
        at = self.hole
        while True:
            self._reach(at + int(codes[-1] - codes[0]))
            places = at - codes[0] + codes
            taken = np.flatnonzero(self.check[places] >= 0)
            if not len(taken):
                break
            # No base up to the one that moves the last clash past the taken places behind it can work for that code.
            clash = int(places[taken[-1]])
            free = clash + 1
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            at += free - clash
        self.base[node] = at - codes[0]
        self.check[places] = node

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` for ``codes``; all of them must be there."""
        children = self.base[nodes] + codes
        assert (self.check[children] == nodes).all()
        return children


def build(rows: Sequences) -> tuple[DoubleArray, np.ndarray]:
    """The trie of a shard and each turn's place in it."""
    _, dense = np.unique(rows.keys, return_inverse=True)
    lengths, trie, places = np.diff(rows.first), DoubleArray(len(rows.keys) + 2), np.zeros(len(rows.keys), dtype=np.int64)
    alive, at, depth = np.flatnonzero(lengths > 0), np.zeros(int((lengths > 0).sum()), dtype=np.int64), 0
    while len(alive):
        codes = dense[rows.first[alive] + depth]
        order = np.lexsort((codes, at))
        nodes, codes_sorted = at[order], codes[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (nodes[1:] != nodes[:-1]) | (codes_sorted[1:] != codes_sorted[:-1])
        nodes, codes_sorted = nodes[new], codes_sorted[new]
        cuts = np.flatnonzero(np.diff(nodes, prepend=-1, append=-1))
        for start, end in zip(cuts[:-1], cuts[1:]):
            trie.place(int(nodes[start]), codes_sorted[start:end])
        at = trie.step(at, codes)
        places[rows.first[alive] + depth] = at
        depth += 1
        longer = lengths[alive] > depth
        alive, at = alive[longer], at[longer]
    return trie, places


def _prefix_ids(keys: np.ndarray) -> list[bytes]:
    """An id for every prefix of a conversation, from the empty one on."""
    out = [b""]
    for key in keys:
        out.append(hashlib.blake2b(out[-1] + key.tobytes(), digest_size=16).digest())
    return out


def shard_nodes(rows: Sequences) -> pd.DataFrame:
    """Nodes of one shard.

    Nodes that other shards may have too carry an id in ``node``; their sums
    leave out themselves and children that also have an id.
    """
    trie, places = build(rows)
    size, lengths = len(trie.check), np.diff(rows.first)
    owner, depth = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(places)) - np.repeat(rows.first[:-1], lengths) + 1
    last = np.where(lengths > 0, places[np.maximum(rows.first[1:] - 1, 0)] if len(places) else 0, 0)
    n, least = np.zeros(size, dtype=np.int64), np.full(size, np.iinfo(np.int64).max)
    level, bytes_, ends = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64), np.full(size, NO_ENDS, dtype=object)
    n[0], least[0] = rows.n.sum(), rows.least.min()
    np.add.at(n, places, rows.n[owner])
    np.minimum.at(least, places, rows.least[owner])
    level[places], bytes_[places], ends[last] = depth, rows.size, rows.ends

    shared: dict[int, bytes] = {}
    for r in (0, len(lengths) - 1):
        path = slice(rows.first[r], rows.first[r + 1])
        shared |= dict(zip([0, *places[path].tolist()], _prefix_ids(rows.keys[path])))
    upper = np.zeros(size, dtype=bool)
    upper[list(shared)] = True

    parent = trie.check
    used = np.flatnonzero(parent >= 0)
    below = used[(used > 0) & ~upper[used]]
    children, leaves, saved = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64), np.where(upper, 0, (n - 1) * bytes_)
    np.add.at(children, parent[below], 1)
    leaves[below[children[below] == 0]] = 1
    below = below[np.argsort(-level[below], kind="stable")]
    cuts = np.flatnonzero(np.diff(level[below], prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:]):  # from the deepest level up
        here = below[start:end]
        np.add.at(leaves, parent[here], leaves[here])
        np.add.at(saved, parent[here], saved[here])

    known = ~upper[parent[used]] & (used > 0)
    return pd.DataFrame({
        "node": [shared.get(s) for s in used.tolist()], "parent": [None if k or not s else shared[p] for s, k, p in zip(used.tolist(), known.tolist(), parent[used].tolist())],
        "conv_id": least[used], "depth": level[used], "parent_conv_id": pd.array(np.where(known, least[parent[used]], 0), dtype="Int64").copy(),
        "n_convs": n[used], "n_children": children[used], "n_leaves": leaves[used], "saved_tokens": saved[used], "bytes": bytes_[used], "ends_sha256": ends[used],
    }).assign(parent_conv_id=lambda d: d["parent_conv_id"].mask(~known))


_NODES = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
          "n_leaves bigint, saved_tokens bigint, bytes bigint, ends_sha256 string")


def _shards(limit: int):
    def read(batches: list[pa.RecordBatch]) -> Sequences:
        table = pa.Table.from_batches(batches).combine_chunks()
        turns = table["turns"].combine_chunks()
        flat = turns.flatten()
        column = lambda name: flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64)
        keys = np.empty(len(flat), dtype=[("high", "<i8"), ("low", "<i8")])
        keys["high"], keys["low"] = column("high"), column("low")
        first = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))])
        return Sequences(first, keys, column("bytes"), table["n"].to_numpy(), table["least"].to_numpy(), np.array(table["ends_sha256"].to_pylist(), dtype=object))

    def nodes(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pandas(shard_nodes(read(batches)), preserve_index=False, schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            ends = np.cumsum(batch["turns"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < len(batch):
                before = int(ends[at - 1]) if at else 0
                stop = int(np.searchsorted(ends, before + limit - turns, side="right"))
                if stop == at and not held:
                    stop = at + 1
                if stop > at:
                    held.append(batch.slice(at, stop - at))
                    turns += int(ends[stop - 1]) - before
                    at = stop
                if at < len(batch):
                    yield nodes(held)
                    held, turns = [], 0
        if held:
            yield nodes(held)
    return run


_ARROW = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(c, pa.int64()) for c in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "bytes")], ("ends_sha256", pa.string())])


def merge_upper(upper: pd.DataFrame) -> pd.DataFrame:
    """Final sums of the nodes that several shards share: two paths per shard, so a small table."""
    upper = upper.sort_values("depth", ascending=False, kind="stable").reset_index(drop=True)
    place = {node: k for k, node in enumerate(upper["node"])}
    parent = np.array([place.get(p, -1) for p in upper["parent"]])
    children, leaves, saved = (upper[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    n, size, conv_id = upper["n_convs"].to_numpy(), upper["bytes"].to_numpy(), upper["conv_id"].to_numpy()
    for k in range(len(upper)):
        leaves[k] += children[k] == 0
        saved[k] += (n[k] - 1) * size[k]
        if parent[k] >= 0:
            children[parent[k]] += 1
            leaves[parent[k]] += leaves[k]
            saved[parent[k]] += saved[k]
    return upper.assign(n_children=children, n_leaves=leaves, saved_tokens=saved,
                        parent_conv_id=pd.array([conv_id[p] if p >= 0 else None for p in parent], dtype="Int64"))


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations, with what its subtree holds.

    ``conversations`` has ``conv_id`` and ``turns`` as ``conversation_turns``
    returns them; a conversation without turns ends at the root.  Returns one
    row per node: ``conv_id`` (the smallest that begins like this), ``depth``
    (turns; 0 for the root), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself
    included), ``saved_tokens`` (bytes of text that sharing saves in the subtree:
    each node's last text times all its conversations but one) and
    ``ends_sha256`` (of the ids of conversations that end here, ascending and
    joined by commas).  Rows with equal ids count as different conversations.
    An empty table has no root.
    """
    ship_package(conversations.sparkSession)
    distinct = stored(distinct_conversations(conversations), "conversations")
    nodes = stored(distinct.repartitionByRange("turns").sortWithinPartitions("turns").mapInArrow(_shards(shard_turns), _NODES), "nodes")
    shared = nodes.where("node IS NOT NULL").groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"))
    upper = stored(shared.select(*_ARROW.names).groupBy().applyInPandas(merge_upper, _NODES), "upper")
    own = nodes.where("node IS NULL").join(upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")), "parent", "left")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return own.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(columns).union(upper.select(columns))
