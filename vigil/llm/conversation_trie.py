"""Prefix trie of conversations: which opening turns they share, and what sharing saves.

A node is a distinct sequence of first turns (role and text); its members are
the conversations that start with it. Prompt caches and packed training use
the trie to process a shared opening once.

The trie is peeled from its deepest level. At each depth, conversations that
end there join the nodes that survived from below; then the last turn is
stripped and the nodes are grouped anew, which finds the level above together
with its totals.

Sequences are sorted over the whole cluster, so a node's members are
neighbours. A task peels a block of neighbours. Only the nodes on the paths
of a block's first and last sequence can reach into other blocks; they go
into a further round as two sequences with the totals gathered so far. Many
conversations with one opening are therefore spread over many tasks.

Defined cases: a null role or text counts as empty; turns are ordered with
null first, and equal turn numbers by a digest of role and text; repeated
turns all count; rows without a conversation id are left out; an empty table
gives no nodes. One conversation's turns (20 bytes each) must fit a task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import BLANKS, keep

#: Bytes of a turn on a path: digest of role and text, then the number of words.
TURN, DIGEST = 20, 16
#: Conversation ids are hashed in parts of this many numbers.
PART_IDS = 4_096
#: A block ends after this many turns, but holds this many sequences at least.
BLOCK_TURNS, BLOCK_SEQUENCES = 200_000, 64
#: So few sequences are peeled in one task.
LAST_SEQUENCES = 10_000
#: Totals of a node while it grows.
N, CONV, CHILDREN, LEAVES, SAVED, END = range(6)
NOBODY = np.iinfo(np.int64).max
NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, " \
    "saved_tokens bigint, ends_sha256 string, node binary, parent binary"
_REST = "path binary, totals array<bigint>, ends array<string>"

#: A sequence: its path, the depth of its first total, and per depth (n, conv, children, leaves, saved, digest of ids).
Sequence = tuple[bytes, int, list[tuple]]


def paths(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: the conversation's turns in order, ``TURN`` bytes each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(f"[^{BLANKS}]+"))
    rows = turns.select("conv_id", F.struct("turn", F.concat(digest, F.lpad(F.hex(words), 8, "0")).alias("at")).alias("t"))
    if everyone is not None:
        rows = rows.unionByName(everyone.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(
        F.unhex(F.array_join(F.sort_array(F.collect_list("t"))["at"], "")).alias("path"))


def sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    """Distinct sequences from sorted parts of their members."""
    path = None
    for batch in batches:
        for found, n, conv, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if found != path:
                if path is not None:
                    yield path, len(path) // TURN, [(members, first, 0, 0, 0, digest.hexdigest())]
                path, members, first, digest = found, n, conv, hashlib.sha256(ids.encode())
            else:
                members, first = members + n, min(first, conv)
                digest.update(f",{ids}".encode())
    if path is not None:
        yield path, len(path) // TURN, [(members, first, 0, 0, 0, digest.hexdigest())]


def rests(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
    """Sequences that an earlier round left over."""
    for batch in batches:
        for path, totals, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            rows = np.array(totals, dtype=np.int64).reshape(-1, END).tolist()
            yield path, 0, [(*row, end) for row, end in zip(rows, ends, strict=True)]


def _shared(a: bytes, b: bytes) -> int:
    """Number of first turns that two paths share."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def _keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of the path, the empty one included."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for at in range(0, len(path), TURN):
        digest.update(path[at:at + TURN])
        keys.append(digest.digest())
    return keys


def peel(block: list[Sequence], named: bool, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Finished nodes of sorted neighbours, and what is left of the others.

    ``named`` nodes carry a key, by which children finished earlier find them.
    In the ``last`` round no node can reach into another block.
    """
    found = [path for path, _, _ in block]
    lengths = np.array([len(path) // TURN for path in found])
    shared = np.array([-1, *(_shared(a, b) for a, b in pairwise(found))])
    words = np.frombuffer(b"".join(found), np.uint8).reshape(-1, TURN)[:, DIGEST:].copy().view(">u4").ravel().astype(np.int64)
    before = np.cumsum(lengths) - lengths
    keys = {i: _keys(found[i]) for i in (range(len(block)) if named else {0, len(block) - 1})}

    ends = [NO_IDS]
    item, depth, totals = [], [], []
    for i, (_, start, rows) in enumerate(block):
        for d, row in enumerate(rows, start):
            ends.append(row[END] or NO_IDS)
            item.append(i)
            depth.append(d)
            totals.append((*row[:END], len(ends) - 1 if row[END] else 0))
    order = np.lexsort((item, depth))
    item, depth, totals = np.array(item)[order], np.array(depth)[order], np.array(totals, dtype=np.int64)[order]

    edges = {side: np.tile(np.array([0, NOBODY, 0, 0, 0, 0]), (lengths[side] + 1, 1)) for side in (0, -1)}
    nodes: list[tuple] = []
    alive = np.zeros(0, dtype=np.int64)
    own = np.zeros((0, 6), dtype=np.int64)
    done = np.zeros(0, dtype=bool)
    for d in range(lengths.max(), -1, -1):
        # What finished nodes add to the node above them.
        up = np.where(done[:, None], own, [0, NOBODY, 0, 0, 0, 0])
        up[:, CHILDREN], up[:, END] = done, 0
        ended = slice(*np.searchsorted(depth, [d, d + 1]))
        heads = np.concatenate([alive, item[ended]])
        order = np.argsort(heads, kind="stable")
        rows, sorted_heads = np.concatenate([up, totals[ended]])[order], heads[order]
        new = (shared[sorted_heads] < d) & (np.diff(sorted_heads, prepend=-1) > 0)
        starts = np.flatnonzero(new)
        groups = np.add.reduceat(rows, starts)
        groups[:, CONV] = np.minimum.reduceat(rows[:, CONV], starts)
        tops = sorted_heads[starts]

        side = np.full(len(tops), 1)  # 0 and -1: on the path of the block's first or last sequence
        if not last:
            if lengths[-1] >= d:
                side[-1] = -1
            if lengths[0] >= d:
                side[0] = 0
            for s in (0, -1):
                if side[s] == s:
                    edges[s][d] = groups[s]
        closed = side == 1

        # Nodes of the level below now know their parent.
        parent = np.empty(len(heads), dtype=np.int64)
        parent[order] = np.cumsum(new) - 1
        for i in np.flatnonzero(done):
            p, (n, conv, children, leaves, saved, end) = parent[i], own[i].tolist()
            nodes.append((
                d + 1, conv, int(groups[p, CONV]) if closed[p] else None, n, children, leaves, saved, ends[end],
                keys[int(alive[i])][d + 1] if named else None,
                None if closed[p] else keys[len(block) - 1 if side[p] else 0][d]))

        groups[:, LEAVES] = np.where(groups[:, CHILDREN] == 0, 1, groups[:, LEAVES])
        if d:
            groups[:, SAVED] += (groups[:, N] - 1) * words[before[tops] + d - 1]
        alive, own, done = tops, groups, closed
    if last:
        n, conv, children, leaves, saved, end = own[0].tolist()
        nodes.append((0, conv, None, n, children, leaves, saved, ends[end], keys[0][0], None))
        return nodes, []
    return nodes, [
        (found[s], edges[s][:, :END].ravel().tolist(), [ends[e] if e else None for e in edges[s][:, END]])
        for s in ((0, -1) if len(block) > 1 else (0,))]


def _round(rows: DataFrame, read, named: bool, last: bool) -> DataFrame:
    """Peel sorted rows block by block; both kinds of result in one table."""
    schema = f"{_NODE}, {_REST}"
    types = [*[pa.int64()] * 7, pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.string())]
    names = [field.split()[0] for field in schema.split(", ")]

    def table(block: list[Sequence]) -> pa.RecordBatch:
        nodes, rest = peel(block, named, last)
        out = [*(node + (None,) * 3 for node in nodes), *((None,) * 10 + row for row in rest)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, turns = [], 0
        for sequence in read(batches):
            block.append(sequence)
            turns += len(sequence[0]) // TURN
            if not last and turns >= BLOCK_TURNS and len(block) >= BLOCK_SEQUENCES:
                yield table(block)
                block, turns = [], 0
        if block:
            yield table(block)

    return keep(rows.mapInArrow(work, schema), "trie-nodes")


def build_trie(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, from one row per turn (``conv_id``, ``turn``, ``role``, ``text``).

    ``everyone`` may name conversations (``conv_id``) to count even if they have no turns.

    Per node: conv_id (smallest member), depth, parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (words that its subtree saves when each node's last turn is processed once)
    and ends_sha256 (digest of the ids, in order, of members that end there).
    """
    members = keep(paths(turns, everyone).groupBy("path", F.floor(F.col("conv_id") / PART_IDS).alias("part")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")), "conversations")
    first = members.repartitionByRange("path").sortWithinPartitions("path", "part")
    rounds = [_round(first.select("path", "n", "conv", "ids"), sequences, named=False, last=False)]
    while rounds[-1].where("depth = 0").isEmpty():
        rest = rounds[-1].where("path is not null").select("path", "totals", "ends")
        count = rest.count()
        if not count:
            break
        last = count <= LAST_SEQUENCES
        parts = rest.repartition(1) if last else rest.repartitionByRange(math.ceil(count / LAST_SEQUENCES), "path")
        rounds.append(_round(parts.sortWithinPartitions("path"), rests, named=True, last=last))

    nodes = rounds[0]
    for later in rounds[1:]:
        nodes = nodes.unionAll(later)
    nodes = nodes.where("path is null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tops = nodes.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    late = nodes.where("parent is not null").drop("parent_conv_id").join(tops, "parent").withColumnRenamed("found", "parent_conv_id")
    return nodes.where("parent is null").select(columns).unionAll(late.select(columns))
