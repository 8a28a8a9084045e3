"""Groups of documents whose SimHash fingerprints nearly agree, exactly.

A fingerprint has 64 bits; a bit is set if more than half of the text's
shingle hashes have it set. Fingerprints link at ``RADIUS`` or fewer differing
bits; a group is what links connect.

1. Equal fingerprints become one.
2. Vantage-point trees deal fingerprints into shards. Each node of a tree holds
   a vantage point and a radius; what lies within the radius goes left, the
   rest right. By the triangle inequality a partner on the other side can
   only exist for a fingerprint near the boundary; that one is sent to both
   sides.
3. At distance 4 the boundaries of 64-bit words would hold a third of all
   fingerprints. So each word is cut into four quarters with a tree each. Four
   differing bits leave a quarter untouched, or touch each quarter once: one
   tree searched at distance 1 and three at distance 0 find every pair.
4. Every shard compares its fingerprints bit by bit. Large shards are cut into
   parts, and pairs of parts are compared in tasks of their own. A comparison
   returns what connects its groups, not every pair.

The trees are fitted on a bounded sample; that decides how evenly shards
fill, never which pairs are found.

Defined cases: null texts and texts without words have fingerprint zero and
link like any other; texts shorter than a shingle are one shingle; repeated
ids stay as repeated rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.tables import keep

WORDS, SEED = 4, 42
RADIUS = 4
#: Search distance in the tree of each quarter: one more than these, summed, exceeds RADIUS.
REACH = (1, 0, 0, 0)
#: Fingerprints aimed at in a shard, and at most in one part of a large shard.
SHARD, PART = 512, 4_096
#: Fingerprints that the trees are fitted on: so many, and one in eight, at most.
SAMPLE, SHARE = 65_536, 1 / 8
#: Rows compared with a part at a time.
STRIP = 256


def fingerprint(text: str | None) -> int:
    """The text's SimHash of word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.append(0, ends[:-1])[:max(1, len(words) - WORDS + 1)]
    ends = (ends - 1)[min(WORDS, len(words)) - 1:]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], "<u8")
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[first:first + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print`` (signed 64 bits) per row of ``docs``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(work, "doc_id bigint, print bigint")


def plant(words: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A vantage point and a radius for each inner node of a tree over 16-bit words.

    Each point is drawn from the node's own words; its radius halves them.
    """
    draw = np.random.default_rng(seed)
    points, radii = np.zeros(2**depth - 1, np.uint16), np.full(2**depth - 1, 7, np.int64)
    inside = {0: words}
    for node in range(2**depth - 1):
        own = inside.pop(node, words[:0])
        points[node] = draw.choice(own) if len(own) else draw.integers(1 << 16)
        apart = np.bitwise_count(own ^ points[node])
        if len(own):
            # The distance that comes closest to halving the words.
            within = np.cumsum(np.bincount(apart, minlength=17))
            radii[node] = int(np.argmin(np.abs(2 * within - len(own))))
        left = apart <= radii[node]
        inside[2 * node + 1], inside[2 * node + 2] = own[left], own[~left]
    return points, radii


def route(words: np.ndarray, points: np.ndarray, radii: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves of the tree that each word visits: its row number and the leaf.

    Partners on both sides of a boundary need to meet once, so the inner one visits the outer side.
    """
    rows, nodes = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    for _ in range(len(points).bit_length()):
        apart = np.bitwise_count(words[rows] ^ points[nodes]).astype(np.int64)
        left = apart <= radii[nodes]
        visit = left & (apart > radii[nodes] - reach)
        rows = np.concatenate([rows, rows[visit]])
        nodes = np.concatenate([2 * nodes + np.where(left, 1, 2), 2 * nodes[visit] + 2])
    return rows, nodes


def connect(a: np.ndarray, b: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints of ``a``, or of ``a`` and ``b``, as their close pairs do."""
    both = a if b is None else np.concatenate([a, b])
    group = np.arange(len(both))
    for first in range(0, len(a), STRIP):
        others = slice(first if b is None else len(a), None)
        close = np.bitwise_count(a[first:first + STRIP, None] ^ both[others]) <= RADIUS
        for row in np.flatnonzero(close.sum(axis=1) > (b is None)):
            near = group[others][close[row]]
            own = group[first + row]
            if (near != own).any():
                names = np.unique(np.append(near, own))
                group[np.isin(group, names)] = names[0]
    linked = np.flatnonzero(group != np.arange(len(both)))
    return both[linked], both[group[linked]]


def links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``print`` values as all close pairs would."""
    count = prints.count()
    depth = min(max(0, math.ceil(math.log2(max(count, 1) / SHARD))), 16)
    # Chosen by hash, so that a lost task finds the same sample again.
    share = min(SHARE, SAMPLE / max(count, 1))
    chosen = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.sort(np.array([row[0] for row in chosen.collect()], dtype=np.int64)).view(np.uint16).reshape(-1, 4)
    trees = prints.sparkSession.sparkContext.broadcast(
        [plant(sample[:, quarter], depth, seed=quarter) for quarter in range(4)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            quarters = np.ascontiguousarray(found).view(np.uint16).reshape(-1, 4)
            for quarter, ((points, radii), reach) in enumerate(zip(trees.value, REACH, strict=True)):
                rows, leaves = route(np.ascontiguousarray(quarters[:, quarter]), points, radii, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves * 4 + quarter, pa.int64()), pa.array(found[rows])], ["shard", "print"])

    dealt = keep(prints.mapInArrow(deal, "shard bigint, print bigint"), "shards")
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    # A part meets every part of its shard, itself included, once.
    placed = dealt.join(parts, "shard", "left").fillna(1, "parts").withColumn("part", part).select(
        "shard", "print", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "print")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(group: list[np.ndarray]) -> pa.RecordBatch:
            low, high, part, values = (np.concatenate(c) for c in zip(*group, strict=True))
            values = np.ascontiguousarray(values).view(np.uint64)
            pair = connect(values) if low[0] == high[0] else connect(values[part == low], values[part == high])
            return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in pair], ["a", "b"])

        group, name = [], None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if not len(batch):
                continue
            key = np.stack(columns[:3])
            cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if group and name != tuple(key[:, start]):
                    yield found(group)
                    group = []
                name = tuple(key[:, start])
                group.append([c[start:end] for c in columns[1:]])
        if group:
            yield found(group)

    return placed.repartition("shard", "low", "high").sortWithinPartitions("shard", "low", "high").mapInArrow(
        compare, "a bigint, b bigint")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id (the group's smallest doc_id) per row."""
    rows = keep(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = keep(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(links(distinct.select("print")))
    named = distinct.join(groups, F.col("print") == F.col("node"), "left").withColumn("c", F.coalesce("component", "print"))
    first = named.groupBy("c").agg(F.min("first").alias("component_id"))
    known = named.join(first, "c").select("print", "component_id")
    return rows.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
