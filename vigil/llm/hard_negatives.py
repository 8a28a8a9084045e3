"""Hard negatives for contrastive training: near misses of each anchor's positives.

An anchor's positives are its best matches with its own label. Its hard
negatives are the best matches with another label whose score is close to,
but safely below, the positive's.

Scores are exact integer inner products of quantised vectors. Several
candidates share one wide integer: each has a field of its own, wide enough
for any score, and one multiplication per anchor component serves all of them.
A bias, carried as one more component, keeps every field above zero, so that
fields don't borrow from each other and unpack exactly. The wide integers stay
below 2^53 and are multiplied as floating-point matrices; when not even one
score fits that, Python's integers take over.

Anchors meet all candidates in blocks: a task holds one range of candidates
and one block of anchors.

Defined cases: rows with a null id, label or vector, or with a null or
non-finite component, take no part; an empty vector scores 0; missing
components count as 0; equal scores go by the smaller id. Ids must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import keep

RANGE_ROWS, ANCHOR_ROWS = 16_384, 1_024
EXACT = 1 << 53


def quantise(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``v`` = floor(256 * x) of the rows that take part."""
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn(
        "v", F.transform("v", lambda x: F.floor(256 * x)))


class Fields:
    """Packs candidates into wide integers and scores anchors against them.

    ``bound`` is the largest size of any score.
    """

    def __init__(self, bound: int):
        self.bias, self.base = bound, 2 * bound + 1
        self.count = max(1, int(math.log(EXACT) / math.log(self.base))) if bound else 8
        self.kind = np.float64 if self.base**self.count < EXACT else object

    def pack(self, candidates: np.ndarray) -> np.ndarray:
        """(components + bias) x groups of ``count`` candidates, from candidates x components."""
        rows = -(-len(candidates) // self.count) * self.count
        biased = np.zeros((rows, candidates.shape[1] + 1), dtype=self.kind)
        biased[:len(candidates), :-1], biased[:, -1] = candidates, self.bias
        fields = np.array([self.base**i for i in range(self.count)], dtype=self.kind)
        return np.tensordot(fields, biased.reshape(-1, self.count, biased.shape[1]), (0, 1)).T

    def scores(self, anchors: np.ndarray, packed: np.ndarray, candidates: int) -> np.ndarray:
        """Inner products, anchors x candidates."""
        wide = np.zeros((len(anchors), len(packed)), dtype=self.kind)
        shared = min(anchors.shape[1], len(packed) - 1)
        wide[:, :shared], wide[:, -1] = anchors[:, :shared], 1
        left = wide @ packed
        left = left.astype(np.int64) if self.kind is np.float64 else left
        out = np.empty((*left.shape, self.count), dtype=np.int64)
        for field in range(self.count):
            rest = left // self.base
            out[:, :, field] = left - rest * self.base - self.bias
            left = rest
        return out.reshape(len(anchors), -1)[:, :candidates]


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), lengths.max()), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of each partition as lists of at most ``size``."""
    schema = rows.schema
    names = rows.columns

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def block() -> pa.RecordBatch:
            columns = [pa.concat_arrays(c) for c in zip(*(b.columns for b in held), strict=True)]
            whole = pa.array([0, len(columns[0])], pa.int32())
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(whole, c) for c in columns], names)

        for batch in batches:
            while len(batch):
                room = size - sum(map(len, held))
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(map(len, held)) == size:
                    yield block()
                    held = []
        if held:
            yield block()

    fields = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in schema)
    return rows.mapInArrow(gather, fields)


def _search(anchors: DataFrame, ranges: DataFrame, numbers: list[int], fields: Fields,
            choose: Callable[[list, np.ndarray, np.ndarray, np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """``choose`` applied to the scores of every block of anchors in every range of candidates.

    It gets the anchors' columns but their vectors, the candidates' ids and labels, and the scores.
    """
    asked = _blocks(anchors, ANCHOR_ROWS)
    asked = asked.select([F.col(c).alias(f"a_{c}") for c in asked.columns]).withColumn(
        "range", F.explode(F.lit(numbers).cast("array<bigint>")))
    names = [field.split()[0] for field in schema.split(", ")]
    known = [c for c in anchors.columns if c != "v"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in batch.schema.names}
                ids, labels = row["id"].to_numpy(), row["label"].to_numpy()
                scores = fields.scores(_matrix(row["a_v"]), fields.pack(_matrix(row["v"])), len(ids))
                found = choose([row[f"a_{c}"].to_pylist() for c in known], ids, labels, scores)
                columns = list(zip(*found, strict=True)) or [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    # Spark guesses the copies of the anchors to be as small as their file and would broadcast them all.
    return asked.join(ranges.hint("merge"), "range").drop("range").mapInArrow(find, schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on the column ``id``. A negative's score lies between ``least`` and
    ``most`` per cent of the positive's.
    """
    rows = keep(quantise(vectors, id_col, vector_col, label_col), "labelled-vectors")
    # No inner product exceeds the largest squared length.
    count, bound = rows.agg(F.count("*"), F.max(F.aggregate("v", F.lit(0).cast("decimal(38,0)"), lambda s, x: (
        s + x.cast("decimal(18,0)") * x).cast("decimal(38,0)")))).first()
    fields = Fields(int(bound or 0))
    ranges = keep(
        _blocks(rows.repartitionByRange(max(1, math.ceil(count / RANGE_ROWS)), "id"), RANGE_ROWS)
        .withColumn("range", F.monotonically_increasing_id()), "candidate-ranges")
    # One number per range reaches the driver.
    numbers = [row["range"] for row in ranges.select("range").collect()]
    anchors = rows.where(is_anchor)

    def best_positives(anchors: list, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        out = []
        for anchor, label, found in zip(*anchors, scores, strict=True):
            own = np.flatnonzero((labels == label) & (ids != anchor))
            if len(own) > positives:
                worst = np.partition(found[own], -positives)[-positives]
                own = own[found[own] >= worst]
            own = own[np.lexsort((ids[own], -found[own]))[:positives]]
            out += [(anchor, int(ids[i]), int(found[i])) for i in own]
        return out

    def near_misses(anchors: list, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        out = []
        for anchor, label, wanted, found in zip(*anchors, scores, strict=True):
            # 100 * negative within [least, most] * positive, in whole numbers.
            spans = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in wanted]
            low, high = min(s[0] for s in spans), max(s[1] for s in spans)
            others = np.flatnonzero((labels != label) & (found >= low) & (found <= high))
            others = others[np.lexsort((ids[others], -found[others]))]
            falling = -found[others]
            for p, (low, high) in zip(wanted, spans, strict=True):
                first = np.searchsorted(falling, -high)
                chosen = others[first:min(first + negatives, np.searchsorted(falling, -low, side="right"))]
                out += [(anchor, p["id"], p["score"], int(ids[i]), int(found[i])) for i in chosen]
        return out

    def first(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    matches = first(
        _search(anchors, ranges, numbers, fields, best_positives, "anchor_id bigint, positive_id bigint, positive_score bigint"),
        ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = matches.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("wanted"))
    asking = keep(anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    found = _search(
        asking, ranges, numbers, fields, near_misses,
        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
