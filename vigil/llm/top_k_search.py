"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are cut into ranges of ids. Each range holds blocks with the largest
and smallest value of every component, which bound the score that a query can
reach there. A query visits the blocks of a range from the highest bound down
and stops when the next bound is below its k-th best score.

Every query meets every range: blocks of queries are copied to each range and
joined on its number, so a task holds one range and one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import keep

RANGE_ROWS, BLOCK_ROWS, QUERY_ROWS = 16_384, 256, 1_024
_PACKED = "ids binary, components binary, width int"


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``v`` = floor(256 * x); rows with a null id or null or non-finite components are left out."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.coalesce(finite, F.lit(False))).withColumn(
        "v", F.transform("v", lambda x: F.floor(256 * x)))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of each partition as matrices of at most ``size`` rows; shorter vectors end in zeros."""

    def matrix(ids: list[int], vectors: list[list[int]]) -> pa.RecordBatch:
        width = max(map(len, vectors))
        out = np.zeros((len(ids), width), dtype=np.int64)
        for row, v in zip(out, vectors, strict=True):
            row[:len(v)] = v
        return pa.RecordBatch.from_arrays(
            [pa.array([np.array(ids, dtype=np.int64).tobytes()]), pa.array([out.tobytes()]), pa.array([width], pa.int32())],
            ["ids", "components", "width"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            vectors += batch.column(1).to_pylist()
            while len(ids) >= size:
                yield matrix(ids[:size], vectors[:size])
                ids, vectors = ids[size:], vectors[size:]
        if ids:
            yield matrix(ids, vectors)

    return rows.mapInArrow(pack, _PACKED)


def _unpack(ids: bytes, components: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, dtype=np.int64)
    return keys, np.frombuffer(components, dtype=np.int64).reshape(len(keys), width)


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
           block_rows: int = BLOCK_ROWS) -> list[list[tuple[int, int]]]:
    """Per query its ``k`` best (score, id) of ``vectors``, ties to the smaller id, itself left out."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    # Floating-point products are exact, and faster, while all sums stay below 2^53.
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if largest < 2**53 else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(ids), block_rows)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    kth = np.full(len(query_ids), -np.inf)
    active = np.arange(len(query_ids))
    for turn in range(len(starts)):
        # Equal bounds may still hold a tie with a smaller id.
        active = active[bounds[active, order[active, turn]] >= kth[active]]
        if not len(active):
            break
        chosen = order[active, turn]
        for block in np.unique(chosen):
            asking = active[chosen == block]
            at = starts[block]
            own = ids[at:at + block_rows]
            scores = queries[asking] @ vectors[at:at + block_rows].T
            for q, row in zip(asking, scores, strict=True):
                hits = np.flatnonzero((row >= kth[q]) & (own != query_ids[q]))
                if len(hits):
                    first = hits[np.lexsort((own[hits], -row[hits]))[:k]]
                    found = best[q] + [(int(row[i]), int(own[i])) for i in first]
                    best[q] = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
                    kth[q] = best[q][-1][0] if len(best[q]) == k else -np.inf
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best other rows.

    ``is_query`` is a condition on the column ``id``. Scores are exact while they fit 64 bits.
    """
    rows = keep(quantised(vectors, id_col, vector_col), "quantised-vectors")
    ranges = max(1, math.ceil(rows.count() / RANGE_ROWS))
    data = keep(_packed(rows.repartitionByRange(ranges, "id"), RANGE_ROWS).withColumn(
        "range", F.monotonically_increasing_id()), "vector-ranges")
    queries = _packed(rows.where(is_query), QUERY_ROWS).select(*[F.col(c).alias(f"q_{c}") for c in data.columns[:3]])
    # One row per range, known by number only: the copies of the query blocks.
    numbers = [row["range"] for row in data.select("range").collect()]
    asked = queries.withColumn("range", F.explode(F.lit(numbers).cast("array<bigint>")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, q = _unpack(row["q_ids"], row["q_components"], row["q_width"])
                ids, v = _unpack(row["ids"], row["components"], row["width"])
                best = search(query_ids, q, ids, v, k)
                out = [(int(q_id), i, s) for q_id, found in zip(query_ids, best, strict=True) for s, i in found]
                columns = list(zip(*out, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    found = asked.join(data, "range").drop("range").mapInArrow(find, "query_id bigint, vec_id bigint, score bigint")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
