"""Likelihood of texts under a subword lattice.

The pieces of an existing vocabulary each have a probability, learned from the
training documents. A text's probability is the sum over all ways to cut it
into pieces. No piece spans white space, so the forward recursion runs once per
distinct word, in log space, and a text adds up the scores of its words and of
one end mark.

Words are joined with their scores in two ways: the most frequent ones (at most
``FREQUENT``, most of all tokens) are sent to every task, all others are
joined by a shuffle. A base score from add-one smoothed word counts comes along.

A null text counts as empty: it holds only the end mark.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import keep

#: Words whose scores every task gets: a few megabytes, whatever the input.
FREQUENT = 150_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000
START = "▁"


def words_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and how often the rows marked ``train`` use it, other rows' words included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1), strict=True):
                words = words_of(text.as_py())
                seen.update(words if train.as_py() else dict.fromkeys(words, 0))
                if len(seen) > COUNTED:
                    yield passed_on()
                    seen.clear()
        yield passed_on()

    return docs.select("text", "train").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


class Lattice:
    """Log10 probability of words: all segmentations into weighted pieces."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.bytes = [weights[f"<0x{b:02X}>"] for b in range(256)]
        self.starts = {piece[:k] for piece in weights for k in range(1, len(piece) + 1)}

    def score(self, word: bytes) -> float:
        text = START + word.decode("utf-8", "replace")
        size = len(text)
        paths: list[list[float]] = [[] for _ in range(size + 1)]
        paths[0].append(0.0)
        for i in range(size):
            terms = paths[i]
            if len(terms) == 1:
                here = terms[0]
            else:
                top = max(terms)
                here = top + math.log(sum([math.exp(t - top) for t in terms]))
            paths[i] = []
            # Spelled in bytes, every character has a way through.
            if text[i] not in self.weights:
                paths[i + 1].append(here + sum(self.bytes[b] for b in text[i].encode("utf-8", "replace")))
            for j in range(i + 1, size + 1):
                piece = text[i:j]
                if piece not in self.starts:
                    break
                weight = self.weights.get(piece)
                if weight is not None:
                    paths[j].append(here + weight)
        top = max(paths[size])
        return (top + math.log(sum([math.exp(t - top) for t in paths[size]]))) / math.log(10)


def learn_weights(words: DataFrame, model: bytes, ends: int) -> dict[str, float]:
    """Natural-log probability per piece: how often the vocabulary's own
    segmentation of the training words uses it, plus one. ``</s>`` ends a text."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        used = [0] * processor.vocab_size()
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column(0).to_pylist()]
            for ids, n in zip(processor.encode(texts, num_threads=1), batch.column(1).to_pylist(), strict=True):
                for i in ids:
                    used[i] += n
        yield pa.RecordBatch.from_arrays([pa.array(range(len(used)), pa.int32()), pa.array(used, pa.int64())], ["id", "n"])

    counts = words.where("n > 0").select("word", "n").mapInArrow(segment, "id int, n bigint").groupBy("id").agg(
        F.sum("n").alias("n"))
    used = {row["id"]: row["n"] for row in counts.collect()}  # one row per piece of the vocabulary
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {processor.id_to_piece(i): used.get(i, 0) + 1 for i in range(processor.vocab_size())}
    pieces["</s>"] = ends + 1
    total = math.log(sum(pieces.values()))
    return {piece: math.log(n) - total for piece, n in pieces.items()}


def _score_words(words: DataFrame, lattice_weights: dict[str, float]) -> DataFrame:
    shared = words.sparkSession.sparkContext.broadcast(lattice_weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            scores = [lattice.score(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "n", "score"])

    return words.select("word", "n").mapInArrow(score, "word binary, n bigint, score double")


def score_documents(docs: DataFrame, model_file: str, train: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Scores of all ``docs`` by a model of those where ``train`` holds.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score
    (log10 probabilities).
    """
    with open(model_file, "rb") as f:
        model = f.read()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    counted = keep(count_words(docs), "word-counts")
    ends = docs.where("train").count()
    totals = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    tokens, distinct = totals["n"] + ends, totals["v"] + (ends > 0)
    weights = learn_weights(counted, model, ends)
    words = keep(_score_words(counted, weights), "word-scores")
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    shared = docs.sparkSession.sparkContext.broadcast({r["word"]: (r["n"], r["score"]) for r in frequent})
    size = math.log10(tokens + distinct + 1)
    end_base, end_score = math.log10(ends + 1) - size, weights["</s>"] / math.log(10)
    other = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
    sums = "row_id bigint, doc_id {}, train boolean, n_tokens bigint, n_known bigint, base double, score double"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                out = []
                for text in rows.column(3).to_pylist():
                    found = words_of(text)
                    n_known, base, score, rest = int(ends > 0), end_base, end_score, []
                    for word, times in Counter(found).items():
                        if (hit := known.get(word)) is None:
                            rest.append({"word": word, "times": times})
                            continue
                        n_known += times * (hit[0] > 0)
                        base += times * (math.log10(hit[0] + 1) - size)
                        score += times * hit[1]
                    out.append((len(found) + 1, n_known, base, score, rest))
                columns = list(zip(*out, strict=True))
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), other]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                    ["row_id", "doc_id", "train", "n_tokens", "n_known", "base", "score", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    partial = keep(
        docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "train", "text")
        .mapInArrow(add_up, sums.format(kind) + ", rest array<struct<word:binary,times:bigint>>"),
        "text-scores")
    # Rows of one text share its number; the sums per text are small.
    rare = (
        partial.select("row_id", F.explode("rest").alias("r")).select("row_id", "r.word", "r.times")
        .join(words.select("word", "n", F.col("score").alias("word_score")), "word")
        .groupBy("row_id").agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * (F.log10(F.col("n") + 1) - size)).alias("rare_base"),
            F.sum(F.col("times") * F.col("word_score")).alias("rare_score"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return partial.drop("rest").join(rare, "row_id", "left").select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", plus("n_known", "rare_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), plus("base", "rare_base").alias("base_score"),
        plus("score", "rare_score").alias("score"))
