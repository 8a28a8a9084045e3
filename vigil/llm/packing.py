"""Pack token sequences of documents into few sequences of fixed length.

Hierarchical residual packing: every partition packs its pieces by best fit,
longest first, and gives out the bins that are nearly full. Underfull bins
become the items of the next round, on fewer partitions, until nothing more
merges or one partition has seen them all. A task never holds more than about
``ITEMS_PER_TASK`` items.
"""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm.tables import keep

ITEMS_PER_TASK = 100_000
FAN_IN = 8
#: A bin that misses at most this share of its length is given out.
SLACK = 0.01
#: Words remembered in each of two generations.
CACHED_WORDS = 100_000
#: Words encoded in one call.
CALL_WORDS = 1_000
#: Text encoded at a time, in bytes; a longer text goes alone.
PART_BYTES = 1_000_000
MARKS = string.punctuation.replace("'", "")
#: A word of Latin letters and the marks after it.
LETTERS = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{re.escape(MARKS)}]*)")
END = (1).to_bytes(4, "little")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
BINS = f"size bigint, members array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>"


class WordEncoder:
    """Ids of whole texts from the cached ids of their words.

    The tokenizer drops white space and never merges across it, so a text's
    ids are those of its words in a row. Words in use pass from the older
    generation of the cache to the newer one; the others are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = self._letters()
        self.cache: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}

    def _letters(self) -> dict[int, str]:
        """What the model is given for each Latin letter.

        Empty if case matters, or if letters are not kept apart from the marks
        after them: then words can't be encoded by these parts.
        """
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or cutter is None:
            return {}
        cut = lambda text: [part for part, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text))]
        letters = [chr(c) for c in range(256) if LETTERS.fullmatch(chr(c))]
        given = {ord(c): "".join(cut(c)) for c in letters}
        whole = "".join(letters)
        same_case = all(given[ord(c)] == given.get(ord(c.lower())) for c in letters)
        return given if same_case and cut(whole + MARKS) == [whole.translate(given), MARKS] else {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids per text."""
        found = pc.ascii_split_whitespace(pa.array([text.encode("utf-8", "replace") for text in texts], pa.string()))
        words = found.flatten().dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()), pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(found.offsets, ids.take(words.indices)), b"").to_pylist()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of each of these different words."""
        if len(self.cache) > CACHED_WORDS:
            self.older, self.cache = self.cache, {}
        new = []
        for word in words:
            if word not in self.cache:
                ids = self.older.get(word)
                if ids is None:
                    new.append(word)
                else:
                    self.cache[word] = ids
        new = [word for word in new if not self._add_letters(word)] if self.letters else new
        for first in range(0, len(new), CALL_WORDS):
            self._add(new[first:first + CALL_WORDS])
        return [self.cache[word] for word in words]

    def _add_letters(self, word: bytes) -> bool:
        """Encode a word of Latin letters, maybe with marks at its end; False for any other."""
        parts = LETTERS.fullmatch(word.decode())
        if not parts:
            return False
        ids = b""
        for part in parts.groups():
            part = part.lower()
            key = part.encode()
            known = self.cache.get(key)
            if known is None:
                tokens = self.model.tokenize(part.translate(self.letters))
                known = self.cache[key] = b"".join([token.id.to_bytes(4, "little") for token in tokens])
            ids += known
        self.cache[word] = ids
        return True

    def _add(self, words: list[bytes]) -> None:
        # One text of all words: the tokenizer takes much longer for a list of them.
        text = b" ".join(words).decode()
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        data = np.array(encoded.ids, "<u4").tobytes()
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        spaces = np.cumsum([len(word) + 1 for word in text.split(" ")])
        start = 0
        for word, end in zip(words, (4 * np.searchsorted(starts, spaces)).tolist(), strict=True):
            self.cache[word] = data[start:end]
            start = end


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Pieces of at most ``length`` tokens: place in the document, length and checksum.

    Every document ends with id 1, so a null or empty text is one token.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
            for rows in map(batch.slice, *np.unique(part, return_index=True, return_counts=True)[1:]):
                ids = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                out = []
                for doc_id, data in zip(rows.column(0).to_pylist(), ids, strict=True):
                    data += END
                    for piece, at in enumerate(range(0, len(data), 4 * length)):
                        part = data[at:at + 4 * length]
                        out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES)


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indexes of the items in each bin: longest first, into the fullest bin with room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}  # free room -> bins
    rooms = 0  # bit r is set if some bin has r free
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[b].append(item)
        else:
            room, b = length, len(bins)
            bins.append([item])
        if room > size:
            with_room.setdefault(room - size, []).append(b)
            rooms |= 1 << (room - size)
    return bins


def _merge(items: DataFrame, partitions: int, length: int) -> DataFrame:
    """One round: items of each partition merged into bins by best fit."""
    first = F.col("members")[0]
    dealt = items.repartition(partitions, F.xxhash64(first["doc_id"], first["piece"]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [batch for batch in batches if len(batch)]
        if not table:
            return
        items = pa.Table.from_batches(table).combine_chunks()
        members = items.column("members").combine_chunks()
        sizes = items.column("size").to_pylist()
        bins = best_fit(sizes, length)
        order = pa.array([i for b in bins for i in b], pa.int64())
        moved = members.take(order)
        # Each bin's items now stand in a row; its list spans all their members.
        ends, at = [0], 0
        counts = moved.value_lengths().to_pylist()
        done = 0
        for b in bins:
            at += sum(counts[done:done + len(b)])
            done += len(b)
            ends.append(at)
        merged = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), moved.flatten(), type=members.type)
        total = pa.array([sum(sizes[i] for i in b) for b in bins], pa.int64())
        yield from pa.table([total, merged], names=["size", "members"]).to_batches(max_chunksize=10_000)

    return dealt.mapInArrow(merge, BINS)


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences hold at most ``length`` tokens."""
    members = F.array(F.struct(*[F.col(c) for c in pieces.columns]))
    items = pieces.select(F.col("length").alias("size"), members.alias("members"))
    count, finished = pieces.count(), []
    partitions = max(1, math.ceil(count / (ITEMS_PER_TASK / FAN_IN)))
    while count:
        bins = keep(_merge(items, partitions, length), "packed-bins")
        underfull = bins.where(F.col("size") < length * (1 - SLACK))
        left = underfull.count()
        if partitions == 1 or left > 0.99 * count:
            finished.append(bins)
            break
        finished.append(bins.where(F.col("size") >= length * (1 - SLACK)))
        items, count = underfull, left
        partitions = max(math.ceil(partitions / FAN_IN), math.ceil(count / ITEMS_PER_TASK))
    result = None
    for round_, bins in enumerate(finished):
        # Partition and row number of a written table; rounds take turns.
        number = F.monotonically_increasing_id() * len(finished) + round_
        result = bins.select(number.alias("sequence_id"), "members") if result is None else result.unionAll(
            bins.select(number.alias("sequence_id"), "members"))
    if result is None:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    # The running sum restarts with each sequence: a bin has at most `length` members.
    ends = F.transform("members", lambda _, i: F.aggregate(
        F.slice("members", 1, i), F.lit(0).cast("long"), lambda n, m: n + m["length"]))
    return result.withColumn("at", ends).select(
        "sequence_id", F.explode(F.arrays_zip("members", "at")).alias("m")
    ).select("m.members.*", "sequence_id", F.col("m.at").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096) -> DataFrame:
    """Cut and pack ``docs``; one row per piece with its sequence and offset."""
    return pack(keep(cut_documents(docs, tokenizer_file, length), "document-pieces"), length)
