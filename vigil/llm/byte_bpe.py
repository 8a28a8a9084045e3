"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written directly from a rank file: every token's bytes become
characters (one per byte value), its score is the negative rank, and text is
not normalised. Texts are cut by the split pattern first and each piece is
encoded on its own, so that merges never cross it; ids equal the ranks.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte values stand for the characters from here on: letters that
#: sentencepiece gives no meaning.
FIRST_CHAR = 0x100

#: Encoded pieces that a task keeps for the texts to come.
CACHED_PIECES = 1_000_000


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float | bool) -> bytes:
    """One protocol-buffer field: bytes and messages, floats, or whole numbers."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(int(value))


def to_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(_UP)


_UP = {b: FIRST_CHAR + b for b in range(256)}


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens of a rank file, in order of rank."""
    with open(rank_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks."""
    pieces = [_field(1, _field(1, to_chars(t).encode()) + _field(2, -float(rank))) for rank, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(tokens)) + _field(41, -1 & (1 << 64) - 1)
                     + _field(42, -1 & (1 << 64) - 1) + _field(43, -1 & (1 << 64) - 1))
    normalizer = _field(3, _field(1, b"identity") + _field(3, False) + _field(4, False) + _field(5, False))
    return b"".join(pieces) + unknown + trainer + normalizer


class Codec:
    """Encodes texts to little-endian 32-bit ids and decodes them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(PATTERN)
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split.findall(text) for text in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list({p for found in pieces for p in found if p not in self.cache})
        if new:
            encoded = self.model.encode([to_chars(p.encode("utf-8", "replace")) for p in new], num_threads=1)
            self.cache.update(zip(new, (struct.pack(f"<{len(ids)}I", *ids) for ids in encoded), strict=True))
        return [b"".join(map(self.cache.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and round trip per document: doc_id, ``ids`` and ``decoded`` (binary).

    The rank file is read once where the job starts and sent along; its size
    does not depend on the documents. Null texts are encoded as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            # Long texts make long lists of ids: a few rows at a time leave the task.
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                ids = codec.encode([text or "" for text in rows.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema[0].dataType.simpleString()}, ids binary, decoded binary")
