"""Groups of documents that share most of their word n-grams, exactly.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles is 0.75 or more; a group is what links connect.

1. Half of all shingles are brought together to see which occur in several
   documents. A document with too many that no other has can't link with any.
   Most texts are unlike all others and go no further than this.
2. A sketch of the other documents' shingles estimates how many have each,
   which orders shingles from rare to common. Every document keeps a prefix of its ordered set. Linked documents share at
   least one shingle of their shortest sufficient prefixes, and ``l`` shingles
   when both prefixes are ``l - 1`` longer. A document whose prefix promises
   many candidates gets a longer one and asks for more shared shingles.
3. Equal sets are one node from here on. Each node is brought together with
   the node that has most of its smallest shingle hashes, and with others
   there; large groups of near copies fall together at linear cost.
4. Nodes of different groups that share enough prefix shingles, and whose
   places in both sets still allow the needed overlap, are compared too.
   After that no link between two groups can be missing. Each place knows the
   shingles before it, so a pair is listed for its first shared shingles only.
   It also carries a row of parity bits of the whole set, which rules out most
   pairs that overlap much but not enough before they are listed.

Null texts, and texts without words, have an empty set and link with nothing.
Texts of fewer than five words have one shingle, the whole sequence.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.tables import keep

WORDS = 5
#: Similarity as a fraction.
NUMERATOR, DENOMINATOR = 3, 4
SLOTS = 1 << 20
#: Counts travel in so many parts of 4 KB, so that a batch of them stays small for any number of tasks.
PARTS, ADDING_TASKS = 1024, 64
#: Smallest shingle hashes of a set; near copies share most of them.
HEADS = 12
#: Shared prefix shingles asked for: of a document with usual shingles, and at most.
LEVEL, MAX_LEVEL = 3, 6
#: Preceding shingles that each place in a prefix knows.
BEFORE = 10
#: 64-bit numbers that hold a set's parity bits.
PARITY = [f"parity{i}" for i in range(16)]
GROUP_ROWS = 256
#: Sizes of the filters for documents and shingles (8 MB each).
DOC_BITS, SHINGLE_BITS = 1 << 26, 1 << 26
#: Shingles are looked up in other documents in so many parts, by their first bits.
LOOKUP_BITS = 10
#: Shingles and documents that a task sends off at a time.
SENT_SHINGLES, SENT_DOCS = 1 << 20, 1 << 16


class _WordHashes(dict):
    """64-bit hash per word, remembered for the words to come."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of the text's shingles, in order."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    mixed = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _slot(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(44)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle in each of ``SLOTS`` slots (4 MB, whatever the input)."""
    schema = "part int, counts binary"

    def parts(counts: np.ndarray) -> pa.RecordBatch:
        rows = counts.reshape(PARTS, -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(range(PARTS), pa.int32()), pa.array([r.tobytes() for r in rows])], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, dtype=np.uint32)
        for batch in batches:
            for first in range(0, len(batch), 500):
                sets = [shingles(t) for t in batch.column(0).slice(first, 500).to_pylist()]
                counts += np.bincount(_slot(np.concatenate(sets)), minlength=SLOTS).astype(np.uint32)
        yield parts(counts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums.keys(), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            ["part", "counts"])

    total = docs.select("text").mapInArrow(count, schema).repartition(ADDING_TASKS, "part").mapInArrow(add, schema)
    found = {row["part"]: np.frombuffer(row["counts"], dtype=np.uint64) for row in total.collect()}
    return np.concatenate([found.get(p, np.zeros(SLOTS // PARTS, np.uint64)) for p in range(PARTS)]).astype(np.int64)


def shingle_block(number: int, ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    """The even shingles of some documents, one row per part that they are looked up in."""
    even = [found[found & np.uint64(1) == 0] for found in sets]
    tokens = np.concatenate(even)
    part = (tokens >> np.uint64(64 - LOOKUP_BITS)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=1 << LOOKUP_BITS))[:-1]
    # 32 bits tell the shingles of a part apart well enough: a mix-up only lets a document pass.
    short = np.split((tokens[order] >> np.uint64(32 - LOOKUP_BITS)).astype(np.uint32), ends)
    owner = np.split(np.repeat(np.arange(len(sets)), [len(e) for e in even]).astype(np.uint16)[order], ends)
    least = [len(e) - len(found) + needed(len(found)) for e, found in zip(even, sets, strict=True)]
    # One row also carries what is known of the documents: another part's for each block,
    # or one task would get all documents.
    carrier = ((number >> 32) + 97 * number) % len(short)
    known = [[values if part == carrier else None for part in range(len(short))]
             for values in (ids, [len(found) for found in sets], least)]
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * len(short), pa.int64()), pa.array(range(len(short)), pa.int32()),
         pa.array([t.tobytes() for t in short]), pa.array([o.tobytes() for o in owner]),
         *(pa.array(values, pa.list_(pa.int64())) for values in known)],
        ["block", "part", "tokens", "owners", "ids", "sizes", "least"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` (the size of its set) and ``linked``: whether it may link with another document.

    ``n - needed(n)`` shingles at most are missing from a document that this
    one links with. Of the shingles with an even hash, those found in no other
    document are counted; more than that, and no link is possible.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py()))
                held += len(sets[-1])
                if held >= SENT_SHINGLES or len(ids) == SENT_DOCS:
                    yield shingle_block(number, ids, sets)
                    number, ids, sets, held = number + 1, [], [], 0
        if ids:
            yield shingle_block(number, ids, sets)

    def match(rows: pa.Table) -> pa.Table:
        """Per block, the owners of shingles that occur more than once in this part."""
        tokens, owners = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (
            ("tokens", np.uint32), ("owners", np.uint16)))
        _, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        ends = np.cumsum([len(o) // 2 for o in rows["owners"].to_pylist()])[:-1]
        found = [o[s].tobytes() for o, s in zip(np.split(owners, ends), np.split(counts[at] > 1, ends), strict=True)]
        return rows.select(["block", "ids", "sizes", "least"]).append_column("owners", pa.array(found, pa.binary()))

    def decide(rows: pa.Table) -> pa.Table:
        known = rows.filter(rows["ids"].is_valid())
        ids, sizes, least = (known[c].combine_chunks().flatten() for c in ("ids", "sizes", "least"))
        shared = np.bincount(np.frombuffer(b"".join(rows["owners"].to_pylist()), np.uint16), minlength=len(ids))
        return pa.table([ids, sizes, pa.array((sizes.to_numpy() > 0) & (shared >= least.to_numpy()))], ["doc_id", "n", "linked"])

    known = "ids array<bigint>, sizes array<bigint>, least array<bigint>"
    return (
        docs.select("doc_id", "text").mapInArrow(send, f"block bigint, part int, tokens binary, owners binary, {known}")
        .groupBy("part").applyInArrow(match, f"block bigint, {known}, owners binary")
        .groupBy("block").applyInArrow(decide, "doc_id bigint, n bigint, linked boolean")
    )


def parity_bits(found: np.ndarray) -> np.ndarray:
    """A row of bits, each set if an odd number of the shingles falls on it.

    A shingle that two sets share changes both rows alike, so the rows differ
    in no more bits than there are shingles that only one of the sets has.
    """
    counts = np.bincount((found & np.uint64(64 * len(PARITY) - 1)).astype(np.int64), minlength=64 * len(PARITY))
    return np.packbits(counts & 1).view(np.int64)


def needed(n: int) -> int:
    """Least overlap of a set of ``n`` with any set it links with."""
    return -(-NUMERATOR * n // DENOMINATOR)


def prefix(found: np.ndarray, excess: np.ndarray) -> tuple[int, np.ndarray]:
    """The document's level and its prefix, rare shingles first.

    ``excess`` is, per slot, the order of magnitude by which more documents than usual have it.
    """
    n = len(found)
    rarity = excess[_slot(found)]
    order = np.argsort(rarity, kind="stable")
    shortest = n - needed(n) + 1
    cost = float(np.exp2(rarity[order[:shortest]]).mean())  # candidates expected per shingle
    level = min(LEVEL + int(math.log2(cost) / 2), MAX_LEVEL, needed(n))
    return level, found[order[:shortest + level - 1]]


def profiles(docs: DataFrame) -> DataFrame:
    """Per document its set's size and key, and the task that made the row.

    Level, heads, prefix and parity bits follow once per key and task.
    """
    counts = document_frequencies(docs)
    usual = np.median(counts)
    excess = np.log2(np.maximum(counts - usual - 4 * math.sqrt(usual) - 2, 1)).astype(np.int8)
    shared = docs.sparkSession.sparkContext.broadcast(excess)
    numbers = pa.list_(pa.int64())

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        task = TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows, out = batch.slice(first, 500), []
                for text in rows.column(1).to_pylist():
                    found = shingles(text)
                    key = int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)
                    if not len(found) or key in seen:
                        out.append((len(found), key, task, None, None, None, None))
                        continue
                    seen.add(key)
                    level, start = prefix(found, shared.value)
                    out.append((len(found), key, task, level, found[:HEADS].view(np.int64), start.view(np.int64),
                                parity_bits(found)))
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), numbers, numbers, numbers]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True))],
                    ["doc_id", "n", "key", "task", "level", "heads", "prefix", "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id bigint, n bigint, key bigint, task int, level int, heads array<bigint>, "
                 "prefix array<bigint>, parity array<bigint>")


def bit_filter(slots: DataFrame, size: int) -> np.ndarray:
    """Bytes with a bit set for every ``slot`` below ``size`` that occurs.

    Spark's bitmaps count from 1 and hold 32,768 bits each, so what reaches
    the driver has a fixed size.
    """
    bitmaps = slots.select((F.col("slot") + 1).alias("s")).groupBy(F.bitmap_bucket_number("s").alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")).collect()
    table = np.zeros((size // 32_768, 4_096), dtype=np.uint8)
    for row in bitmaps:
        table[row["b"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def id_filter(rows: DataFrame) -> Broadcast:
    """A filter of fixed size for the rows' ``doc_id``."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(DOC_BITS))
    return rows.sparkSession.sparkContext.broadcast(bit_filter(rows.select(slot.alias("slot")), DOC_BITS))


def passing(rows: DataFrame, ids: Broadcast, passes: bool = True) -> DataFrame:
    """Rows whose ``doc_id`` passes the filter, which lets a few others through, or those that it stops."""
    names = rows.columns

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(len(names)).to_numpy()
            hit = (ids.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            yield batch.filter(pa.array(hit == passes)).select(names)

    return rows.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(DOC_BITS))).mapInArrow(choose, rows.schema)


def compare(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, among: bool = False) -> DataFrame:
    """Links ``a``, ``b`` found among ``pairs`` (``key`` to compare with ``pivot``).

    Texts of the documents that stand for the keys are brought together with
    their pivot's, in groups of about ``GROUP_ROWS``; a popular pivot has many
    groups. With ``among``, keys of a group are compared with each other too,
    and those of a popular pivot are dealt out twice, so that groups connect.
    """
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("salts"))
    salt = lambda deal: F.pmod(F.xxhash64("key", F.lit(deal)), F.col("salts")).cast("int") + deal * F.col("salts")
    twice = F.lit(among) & (F.col("salts") > 1)
    placed = pairs.join(sizes, "pivot").select(
        "key", "pivot", F.explode(F.when(twice, F.array(salt(0), salt(1))).otherwise(F.array(salt(0)))).alias("salt"),
        F.lit(1).alias("turn"))
    pivots = sizes.select(
        F.col("pivot").alias("key"), "pivot",
        F.explode(F.sequence(F.lit(0), F.when(twice, 2 * F.col("salts")).otherwise(F.col("salts")) - 1)).alias("salt"),
        F.lit(0).alias("turn"))
    wanted = keep(placed.unionAll(pivots).join(nodes, "key"), "comparisons")
    # The filter spares most other documents the shuffle.
    texts = passing(docs, id_filter(wanted))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, heads, joined = None, [], []
        for batch in batches:
            links = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for (pivot, salt, key), text in zip(rows, batch.column(3), strict=True):
                found = shingles(text.as_py())
                if group != (pivot, salt):
                    # Documents that others are compared with, and the part that each belongs to.
                    group, heads, joined = (pivot, salt), [], []
                parts = set()
                for (other, own), part in zip(heads, joined, strict=True):
                    few, many = sorted((len(own), len(found)))
                    if part in parts or DENOMINATOR * few < NUMERATOR * many:
                        continue
                    common = len(np.intersect1d(own, found, assume_unique=True))
                    if DENOMINATOR * common >= NUMERATOR * (few + many - common):
                        links.append((key, other))
                        parts.add(part)
                if among or not heads:
                    parts.add(len(heads))
                    heads.append((key, found))
                    joined = [min(parts) if part in parts else part for part in [*joined, len(joined)]]
            columns = list(zip(*links, strict=True)) or [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    together = wanted.join(texts, "doc_id").repartition("pivot", "salt").sortWithinPartitions("pivot", "salt", "turn", "key")
    return together.select("pivot", "salt", "key", "text").mapInArrow(link, "a bigint, b bigint")


def near_pivots(profile: DataFrame) -> DataFrame:
    """For each key, the smallest-key holder of most of its heads, if it has half of them."""
    heads = profile.where("heads is not null").select("key", F.size("heads").alias("of"), F.explode("heads").alias("head"))
    holders = heads.groupBy("head").agg(F.min("key").alias("pivot"), F.max("key").alias("last")).where("pivot < last")
    return (
        heads.join(holders, "head").where("key != pivot").groupBy("key", "pivot", "of").count()
        .where("2 * count >= of").groupBy("key").agg(F.max_by("pivot", F.struct("count", -F.col("pivot").cast("decimal(20,0)"))).alias("pivot"))
    )


def distinct_prefixes(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """``key``, ``n``, ``level``, its group ``c``, ``prefix`` and parity bits, once per key."""
    rows = profile.where("prefix is not null")
    # Only keys that several tasks met are told apart. They are written first: Spark
    # then knows whether they are few, and if so leaves the prefixes where they are.
    repeated = keep(rows.groupBy("key").agg(F.min("task").alias("first"), F.max("task").alias("last"))
                    .where("first < last").select("key", "first"), "repeated-keys")
    return (
        rows.join(repeated, "key", "left").where("first is null or task = first")
        .join(groups, F.col("key") == F.col("node"), "left")
        .select("key", "n", "level", F.coalesce("component", "key").alias("c"), "prefix",
                *(F.col("parity")[i].alias(name) for i, name in enumerate(PARITY)))
    )


def shared_places(prefixes: DataFrame) -> DataFrame:
    """Places of prefix shingles that keys of different groups may share.

    Columns: ``key``, ``n``, ``level``, its group ``c``, the parity bits, the
    place ``at``, the ``token`` there and up to ``BEFORE`` such tokens before it.
    Most shingles occur in one group only. A filter of fixed size finds the
    others' places where the prefixes are.
    """
    mixed = prefixes.select("c", F.explode("prefix").alias("token")).groupBy("token").agg(
        F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    shared = prefixes.sparkSession.sparkContext.broadcast(
        bit_filter(mixed.select(F.pmod("token", F.lit(SHINGLE_BITS)).alias("slot")), SHINGLE_BITS))
    carried = ["key", "n", "level", "c", *PARITY]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # Few documents at a time: long ones have thousands of places.
        for batch in (b.slice(first, 500) for b in batches for first in range(0, len(b), 500)):
            prefix = batch.column("prefix")
            tokens = prefix.flatten().to_numpy()
            lengths = prefix.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(batch)), lengths)
            at = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            slot = tokens & (SHINGLE_BITS - 1)
            hit = np.flatnonzero(known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            row, tokens = row[hit], tokens[hit]
            number = np.arange(len(hit))
            first = np.searchsorted(row, row)  # the document's first hit
            counts = np.minimum(number - first, BEFORE)
            ends = np.cumsum(counts)
            back = np.repeat(number - counts - (ends - counts), counts) + np.arange(counts.sum())
            before = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens[back]))
            rows = batch.select(carried).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(at[hit], pa.int32()), pa.array(tokens), before],
                [*carried, "at", "token", "before"])

    return prefixes.mapInArrow(places, "key bigint, n bigint, level int, c bigint, " + "".join(
        f"{name} bigint, " for name in PARITY) + "at int, token bigint, before array<bigint>")


def may_link(x: str, y: str) -> Column:
    """False where sizes or parity bits of two sets show that they can't link.

    Sets link if at most ``(D - N) / (D + N)`` of their sizes' sum lies outside the overlap.
    """
    few, many = F.least(f"{x}.n", f"{y}.n"), F.greatest(f"{x}.n", f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.{name}").bitwiseXOR(F.col(f"{y}.{name}"))) for name in PARITY), F.lit(0))
    return (DENOMINATOR * few >= NUMERATOR * many) & (
        (DENOMINATOR + NUMERATOR) * differing <= (DENOMINATOR - NUMERATOR) * (few + many))


def remaining_pairs(profile: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of keys of different groups that may still link."""
    held = keep(shared_places(keep(distinct_prefixes(profile, groups), "prefixes")), "shared-places")
    x, y = held.alias("x"), held.alias("y")
    level = F.least("x.level", "y.level")
    return (
        x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.key") < F.col("y.key"))
               & (F.col("x.c") != F.col("y.c")) & may_link("x", "y")
               # The first `level` shared shingles have fewer shared ones before them.
               & (F.size(F.array_intersect("x.before", "y.before")) < level))
        .groupBy(F.col("x.key").alias("pivot"), F.col("y.key").alias("key"))
        .agg(F.count("*").alias("common"), F.first(level).alias("level"),
             F.max(F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))).alias("rest"),
             F.first(F.col("x.n") + F.col("y.n")).alias("sizes"))
        # They share at most what follows from their first shared shingle on.
        .where((F.col("common") >= F.col("level"))
               & ((NUMERATOR + DENOMINATOR) * F.col("rest") >= NUMERATOR * F.col("sizes")))
        .select("key", "pivot")
    )


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the group's smallest doc_id) per row of ``docs``."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sizes = keep(document_sizes(docs), "document-sizes")
    ids = id_filter(sizes.where("linked"))
    alone = passing(sizes.select("doc_id", "n"), ids, passes=False)
    docs = keep(passing(docs, ids), "documents-that-may-link")
    profile = keep(profiles(docs), "profiles")
    nodes = keep(profile.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id")), "nodes")
    links = keep(compare(docs, nodes, keep(near_pivots(profile), "pairs"), among=True), "links")
    pairs = keep(remaining_pairs(profile, connected_components(links)), "pairs")
    groups = connected_components(links.unionAll(compare(docs, nodes, pairs)))
    member = profile.select("doc_id", "n", "key").join(groups, F.col("key") == F.col("node"), "left").select(
        "doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "key")).alias("c"))
    member = keep(member, "members")
    first = member.where("n > 0").groupBy("c").agg(F.min("doc_id").alias("component_id"))
    return member.where("n > 0").join(first, "c").select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id",
    ).unionAll(member.where("n = 0").select("doc_id", "n").unionAll(alone).select("doc_id", "n", "doc_id"))
