"""Conversation trie, fingerprint groups and hard negatives against brute-force versions.

All turns, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from vigil.llm import conversation_trie, hard_negatives, simhash_groups, top_k_search
from vigil.llm.tables import ready

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, n int"


def plain_trie(turns, everyone=()):
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv in everyone:
        talks[conv] = talks.get(conv, [])
    members = defaultdict(list)
    for conv, rows in talks.items():
        sequence = tuple((r[2], r[3]) for r in sorted(rows))
        for d in range(len(sequence) + 1):
            members[sequence[:d]].append((conv, len(sequence) == d))
    out = {}
    for node in sorted(members, key=len, reverse=True):
        children = [c for c in members if len(c) == len(node) + 1 and c[:-1] == node]
        convs = [c for c, _ in members[node]]
        ends = ",".join(map(str, sorted(c for c, end in members[node] if end)))
        out[node] = {
            "conv_id": min(convs), "depth": len(node), "n_convs": len(convs), "n_children": len(children),
            "parent_conv_id": min(c for c, _ in members[node[:-1]]) if node else None,
            "n_leaves": sum(out[c]["n_leaves"] for c in children) or 1,
            "saved_tokens": sum(out[c]["saved_tokens"] for c in children)
            + (len(convs) - 1) * (len(node[-1][1].split()) if node else 0),
            "ends_sha256": hashlib.sha256(ends.encode()).hexdigest()}
    return list(out.values())


def made_up_turns(conversations, seed):
    r = random.Random(seed)
    rows = []
    for conv in range(conversations):
        kind = r.random()
        texts = ["hello there", "how are you"] if kind < 0.3 else [r.choice(["hello there", "a b  c", "", None, "x\ty"]) for _ in range(r.randint(1, 5))]
        if kind > 0.97:
            texts = [f"long {i // 7}" for i in range(r.randint(100, 140))]
        rows += [(conv * 37 % 9001, i if i else None, r.choice(["user", "user", None]) if i == 1 else "user", t, "x", 1) for i, t in enumerate(texts)]
    r.shuffle(rows)
    return [*rows, (None, 0, "user", "nobody", "x", 1)]


@pytest.mark.parametrize("small", [False, True])
def test_trie_matches_plain_one(spark, monkeypatch, small):
    if small:  # several rounds, and conversation ids hashed in parts
        for name, value in {"BLOCK_TURNS": 3, "BLOCK_SEQUENCES": 3, "LAST_SEQUENCES": 6, "PART_IDS": 50}.items():
            monkeypatch.setattr(conversation_trie, name, value)
    turns = made_up_turns(250, seed=3)
    everyone = [5, 100_000, 100_001]
    found = conversation_trie.build_trie(
        ready(spark).createDataFrame(turns, TURNS), spark.createDataFrame([(c,) for c in everyone], "conv_id bigint"))
    same = lambda rows: sorted(sorted((k, -1 if v is None else v) for k, v in row.items()) for row in rows)
    assert same(r.asDict() for r in found.collect()) == same(plain_trie(turns, everyone))


def test_trie_of_nothing_is_empty(spark):
    assert conversation_trie.build_trie(ready(spark).createDataFrame([], TURNS)).count() == 0


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable row number per row, by comparing all pairs."""
    values = np.array(prints, dtype=np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    group = np.arange(len(values))
    while True:
        least = np.where(close, group, len(values)).min(axis=1)
        if (least == group).all():
            return group.tolist()
        group = least


def test_fingerprint_groups_match_all_pairs(spark):
    r = random.Random(5)
    vocabulary = ["Élan", "a", "the", "ROAD", "x1", *(f"w{i}" for i in range(400))]
    texts = [None, "", " \n", "one", "One two three", "one two three four"]
    for _ in range(40):
        words = r.choices(vocabulary, k=r.randint(5, 300))
        for _ in range(r.choice([1, 1, 2, 30])):
            words = list(words)
            words[r.randrange(len(words))] = r.choice(vocabulary)
            texts.append(" ".join(words))
    texts += texts[10:40]
    rows = [(i, t, "p", "s") for i, t in enumerate(texts)]
    found = simhash_groups.group_documents(ready(spark).createDataFrame(rows, "doc_id bigint, text string, print string, shard string"))
    expected = [plain_fingerprint(t) for t in texts]
    found = sorted(found.collect())
    assert [f.fingerprint for f in found] == [f"{p:016x}" for p in expected]
    assert [f.component_id for f in found] == plain_groups(expected)


@pytest.mark.parametrize("part", [4_096, 40])
def test_shards_connect_what_all_pairs_connect(spark, monkeypatch, part):
    """Clusters around chosen words, so that many pairs lie just within or beyond the limit."""
    monkeypatch.setattr(simhash_groups, "PART", part)
    monkeypatch.setattr(simhash_groups, "SHARD", 30)
    r = random.Random(9)
    prints = {r.getrandbits(64) for _ in range(1_000)}
    for center in list(prints)[:40]:
        for _ in range(20):
            prints.add(center ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))))
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    links = simhash_groups.links(ready(spark).createDataFrame([(p,) for p in signed], "print bigint")).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in links:
        x, y = sorted((root(at[a]), root(at[b])))
        group[y] = x
    assert [root(i) for i in range(len(prints))] == plain_groups(prints)
    assert len(links) < 20 * len(prints)


def plain_negatives(rows):
    kept = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for anchor, label, v in kept:
        if anchor % 10:
            continue
        scored = sorted(((-score(v, w), i, other) for i, other, w in kept if i != anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(close, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.1, 40.0, 1e6])
def test_hard_negatives_match_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "RANGE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    draw = np.random.default_rng(4)
    vectors = np.round(draw.normal(0.3, 1, (400, 6)) * scale, 3)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")] * 6, 1), (1030, [1.0] * 6, None),
             (1040, [], 2), (1050, [scale], 0), (None, [1.0] * 6, 1), *((2000 + i, *rows[i][1:]) for i in range(30))]
    table = ready(spark).createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = hard_negatives.mine(table.withColumn("rank", F.lit("x")), F.col("id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows)


def test_copies_of_anchors_are_not_broadcast(spark):
    rows = [(i, [1.0 * (i % 7), 1.0], i % 2) for i in range(40)]
    table = ready(spark).createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    plan = hard_negatives.mine(table, F.col("id") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fields_hold_several_candidates():
    fields = hard_negatives.Fields(70_000)
    assert fields.count == 3 and fields.kind is np.float64


def test_nothing_to_mine(spark):
    table = ready(spark).createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine(table, F.lit(True)).count() == 0


def test_vectors_without_an_id_are_left_out_of_a_search(spark):
    rows = [(None, [1.0]), (1, [1.0]), (2, [2.0])]
    found = top_k_search.top_k(ready(spark).createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.lit(True))
    assert sorted((r.query_id, r.vec_id) for r in found.collect()) == [(1, 2), (2, 1)]
