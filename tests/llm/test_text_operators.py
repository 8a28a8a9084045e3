"""Text operators on small made-up rows, against brute-force versions.

Every table holds odd rows on purpose: nulls, empty and long texts, repeated
rows, ties, and columns whose names clash with those of the operators.
"""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from vigil.llm import (
    boosting, byte_bpe, components, lattice_likelihood, ngram_join, packing, personal_data, quality_rules,
    top_k_search, toxicity, url_filter,
)
from vigil.llm.tables import ready

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, key string, words string, _stats int"


def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 3 else f"host{i % 3}", len(t or ""), "k", None, 1) for i, t in enumerate(texts)]
    return ready(spark).createDataFrame(rows, SCHEMA)


def made_up_texts(n=60, seed=1):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(20, 120))) for _ in range(n)]
    changed = [re.sub(r"^\S+", "changed", t) for t in texts[:20]]
    return [None, "", "   \n", "one", "One two", "one TWO", *texts, *changed, texts[0], "a " * 5000]


def test_rule_statistics_match_plain_counts(spark):
    texts = [*made_up_texts(), "same line\nsame line\n\nother #$ line", "a b c d e f a b c d e f g"]
    out = {r.doc_id: r for r in quality_rules.judge(docs(spark, texts)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)), text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_suspect_hosts_are_judged_strictly(spark):
    good = "plain words that say something new every time %d and then go on for a while"
    rows = [(i, good % i, "good") for i in range(30)] + [(100 + i, f"{good % i} ## $$ %% && ##", "bad") for i in range(30)]
    table = ready(spark).createDataFrame([*rows, (999, good % 999, "bad")], "doc_id bigint, text string, source string")
    kept = {r.doc_id for r in quality_rules.kept_documents(table).collect()}
    assert kept == {*range(30), 999}
    assert kept == {r.doc_id for r in quality_rules.judge(table).where("kept").collect()}


PERSONAL = [
    "mail a@b.c_x@y.zz now", "1.2.3.4.5.6.7.8 256.1.1.1.2.3.4.5", "4111 1111-1111 1111", "日本 4111111111111111 😀 a@b.co",
    "+12345678 +1 (234) 567-8901 2", 'token = "0123456789abcdef0123456789abcdef01234567" end', None, "", "1" * 30_000,
]


def test_quality_rules_leave_all_columns_as_they_are(spark):
    names = ["_stats", "_host", "_suspect", "_words", "row", "host", "_symbols"]
    table = docs(spark, [" ".join(f"word{i}" for i in range(20)), "too short", None]).drop("_stats").withColumns(
        {name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    kept = quality_rules.kept_documents(table)
    assert kept.schema == table.schema
    assert kept.collect() == table.where("doc_id = 0").collect()


def test_certain_spans_and_masks(spark):
    found = {r.doc_id: r for r in personal_data.find_spans(docs(spark, PERSONAL)).select(
        "doc_id", personal_data.as_text(F.col("base")).alias("base"), personal_data.as_text(F.col("added")).alias("added")).collect()}
    assert [found[i].base for i in range(9)] == [
        "email:5:10,email:10:17", "ip:0:7,ip:8:15,ip:26:33", "card:0:19", "email:22:28,card:3:19",
        "phone:0:9,phone:10:29", "", "", "", ""]
    assert found[5].added == "secret:9:49"
    table = docs(spark, PERSONAL)
    masked = personal_data.mask_documents(table)
    assert masked.columns == table.columns
    text = {r.doc_id: r for r in masked.collect()}
    assert text[3].text == "日本 <card> 😀 <email>" and text[3].n_chars == len(text[3].text)
    assert text[6].text is None and text[7].text == ""


#: Numbers and keys made up for the test.
FURTHER = [
    "AKIA" + "Q7ZX2M4K9P1LT8VB", "DE89370400440532013000", "GB29NWBK60161331926819", "GB29 NWBK 6016 1331 9268 19",
    "123-45-6789", "(555) 123-4567", "555-123-4567", "555.123.4567",
]
ANNOUNCED = ["passport no. C01X00T47", "passport: 912803456", "phone 030 1234567", "api_key=" + "a1B2c3D4" * 20]
HARMLESS = ["2026-11-29", "1990-1995", "version10", "12 345 678", "chapter_12", "covid19", "20261129"]


def test_short_grouped_and_long_personal_data_is_masked(spark):
    plain = [f"We counted {w} of them in row {i}, and {i} more." for i in range(30) for w in HARMLESS]
    texts = [*[f"It says {w}, which is all." for w in FURTHER], *[f"It says {w}, which is all." for w in ANNOUNCED],
             *plain, *[f"Write to person{i}@example.org or 10.0.0.{i} today." for i in range(30)]]
    out = [r.text for r in personal_data.mask_documents(docs(spark, texts)).orderBy("doc_id").collect()]
    wrong = [t for t in out[:len(FURTHER)] if not re.fullmatch(r"It says <\w+>, which is all\.", t)]
    wrong += [t for t in out[len(FURTHER):][:len(ANNOUNCED)] if not re.search(r"[ =]<\w+>, which is all\.$", t)]
    assert wrong == []
    assert out[len(FURTHER) + len(ANNOUNCED):][:len(plain)] == plain


def shingle_set(text):
    words = re.sub("[A-Z]", lambda m: m.group().lower(), text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_match_all_pairs(spark):
    texts = made_up_texts(120, seed=3)
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 4 * both >= 3 * (len(a) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    out = {r.doc_id: r for r in ngram_join.group_documents(docs(spark, texts)).collect()}
    assert {i: out[i].component_id for i in out} == dict(enumerate(group))
    assert [out[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_what_is_known_of_documents_goes_to_many_tasks():
    carriers = collections.Counter()
    for number in [(task << 32) + block for task in range(100) for block in range(4)]:
        rows = ngram_join.shingle_block(number, [5, None], [ngram_join.shingles("one two three"), ngram_join.shingles("")])
        (row,) = [r for r in rows.to_pylist() if r["ids"] is not None]
        assert (row["ids"], row["sizes"]) == ([5, None], [1, 0])
        carriers[row["part"]] += 1
    assert max(carriers.values()) <= 8


def test_shingle_counts_travel_in_small_rows(spark):
    texts = made_up_texts()
    counts = ngram_join.document_frequencies(docs(spark, texts))
    expected = np.zeros(ngram_join.SLOTS, np.int64)
    for text in texts:
        np.add.at(expected, ngram_join._slot(ngram_join.shingles(text)), 1)
    assert (counts == expected).all()
    # Spark sends 10,000 rows at a time to a task's Python process.
    assert 10_000 * 4 * ngram_join.SLOTS // ngram_join.PARTS <= 64e6


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_only_documents_that_share_most_shingles_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "SENT_SHINGLES", block)
    # Made-up texts of 200 words: unlike all others, with a common opening of 60 words, or with a near copy.
    own = lambda name, n=200: [f"{name}{i}" for i in range(n)]
    texts = [own(f"a{k}x") for k in range(20)] + [own("o", 60) + own(f"b{k}x", 140) for k in range(20)]
    texts += [[*own("c"), "end"], own("c"), None, ["one"]]
    table = docs(spark, [t and " ".join(t) for t in texts])
    found = {r.doc_id: r for r in ngram_join.document_sizes(table).collect()}
    assert [found[i].n for i in range(44)] == [196] * 40 + [197, 196, 0, 1]
    assert [i for i in range(43) if found[i].linked] == [40, 41]


@pytest.mark.parametrize("size", [1, 40, 3_000])
def test_parity_bits_differ_in_no_more_than_the_sets_do(size):
    rng = np.random.default_rng(size)
    pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
    for share in (0.1, 0.5, 0.9, 1.0):
        one, other = (np.unique(pool[rng.random(2 * size) < share]) for _ in range(2))
        flips = ngram_join.parity_bits(one) ^ ngram_join.parity_bits(other)
        assert sum(int(f).bit_count() for f in flips.view(np.uint64)) <= len(np.setxor1d(one, other))


def test_every_link_passes_the_filter_of_pairs(spark):
    # Two sets of 140 that share 120 are exactly at the limit of 0.75.
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 160, dtype=np.uint64)
    rows = [[name, 140, *map(int, ngram_join.parity_bits(pool[first:first + 140]))]
            for name, first in (("a", 0), ("b", 20))]
    table = spark.createDataFrame(rows, "name string, n bigint, " + ", ".join(f"{p} bigint" for p in ngram_join.PARITY))
    x, y = table.where("name = 'a'").alias("x"), table.where("name = 'b'").alias("y")
    assert x.join(y, ngram_join.may_link("x", "y")).count() == 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7)]
    table = ready(spark).createDataFrame(links, "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(table).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}}


def test_search_matches_full_scan():
    r = np.random.default_rng(0)
    vectors = np.concatenate([r.integers(-20, 20, (500, 8)), np.tile(r.integers(-20, 20, 8), (300, 1))])
    ids = r.permutation(800)
    best = top_k_search.search(ids[:40], vectors[:40], ids, vectors, 5, block_rows=32)
    for q in range(40):
        scores = vectors @ vectors[q]
        full = sorted((-int(s), int(i)) for s, i in zip(scores, ids, strict=True) if i != ids[q])[:5]
        assert [(-s, i) for s, i in best[q]] == full


def test_search_leaves_out_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [1.0, float("nan")]), (2, None), (3, [0.5, None]), (4, [1.0, 1.0]), (5, [0.5, 0.5])]
    table = ready(spark).createDataFrame(rows, "vec_id bigint, embedding array<float>")
    out = top_k_search.top_k(table, F.col("id") % 2 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in out] == [
        (0, 1, 4, 98304), (0, 2, 5, 49152), (4, 1, 0, 98304), (4, 2, 5, 65536)]
    assert top_k_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://x.org", "https://b.com/fr/1#y", "b.com/fr/", None,
            "http://casino-pills.example.net/win"]
    table = ready(spark).createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(table).collect()}
    assert out[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert out[1][2:] == ("example.org/en/1", "block") and out[2][:3] == ("x.org", "", None)
    assert out[3] == ("b.com", "/fr/1", "com/fr/", "allow") and out[4][:3] == out[5][:3] == ("", "", None)
    assert out[6][3] == "block"


def test_best_fit_fills_bins():
    r = random.Random(5)
    sizes = [r.randint(1, 99) for _ in range(500)]
    bins = packing.best_fit(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(500))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 100
    assert len(bins) <= 1.2 * sum(sizes) / 100 + 1


def test_trees_and_calibration_learn():
    r = np.random.default_rng(1)
    x = r.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = boosting.train(x[:1000], y[:1000])
    assert ((trees.probability(x[1000:]) > 0.5) == y[1000:]).mean() > 0.95
    assert len(boosting.train(x[:0], y[:0]).probability(x)) == 2000
    at, value = toxicity.isotonic(np.array([1.0, 1.0, 2.0, 3.0]), np.array([1.0, 0.0, 0.0, 1.0]))
    assert (np.diff(at) >= 0).all() and (np.diff(value) >= 0).all()


def test_lattice_sums_all_segmentations():
    weights = {p: math.log(w) for p, w in {"▁a": 0.2, "▁": 0.1, "a": 0.1, "b": 0.1, "ab": 0.2}.items()}
    weights |= {f"<0x{b:02X}>": math.log(1e-4) for b in range(256)}
    total = 0.2 * 0.1 + 0.1 * 0.1 * 0.1 + 0.1 * 0.2
    assert lattice_likelihood.Lattice(weights).score(b"ab") == pytest.approx(math.log10(total))


def test_word_cache_stays_small_and_keeps_words_in_use():
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0, "used": 7, "|": 8}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoder = packing.WordEncoder(tokenizer.to_str())
    ids = lambda *numbers: b"".join(n.to_bytes(4, "little") for n in numbers)
    for first in range(0, 900_000, 50_000):
        # Words made up for this test, each of which comes once.
        text = " ".join(map(str, range(first, first + 50_000)))
        assert encoder.encode(["used|\tused", text, ""]) == [ids(7, 8, 7), ids(0) * 50_000, b""]
    known = encoder.cache | getattr(encoder, "older", {})
    assert b"used" in known and len(known) <= 700_000


def test_word_cache_holds_few_rare_words():
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoder = packing.WordEncoder(tokenizer.to_str())
    for first in range(0, 900_000, 50_000):
        # Words made up for this test, each of which comes once.
        encoder.encode([" ".join(map(str, range(first, first + 50_000)))])
        assert len(encoder.cache) + len(encoder.older) <= 320_000


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_plain_words_are_encoded_without_preparing_text():
    from tokenizers import Tokenizer

    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    plain = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    plain.encode_special_tokens = True
    prepared, add = [], encoder._add
    encoder._add = lambda words: (prepared.extend(words), add(words))
    # Made up for the test: letters with separate accents, foreign letters, apostrophes and control characters.
    texts = ["River, river RIVER... Über élan|", "don't J\u030cA 'S's a\u0338 =\u0338 \u0130I \u03a3\u03c3 a\xa0b x\x1cy 12 \u65e5\u672c",
             "", " <|endoftext|> ,' \t"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert b"don't" in prepared and not set(prepared) & set(texts[0].encode().split())


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_tokens_round_trip_and_pack(spark):
    import tiktoken
    from tokenizers import Tokenizer

    texts = [*made_up_texts(), "don't  stop\t\n  now ▁ <unk>", "日本語 😀", "x" * 3000]
    table = docs(spark, texts)
    tokens = byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, special_tokens={},
                              mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for r in byte_bpe.encode_documents(table, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, np.uint32).tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    pieces = packing.pack_documents(table, f"{TOKENIZERS}/word_bpe_49k.json", 64).toPandas()
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    length = pieces.groupby("doc_id").length.sum()
    for i, text in enumerate(texts):
        assert length[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 64


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_base_scores_match_word_counts(spark):
    texts = made_up_texts()
    out = lattice_likelihood.score_documents(
        docs(spark, texts), f"{TOKENIZERS}/piece_bpe_32k.model", F.col("doc_id") % 4 != 0).collect()
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 4 for w in (*(t or "").lower().split(), None))
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    assert len(out) == len(texts)
    for r in out:
        words = [*(texts[r.doc_id] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 1) - size for w in words))
        assert r.score < 0
