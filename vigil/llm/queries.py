"""One job per operator over a folder of tables, with production parameters.

Each job takes ``(spark, data_dir)``, reads whole tables and returns the
operator's full result in digest columns. Tokenizer files are read from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    byte_bpe, document_quality, lattice_likelihood, ngram_join, packing, personal_data, quality_rules,
    simhash_groups, top_k_search, toxicity, url_filter,
)
from vigil.llm.tables import read, remainder

ACCEPTED = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, all spans and a digest of the certain ones."""
    found = personal_data.find_spans(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base, added = personal_data.as_text(F.col("base")), personal_data.as_text(F.col("added"))
    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.PATTERNS], F.sha2(base, 256).alias("base_sha256"),
        F.array_join(F.filter(F.array(base, added), lambda s: s != ""), ",").alias("spans"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice likelihood of every document under a model of six sevenths of them."""
    return lattice_likelihood.score_documents(
        read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
        train=remainder(F.col("doc_id"), 7) != 2)


def _classified(spark: SparkSession, data_dir: str, module, divisor: int, held: int) -> DataFrame:
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = remainder(F.col("doc_id"), divisor) == held
    score = module.fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them."""
    return _classified(spark, data_dir, document_quality, 5, 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    return _classified(spark, data_dir, toxicity, 4, 2)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest doc_id."""
    return ngram_join.group_documents(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 4096)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_k_search.top_k(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept, given its host's record."""
    return quality_rules.judge(read(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents with nearly the same one."""
    return simhash_groups.group_documents(read(spark, data_dir, "documents"))
