"""Document quality rules judged together with the host that published them.

Every document gets plain text statistics. Rule failures are then counted per
host, each host's failure rate is shrunk towards the rate of all hosts by a
beta prior fitted to the hosts themselves, and the host's standing decides how
strictly its documents are judged:

* a document that fails a base rule is always rejected;
* a document that fails two or more soft rules is rejected on any host;
* on a suspect host one soft failure is enough;
* a document without failures is kept, whatever its host.

Null texts count as empty and fail the base rule. A null host is a host of its
own. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import BLANKS, keep

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; rates are per word or per line."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.2
    max_dup_line_rate: float = 0.3
    min_word_chars: float = 1.5
    max_word_chars: float = 20.0
    suspect_host_rate: float = 0.5


def with_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """Add the column ``_stats``: a struct of the counts of each text.

    Only ``_``-prefixed columns are added on the way, and only ``_stats`` stays.
    """
    text = F.coalesce(text, F.lit(""))
    # Each step reads the one before it twice, so that it stays a projection
    # of its own and is evaluated once per row.
    split = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{BLANKS}]+", -1), ""),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{BLANKS}]")),
        "_symbols": F.size(F.split(text, SYMBOLS, -1)) - 1,
    })
    windows = split.withColumns({
        "_windows": F.when(
            F.size("_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
        "_chars": F.length(F.array_join("_words", "")),
    })
    repeated = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, j: F.coalesce(F.get("_sorted", j)["h"] == x["h"], F.lit(False))
    places = repeated.withColumn(
        "_places",
        F.sort_array(F.transform(
            F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]
        )),
    )
    covered = F.aggregate(
        F.transform(
            "_places",
            lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW))),
        ),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    stats = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.col("_chars").cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
    )
    # A generator ends the chain: filters on the counts stay above it, where
    # the optimizer would else repeat every step inside the condition.
    return places.select(*docs.columns, F.explode(F.array(stats)).alias("_stats"))


def base_failed(stats: Column, limits: Limits) -> Column:
    return (stats["n_words"] < limits.min_words) | (
        100 * stats["n_repeat_words"] > limits.max_repeat_percent * stats["n_words"]
    )


def soft_failures(stats: Column, limits: Limits) -> Column:
    """How many soft rules a document fails."""
    words = F.greatest(stats["n_words"], F.lit(1))
    rules = [
        stats["n_symbols"] > limits.max_symbols_per_word * words,
        stats["n_dup_lines"] > limits.max_dup_line_rate * stats["n_lines"],
        ~(stats["word_chars"] / words).between(limits.min_word_chars, limits.max_word_chars),
    ]
    return sum((rule.cast("int") for rule in rules), F.lit(0))


def host_rates(judged: DataFrame) -> DataFrame:
    """Failure rate per host, shrunk by a beta prior fitted to all hosts.

    ``judged`` has ``host`` and ``failed``. Hosts are counted with partial
    aggregation; only the prior's moments (one row) reach the driver.
    """
    hosts = judged.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    m = hosts.agg(
        F.sum("n_failed").alias("failed"), F.sum("n_docs").alias("docs"),
        F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise"),
    ).first()
    if not m["docs"]:
        return hosts.withColumn("rate", rate)
    mean = (m["failed"] + 0.5) / (m["docs"] + 1)
    spread = mean * (1 - mean)
    # What the rates vary beyond the noise of counting is the hosts' own.
    between = max(m["var"] - spread * m["noise"], spread * 1e-3)
    strength = max(spread / between - 1, 1.0)
    return hosts.withColumn(
        "rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + F.lit(strength))
    )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          limits: Limits = Limits()) -> DataFrame:
    """Statistics and verdict per document: id, counts, host rate, ``kept``."""
    stats = with_statistics(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.col(text_col).alias("text")),
        F.col("text"),
    ).select("doc_id", "host", "_stats.*")
    row = F.struct(*[c for c in stats.columns if c not in ("doc_id", "host")])
    stats = keep(
        stats.withColumns({"base_failed": base_failed(row, limits), "soft_failures": soft_failures(row, limits)}),
        "rule-statistics",
    )
    hosts = host_rates(stats.select(
        "host", (F.col("base_failed") | (F.col("soft_failures") > 0)).alias("failed")))
    joined = stats.alias("d").join(
        hosts.select(F.col("host").alias("h"), F.col("rate").alias("host_rate")),
        F.col("host").eqNullSafe(F.col("h")), "left",
    ).drop("h")
    allowed = F.when(F.col("host_rate") > limits.suspect_host_rate, 0).otherwise(1)
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("soft_failures") <= allowed))


def kept_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns.

    Hosts are judged from the statistics first; the texts are then read once
    more and filtered in place, joined only with the table of hosts. The rows
    travel as one struct, so that their columns may have any names.
    """
    judged = with_statistics(docs.select("source", "text"), F.col("text")).select(
        F.col("source").alias("host"),
        (base_failed(F.col("_stats"), limits) | (soft_failures(F.col("_stats"), limits) > 0)).alias("failed"),
    )
    suspects = keep(
        host_rates(keep(judged, "rule-failures")).where(F.col("rate") > limits.suspect_host_rate)
        .select(F.col("host").alias("_host"), F.lit(True).alias("_suspect")),
        "suspect-hosts",
    )
    rows = docs.select("text", "source", F.struct("*").alias("row"))
    marked = with_statistics(rows, F.col("text")).join(
        suspects, F.col("source").eqNullSafe(F.col("_host")), "left")
    allowed = F.when(F.col("_suspect"), 0).otherwise(1)
    return marked.where(
        ~base_failed(F.col("_stats"), limits) & (soft_failures(F.col("_stats"), limits) <= allowed)
    ).select("row.*")
