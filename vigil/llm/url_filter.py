"""Allow or block web addresses by rules, and by a classifier where none fits.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained on a small labelled table (``LABELLED`` by default)
and applied as a column expression: the n-gram hashes of a url index an array
of weights. Null urls and urls without ``://`` have an empty host and path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path prefix, verdict); a rule also covers all subdomains of its host.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Labelled urls made up for training: 1 is unwanted, 0 is wanted.
LABELLED = [
    ("http://cheap-pills.example.net/buy", 1), ("http://best-pills-online.example.com/order", 1),
    ("http://casino-bonus.example.net/win", 1), ("http://free-casino.example.com/spins", 1),
    ("http://spam-offers.example.com/deal", 1), ("http://link-farm.example.net/1", 1),
    ("http://spam-links.example.org/page", 1), ("http://adult-cams.example.com/live", 1),
    ("http://xxx-videos.example.net/watch", 1), ("http://cheap-loans.example.com/apply", 1),
    ("http://fast-payday-loans.example.net/now", 1), ("http://replica-watches.example.com/shop", 1),
    ("http://free-followers.example.net/get", 1), ("http://seo-farm.example.com/backlinks", 1),
    ("http://lottery-winner.example.com/claim", 1), ("http://betting-tips.example.net/today", 1),
    ("https://news.example.com/en/12", 0), ("https://www.library.example.net/catalogue", 0),
    ("https://blog.garden.example.com/en/410", 0), ("https://docs.software.example.net/guide", 0),
    ("https://university.example.com/research", 0), ("https://museum.example.net/fr/22", 0),
    ("https://m.weather.example.com/es/7", 0), ("https://www.recipes.example.net/en/318.html", 0),
    ("https://history.example.com/en/55", 0), ("https://blog.travel.example.net/es/640/", 0),
    ("https://science.example.com/articles", 0), ("https://www.city-council.example.net/notices", 0),
    ("https://m.sports.example.com/en/99", 0), ("https://music.example.net/reviews", 0),
    ("https://www.health.example.com/advice", 0), ("https://school.example.net/en/204", 0),
]

SLOTS = 4096
SIZES = (3, 4, 5)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and the path up to the query or fragment."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ngram_slots(host: Column, path: Column) -> Column:
    """Distinct slots of the character n-grams of host and path."""
    def grams(mark: str, text: Column, size: int) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        return F.when(F.length(text) >= size, F.transform(
            F.sequence(F.lit(1), F.length(text) - (size - 1)),
            lambda i: F.pmod(F.xxhash64(F.lit(mark), text.substr(i, F.lit(size))), F.lit(SLOTS)).cast("int"),
        )).otherwise(F.array().cast("array<int>"))

    return F.array_distinct(F.concat(*[grams(m, t, n) for m, t in (("h", host), ("p", path)) for n in SIZES]))


def train(spark: SparkSession, labelled: list[tuple[str, int]], steps: int = 300, rate: float = 0.5,
          decay: float = 1e-3) -> tuple[list[float], float]:
    """Weights per slot and the intercept, by gradient descent on the small table."""
    rows = spark.createDataFrame(labelled, "url string, label int")
    rows = [(r["slots"], r["label"]) for r in
            rows.select(ngram_slots(*host_and_path(F.col("url"))).alias("slots"), "label").collect()]
    weights, intercept = [0.0] * SLOTS, 0.0
    for _ in range(steps):
        for slots, label in rows:
            scale = 1 / math.sqrt(len(slots) or 1)
            z = intercept + scale * sum(weights[s] for s in slots)
            step = rate * (label - 1 / (1 + math.exp(-z))) / len(rows)
            intercept += step
            for s in slots:
                weights[s] += scale * step * 10 - decay * rate * weights[s] / len(rows)
    return weights, intercept


def probability(slots: Column, weights: list[float], intercept: float) -> Column:
    table = F.from_json(F.lit("[" + ",".join(f"{w:.6g}" for w in weights) + "]"), "array<double>")
    total = F.aggregate(slots, F.lit(0.0), lambda z, s: z + F.get(table, s))
    z = F.lit(intercept) + total / F.sqrt(F.greatest(F.size(slots), F.lit(1)))
    return 1 / (1 + F.exp(-z))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str, str]] = RULES, labelled: list[tuple[str, int]] = LABELLED,
               threshold: float = 0.5) -> DataFrame:
    """Id, host, path, fitting rule, unwanted-probability and verdict per row."""
    weights, intercept = train(pages.sparkSession, labelled)
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    scored = parts.withColumns({
        "rule": rule, "by_rule": verdict,
        "unwanted": probability(ngram_slots(F.col("host"), F.col("path")), weights, intercept),
    })
    by_model = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "unwanted")
