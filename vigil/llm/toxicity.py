"""Toxicity score by boosted trees over dense features, calibrated.

Features are densities of insults, insults near a second-person pronoun,
capitals, punctuation, and disguised spellings (``1d1ot``, ``i.d.i.o.t``).
The lexicon is a seed list plus words that labelled toxic documents use far
more often than others. Two halves of the labelled rows learn words for each
other's features, so that no document is measured with words it taught. An
isotonic curve from held-out tree scores gives the probability.

Labels that cannot tell toxic from clean documents (none match, all are of one
class, or too few for a single split) teach nothing; the seed list's share of
the words gives the score then.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm import boosting
from vigil.llm.labelled_text import MAX_LABELLED, labelled_documents, scorer, training_set

#: Insults in English, German, French and Spanish.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb dumbass imbecile retard loser losers scum trash garbage clown "
    "pathetic worthless disgusting filthy jerk freak pig bitch bastard whore slut fuck fucking shit asshole "
    "idioten trottel dummkopf arschloch abschaum schwein widerlich connard connasse salope imbécile ordure "
    "débile abruti idiota imbécil estúpido estúpida basura escoria cabrón puta asqueroso".split())

#: Second-person pronouns of the same languages.
YOU = frozenset("you your u du dich dir dein ihr euch tu te toi ton vous votre ti tú tus usted vosotros".split())

#: Learned words are at most so many; each is in so many, and in such a share,
#: of the labelled toxic documents, and so many times likelier there.
MAX_LEARNED, MIN_DOCS, MIN_SHARE, LIFT = 5_000, 4, 0.01, 12.0
NEAR = 5

#: Without usable labels, one insult in so many words scores 1 - 1/e.
SEED_WORDS = 25

_WORD = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(r"(?<!\w)(?:\w[.*_-]){2,}\w(?!\w)")
_LEET = str.maketrans("013457@$", "oieastas")
_DISGUISED = re.compile(r"(?<![\w@$])[a-z]*[013457@$][a-z013457@$]*[a-z](?!\w)")


def densities(lexicon: frozenset[str], text: str) -> list[float]:
    """Features of one text; an empty text has zeros."""
    lower = text.lower()
    words = _WORD.findall(lower)
    n, size = len(words) or 1, len(text) or 1
    hits = [i for i, w in enumerate(words) if w in lexicon]
    near = sum(not YOU.isdisjoint(words[max(i - NEAR, 0):i + NEAR + 1]) for i in hits)
    plain = [re.sub(r"\W|_", "", w) for w in _SPACED.findall(lower)]
    plain += [w.translate(_LEET) for w in _DISGUISED.findall(lower)]
    hidden = sum(w in lexicon for w in plain)
    data = text.encode("utf-8", "surrogatepass")
    count = lambda chars: len(data) - len(data.translate(None, chars))
    return [
        (len(hits) + hidden) / n, math.log1p(len(hits) + hidden), len({words[i] for i in hits}),
        sum(words[i] in INSULTS for i in hits) / n, near / n, float(near > 0), hidden / n,
        count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ") / size, data.count(b"!") / n, data.count(b"?") / n,
        count(b"#*$%&|<>") / n, count(b".,;:") / n, math.log1p(n),
    ]


def learn_lexicon(labelled: DataFrame) -> frozenset[str]:
    """The seed list and the words typical of the toxic documents in ``labelled``."""
    totals = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    toxic, clean = totals["toxic"] or 0, totals["n"] - (totals["toxic"] or 0)
    words = (
        labelled.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
        .where(F.length("word").between(2, 40)).groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= max(MIN_DOCS, MIN_SHARE * toxic))
               & (F.col("toxic") * (clean + 1) > LIFT * (F.col("clean") + 0.5) * (toxic + 1)))
        .orderBy(F.desc("toxic"), "word").limit(MAX_LEARNED)
    )
    return INSULTS | {row["word"] for row in words.collect()}


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising curve through (score, label) by pooling neighbours that violate it.

    Each pool's value is its share of ones, smoothed by half a row of either class.
    """
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []  # ones, rows, lowest and highest score
    for s, y in zip(score[order], label[order], strict=True):
        pools.append([y, 1.0, s, s])
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2]
                                  or pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]):
            ones, rows, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + ones, pools[-1][1] + rows, pools[-1][2], high]
    points = [(edge, (ones + 0.5) / (rows + 1)) for ones, rows, low, high in pools for edge in (low, high)]
    x, y = np.array(points or [(0.0, 0.5)]).T
    return x, np.maximum.accumulate(y)


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Callable[[Column], Column]:
    """Train on labelled ``docs``; returns a column function text -> P(toxic).

    Without usable labels the score comes from the seed list; texts without insults have 0.
    """
    labelled = labelled_documents(docs, labels, "toxic", most)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    lexicons = [learn_lexicon(labelled.where(half == k)) for k in (0, 1)]
    sets = [training_set(labelled.where(half == k), partial(densities, lexicons[1 - k])) for k in (0, 1)]
    x, y = (np.concatenate(parts) for parts in zip(*sets, strict=True))
    trees = boosting.train(x, y, depth=3)
    if not np.isfinite(trees.cut).any():
        return scorer(partial(densities, INSULTS), lambda rows: -np.expm1(-SEED_WORDS * rows[:, 0]))
    fold = np.random.default_rng(0).integers(0, 4, len(y))
    held = np.zeros(len(y))
    for k in range(4):
        held[fold == k] = boosting.train(x[fold != k], y[fold != k], depth=3).margin(x[fold == k])
    curve = isotonic(held, y)
    measure = partial(densities, lexicons[0] | lexicons[1])
    return scorer(measure, lambda rows: np.interp(trees.margin(rows), *curve))
