"""Quality score of documents by boosted trees over text statistics.

Whole texts are measured: word and line shapes, repetition, case, digits,
punctuation and symbols. Neither language nor source is an input.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from vigil.llm import boosting
from vigil.llm.labelled_text import MAX_LABELLED, labelled_documents, scorer, training_set

_SYMBOLS = b"#*$%&|<>{}[]\\^~=_"
_MARKS = b"!?"
_STOPS = b".,;:"


def statistics(text: str) -> list[float]:
    """Features of one text; an empty text has zeros."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = len(words) or 1, len(data) or 1
    count = lambda chars: len(data) - len(data.translate(None, chars))
    distinct = set(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    follows = sum(a == b for a, b in zip(words, words[1:]))
    pairs = len(set(zip(words, words[1:]))) / max(len(words) - 1, 1)
    upper = count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    marks, stops = count(_MARKS), count(_STOPS)
    return [
        math.log1p(len(words)), sum(map(len, words)) / n, max(map(len, words), default=0) / 10,
        len(distinct) / n, len(distinct) / math.sqrt(n), pairs, follows / n,
        len(lines) / n, 1 - len(set(lines)) / (len(lines) or 1),
        max(map(len, lines), default=0) / size,
        upper / size, sum(map(bytes.isupper, words)) / n, sum(map(bytes.istitle, words)) / n,
        count(b"0123456789") / size, count(_SYMBOLS) / n, data.count(b"|") / n,
        marks / n, data.count(b"!!") / n, stops / n, count(b"\"'()-") / n,
        sum(map(bytes.isalpha, words)) / n,
    ]


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Callable[[Column], Column]:
    """Train on labelled ``docs``; returns a column function text -> P(good)."""
    labelled = labelled_documents(docs, labels, "quality", most)
    trees = boosting.train(*training_set(labelled, statistics))
    return scorer(statistics, trees.probability)
