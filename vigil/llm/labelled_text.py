"""Training data and scoring columns for classifiers of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from vigil.llm.tables import keep

#: About this many labelled documents train a classifier at most; a larger
#: table is thinned evenly by a hash of the id. Scores cover every document.
MAX_LABELLED = 20_000

Features = Callable[[str], list[float]]


def labelled_documents(docs: DataFrame, labels: DataFrame, target: str, most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``text`` and 0/1 ``label`` of about ``most`` labelled rows at most.

    Null labels are left out; an id labelled more than once counts as 1 if any
    of its labels is.
    """
    known = labels.where(F.col(target).isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(target).cast("double")).alias("label"))
    share = most / max(known.count(), most)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The chosen rows are about ``most`` pairs of numbers, so they can be sent to every task.
    return keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-documents")


def training_set(labelled: DataFrame, features: Features) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels; computed where the texts are, only numbers reach the driver."""
    schema = StructType([StructField("x", ArrayType(DoubleType())), StructField("y", DoubleType())])

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t or "") for t in batch["text"]], "y": batch["label"]})

    found = labelled.select("text", "label").mapInPandas(compute, schema).toPandas()
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, len(features("")))
    # A fixed order makes training repeatable, whatever order the tasks end in.
    order = np.lexsort([*x.T, found["y"]]) if len(x) else []
    return x[order], found["y"].to_numpy(dtype=float)[order]


def scorer(features: Features, score: Callable[[np.ndarray], np.ndarray]) -> Callable[[Column], Column]:
    """A column function that scores texts in Arrow batches; null counts as empty."""
    width = len(features(""))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        x = np.array([features(t or "") for t in texts], dtype=float).reshape(-1, width)
        return pd.Series(score(x))

    return scored
