"""A local text classifier of incidents, a stand-in for model calls.

Predicts an incident's classification from its likely-cause text and its
components with a Spark ML pipeline (tokenize, hashed term frequencies,
IDF, multinomial naive Bayes). Naive Bayes fits in one aggregation pass
over the term counts, so training cost grows with the data, not with
optimiser iterations. Training and scoring are distributed; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def incident_text(incidents: DataFrame) -> DataFrame:
    """Incidents with a ``text`` column: cause plus components."""
    return incidents.withColumn(
        "text",
        F.concat_ws(
            " ",
            F.coalesce(F.col("root_cause_explanation"), F.lit("")),
            F.regexp_replace(F.coalesce(F.col("affected_components"), F.lit("")), ",", " "),
        ),
    )


def train_classifier(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit the pipeline on incidents with a non-null ``classification``.

    The label indexer serves training only: the returned model scores every
    incident, also those without a label or with one that training never saw.
    """
    indexer = StringIndexer(inputCol="classification", outputCol="label", handleInvalid="error")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^0-9A-Za-z_]+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(modelType="multinomial", smoothing=1.0),
        ]
    )
    model = pipeline.fit(labelled)
    labels = model.stages[0].labels
    return PipelineModel(
        stages=[*model.stages[1:], IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)]
    )


def classify_with_holdout(incidents: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Train on a random split of the labelled incidents and score all of them.

    Returns every incident with ``split`` (train or test), the stored
    ``classification`` and the ``predicted`` one; accuracy on the test rows
    measures the classifier.
    """
    text = incident_text(incidents)
    labelled = text.filter(F.col("classification").isNotNull())
    train, _ = labelled.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    train = train.select("incident_id").withColumn("_train", F.lit(True))
    model = train_classifier(labelled.join(train, "incident_id", "left_semi"))
    scored = model.transform(text.withColumn("classification_in", F.col("classification")))
    return scored.join(train, "incident_id", "left").select(
        "incident_id",
        F.when(F.col("_train"), F.lit("train"))
        .when(F.col("classification_in").isNotNull(), F.lit("test"))
        .otherwise(F.lit("unlabelled"))
        .alias("split"),
        F.col("classification_in").alias("classification"),
        "predicted",
        (F.col("predicted") == F.col("classification_in")).alias("correct"),
    )
