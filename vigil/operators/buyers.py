"""Who is likely to order in the coming week.

The model learns from earlier weeks: what was known of each user before the
week began, and whether they ordered in it. The same features as of the cut
then give the scores. Nothing ingested from the cut on reaches a score.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.common import instant

TRAINING_WEEKS = 4
WEEK = 7
_DAY_US = 86_400_000_000
FEATURES = ["events_week", "events_month", "events_ever", "orders_week", "orders_month", "orders_ever", "days_silent"]


def _days_before(cut: dt.datetime, column: str) -> Column:
    """Whole days between a time before the cut and the cut; the last 24 hours are day 0."""
    return F.floor((F.unix_micros(instant(cut)) - F.unix_micros(column) - 1) / _DAY_US)


def user_days(known: DataFrame, cut: dt.datetime) -> DataFrame:
    """Events and orders per user and day of ingestion, and the weeks of those orders."""
    ordered = F.col("event_type") == "ORDER_PLACED"
    week = F.floor(_days_before(cut, "event_time") / WEEK)
    return known.groupBy("user_id", _days_before(cut, "ingested_at").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(ordered).alias("orders"),
        F.collect_set(F.when(ordered & week.between(0, TRAINING_WEEKS - 1), week)).alias("order_weeks"))


def features(days: DataFrame) -> DataFrame:
    """One row per user and number of weeks before the cut, for users known by then.

    ``ordered`` tells whether the user ordered in the week that follows.
    """
    back = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_WEEKS))).alias("weeks"))
    age = F.col("day") - F.col("weeks") * WEEK
    total = lambda c, limit=None: F.sum(F.when((age >= 0) & (age < limit if limit else F.lit(True)), F.col(c)).otherwise(0))
    month = 4 * WEEK
    rows = back.groupBy("user_id", "weeks").agg(
        *[F.log1p(total(c, limit)).alias(f"{name}_{span}") for c, name in (("n", "events"), ("orders", "orders"))
          for span, limit in (("week", WEEK), ("month", month), ("ever", None))],
        F.log1p(F.min(F.when(age >= 0, age))).alias("days_silent"),
        F.max(F.array_contains("order_weeks", F.col("weeks") - 1)).cast("double").alias("ordered"))
    return rows.where("days_silent is not null")


def score_buyers(events: DataFrame, cut: dt.datetime) -> DataFrame:
    """``user_id``, ``score`` and ``bought`` of every user known before ``cut``.

    ``score`` estimates the probability of an order in the seven days from the cut
    on; ``bought`` tells whether the table has one by now.
    """
    known = events.where((F.col("ingested_at") < instant(cut)) & F.col("user_id").isNotNull())
    rows = features(user_days(known, cut)).checkpoint()
    past = rows.where("weeks > 0")
    count, orders = past.agg(F.count("*"), F.coalesce(F.sum("ordered"), F.lit(0.0))).first()
    if 0 < orders < count:
        table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)
        model = LogisticRegression(labelCol="ordered", regParam=1e-4, maxIter=50).fit(table)
        # Rounded, so that the order in which partial sums arrive doesn't show.
        weights = [round(w, 5) for w in model.coefficients]
        line = reduce(add, [F.col(f) * w for f, w in zip(FEATURES, weights, strict=True)], F.lit(round(model.intercept, 5)))
        score = 1 / (1 + F.exp(-line))
    else:
        score = F.lit((orders + 0.5) / (count + 1))
    week = (F.col("event_time") >= instant(cut)) & (F.col("event_time") < instant(cut + dt.timedelta(days=WEEK)))
    buyers = events.where((F.col("event_type") == "ORDER_PLACED") & week).select("user_id").distinct()
    return rows.where("weeks = 0").select("user_id", score.alias("score")).join(
        buyers.withColumn("_bought", F.lit(True)), "user_id", "left").select(
        "user_id", "score", F.col("_bought").isNotNull().alias("bought"))
