"""Buyer scores: accuracy against a plain ranking, and no look beyond the cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from datasets import data_root
from vigil import session
from vigil.functions.common import instant
from vigil.operators.buyers import score_buyers
from vigil.plans.jobs import BUYERS_CUT
from vigil.sources.tables import read_table


def chance(scores, bought):
    """Probability that a random buyer scores above a random other user; ties count half."""
    yes = [s for s, b in zip(scores, bought, strict=True) if b]
    no = [s for s, b in zip(scores, bought, strict=True) if not b]
    return sum((y > n) + (y == n) / 2 for y in yes for n in no) / (len(yes) * len(no))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_scores_rank_better_than_recent_activity(spark, folder):
    session.prepare(spark)
    events = read_table(spark, os.path.join(data_root(), folder), "event_log")
    known = events.where(F.col("ingested_at") < instant(BUYERS_CUT))
    recent = F.count_if(F.col("ingested_at") >= instant(BUYERS_CUT) - F.expr("INTERVAL 7 DAYS"))
    activity = {r[0]: r[1] for r in known.where("user_id is not null").groupBy("user_id").agg(recent).collect()}
    rows = score_buyers(events, BUYERS_CUT).collect()
    assert {r.user_id for r in rows} == set(activity) and len(rows) == len(activity)
    bought = [r.bought for r in rows]
    assert 0 < sum(bought) < len(rows)
    assert chance([r.score for r in rows], bought) >= chance([activity[r.user_id] for r in rows], bought) - 0.01
    assert abs(sum(r.score for r in rows) / len(rows) - sum(bought) / len(rows)) <= 0.05


def test_later_events_change_no_score(spark, odd):
    session.prepare(spark)
    events = read_table(spark, odd, "event_log")
    known = events.where(F.col("ingested_at") < instant(BUYERS_CUT))
    scores = lambda table: {r.user_id: r.score for r in score_buyers(table, BUYERS_CUT).collect()}
    assert scores(known.repartition(5)) == pytest.approx(scores(events), abs=1e-4)


def test_without_history_everyone_scores_alike(spark):
    schema = "event_id string, event_type string, event_time timestamp, user_id string, ingested_at timestamp"
    empty = spark.createDataFrame([], schema)
    session.prepare(spark)
    assert score_buyers(empty, BUYERS_CUT).count() == 0
    row = ("e", "PRODUCT_VIEWED", BUYERS_CUT.replace(day=21), "u", BUYERS_CUT.replace(day=21))
    assert [r.bought for r in score_buyers(spark.createDataFrame([row], schema), BUYERS_CUT).collect()] == [False]
