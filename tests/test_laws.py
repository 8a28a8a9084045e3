"""Laws: retention horizons nest; results do not depend on input partitioning."""

from __future__ import annotations

import os

import pytest

from datasets import data_root
from vigil.operators import incidents, ingest, metrics
from vigil.plans import jobs
from vigil.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_horizons_nest(spark, folder):
    d = os.path.join(data_root(), folder)
    for r in jobs.user_retention_backfill(spark, d).collect():
        assert r.day_1_active <= r.day_7_active <= r.day_30_active <= r.user_count


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_results_do_not_depend_on_partitioning(spark, odd, parts):
    events = read_table(spark, odd, "event_log")
    checks = read_table(spark, odd, "check_messages")
    messages = read_table(spark, odd, "event_messages")
    base = {
        "revenue": _rows(metrics.daily_revenue(events)),
        "retention": _rows(metrics.user_retention(events)),
        "groups": _rows(incidents.group_failures(incidents.decode_checks(checks)).drop("checks")),
        "outcomes": _rows(ingest.mark_outcomes(messages, events).select("topic_partition", "msg_offset", "outcome")),
    }
    again = {
        "revenue": _rows(metrics.daily_revenue(events.repartition(parts))),
        "retention": _rows(metrics.user_retention(events.repartition(parts))),
        "groups": _rows(
            incidents.group_failures(incidents.decode_checks(checks.repartition(parts))).drop("checks")
        ),
        "outcomes": _rows(
            ingest.mark_outcomes(messages.repartition(parts), events.repartition(parts)).select(
                "topic_partition", "msg_offset", "outcome"
            )
        ),
    }
    assert again == base
