"""Plan shapes: pushed filters, pruned scans, no cartesian products, no Python rows."""

from __future__ import annotations

import pytest

from vigil.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"nightly_batch_run", "train_incident_classifier"}
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_python_rows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("null_rates", "GreaterThan(ingested_at"),
        ("schema_drift", "GreaterThan(ingested_at"),
        ("null_rate_history", "GreaterThan(ingested_at"),
        ("user_retention", "GreaterThanOrEqual(event_time"),
        ("daily_revenue", "EqualTo(event_type,ORDER_PLACED)"),
        ("similar_incidents", "EqualTo(classification,DATA_QUALITY_DEGRADATION)"),
    ],
)
def test_filters_reach_the_scan(spark, sf0001, name, pushed):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert pushed in plan


def test_daily_revenue_reads_only_its_columns(spark, sf0001):
    plan = _plan(jobs.daily_revenue(spark, sf0001))
    assert "ReadSchema: struct<event_type:string,event_time:timestamp,properties_json:string>" in plan


def test_top_k_per_class_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.similar_incidents_all_classes(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_touched_days_become_scan_ranges(spark, sf0001):
    import datetime as dt

    from vigil.operators.metrics import daily_revenue, within_dates
    from vigil.sources.tables import read_table

    days = spark.createDataFrame([(dt.date(2026, 12, 1),), (dt.date(2026, 12, 2),), (dt.date(2026, 12, 9),)], "date date")
    events = read_table(spark, sf0001, "event_log")
    plan = _plan(daily_revenue(events.filter(within_dates(days))))
    assert "GreaterThanOrEqual(event_time,2026-12-01 00:00:00.0)" in plan
    assert "Join" not in plan
