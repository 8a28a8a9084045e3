"""Remaining jobs: checked against plain computations, error bounds and laws."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce as ref
from compare import duck
from datasets import data_root
from vigil.operators import enrich, incidents
from vigil.oracles import ORACLE_SQL
from vigil.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_row_count_trend_anomalies(spark, folder):
    d = _dir(folder)
    snaps = pd.DataFrame(ref.rows(d, "count_snapshots")).dropna(subset=["row_count"]).drop_duplicates()
    origin = pd.Timestamp("2026-10-01", tz="UTC")
    expected = set()
    for table, g in snaps.groupby("table_name"):
        if len(g) < 3:
            continue
        t = (g["observed_at"] - origin).dt.total_seconds().to_numpy() / 86400.0
        y = g["row_count"].to_numpy(dtype=float)
        b = np.cov(t, y, bias=True)[0, 1] / np.var(t) if np.var(t) > 0 else 0.0
        a = y.mean() - b * t.mean()
        res = y - (a + b * t)
        s = res.std()
        for ts, count, r in zip(g["observed_at"], g["row_count"], res):
            if s > 0 and abs(r) > 3 * s:
                expected.add((table, ref.naive(ts.to_pydatetime()), int(count)))
    got = {
        (r.table_name, ref.naive(r.observed_at), r.row_count)
        for r in jobs.row_count_trend_anomalies(spark, d).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_events_to_incidents(spark, folder):
    d = _dir(folder)
    history = duck(d, ORACLE_SQL["null_rate_history"])
    failed = sorted(
        (h for h in history if h["status"] == "FAILED"), key=lambda h: (h["evaluated_at"], h["column_name"])
    )
    groups = [failed[i:i + 3] for i in range(0, len(failed) - len(failed) % 3, 3)]
    got = {r.group_no: r.asDict() for r in jobs.events_to_incidents(spark, d).collect()}
    assert set(got) == set(range(1, len(groups) + 1))
    for n, g in enumerate(groups, start=1):
        r = got[n]
        assert r["severity"] == ("CRITICAL" if any(c["actual_value"] > 50 for c in g) else "HIGH")
        assert ref.naive(r["first_check_time"]) == ref.naive(g[0]["evaluated_at"])
        assert ref.naive(r["detected_at"]) == ref.naive(g[-1]["evaluated_at"])
        assert r["columns"] == sorted({c["column_name"] for c in g})
        assert r["classification"] == "DATA_QUALITY_DEGRADATION" and r["status"] == "OPEN"


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_row_counts(spark, folder):
    d = _dir(folder)
    got = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, d).collect()}
    assert got == {
        "raw_events": len(ref.rows(d, "event_log")),
        "analytics_daily_revenue": len(duck(d, ORACLE_SQL["daily_revenue"])),
        "analytics_user_funnel": len(duck(d, ORACLE_SQL["user_funnel"])),
        "analytics_user_retention": len(duck(d, ORACLE_SQL["user_retention"])),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_daily_active_users_within_five_percent(spark, folder):
    d = _dir(folder)
    exact = defaultdict(set)
    for e in ref.rows(d, "event_log"):
        day = ref.naive(e["event_time"]).date()
        exact[day]
        if e["user_id"] is not None:
            exact[day].add(e["user_id"])
    got = {r.event_date: r.active_users for r in jobs.approx_daily_active_users(spark, d).collect()}
    assert set(got) == set(exact)
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.05 * len(users)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_percentiles_rank_error(spark, folder):
    d = _dir(folder)
    amounts = defaultdict(list)
    sql = ORACLE_SQL["daily_revenue"].split("), days AS")[0] + ") SELECT date, amount FROM amounts"
    for r in duck(d, sql):
        if r["amount"] is not None:
            amounts[r["date"]].append(float(r["amount"]))
    got = {r.date: r for r in jobs.approx_order_amount_percentiles(spark, d).collect()}
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_users(spark, folder):
    d = _dir(folder)
    counts = Counter(e["user_id"] for e in ref.rows(d, "event_log") if e["user_id"] is not None)
    got = {r.user_id: r.event_count for r in jobs.approx_heavy_users(spark, d).collect()}
    assert len(got) == min(20, len(counts))
    for user, n in got.items():
        assert n == counts[user]
    twentieth = sorted(counts.values(), reverse=True)[len(got) - 1]
    assert all(u in got for u, n in counts.items() if n > twentieth)


def test_refresh_daily_metrics_matches_combined_events(spark, sf001):
    got = {r.date: r.asDict() for r in jobs.refresh_daily_metrics(spark, sf001).collect()}
    inserted = jobs.ingest_event_messages(spark, sf001)
    combined = spark.read.parquet(os.path.join(sf001, "event_log.parquet")).unionByName(inserted)
    touched = {r.date for r in inserted.select(F.to_date("event_time").alias("date")).distinct().collect()}
    assert set(got) == touched
    from vigil.operators.metrics import daily_revenue, user_funnel

    revenue = {r.date: r.asDict() for r in daily_revenue(combined).collect()}
    funnel = {r.date: r.asDict() for r in user_funnel(combined).collect()}
    for day, row in got.items():
        if day in revenue:
            assert row["total_revenue"] == revenue[day]["total_revenue"]
            assert row["order_count"] == revenue[day]["order_count"]
        else:
            assert row["total_revenue"] is None
        assert row["users_created"] == funnel[day]["users_created"]
        assert row["conversion_rate"] == funnel[day]["conversion_rate"]


def test_upsert_metrics_keeps_created_and_never_deletes(spark):
    from vigil.operators.metrics import upsert_metrics

    t0 = F.lit(dt.datetime(2027, 1, 1)).cast("timestamp")
    t1 = F.lit(dt.datetime(2027, 1, 2)).cast("timestamp")
    first = spark.createDataFrame([(dt.date(2026, 12, 1), 1), (dt.date(2026, 12, 2), 2)], "date date, v int")
    base = upsert_metrics(None, first, "date", t0)
    again = spark.createDataFrame([(dt.date(2026, 12, 2), 5), (dt.date(2026, 12, 3), 7)], "date date, v int")
    out = {r.date: r for r in upsert_metrics(base, again, "date", t1).collect()}
    assert out[dt.date(2026, 12, 1)].v == 1 and out[dt.date(2026, 12, 1)].updated_at == dt.datetime(2027, 1, 1)
    assert out[dt.date(2026, 12, 2)].v == 5 and out[dt.date(2026, 12, 2)].created_at == dt.datetime(2027, 1, 1)
    assert out[dt.date(2026, 12, 2)].updated_at == dt.datetime(2027, 1, 2)
    assert out[dt.date(2026, 12, 3)].created_at == dt.datetime(2027, 1, 2)
    same = {r.date: r for r in upsert_metrics(base, first, "date", t1).collect()}
    assert all(r.updated_at == dt.datetime(2027, 1, 2) for r in same.values())


def test_write_event_partitions_keeps_every_row(spark, sf001):
    out = jobs.write_event_partitions(spark, sf001)
    log = spark.read.parquet(os.path.join(sf001, "event_log.parquet"))
    assert out.count() == log.count()
    assert out.select("event_id").subtract(log.select("event_id")).count() == 0
    assert out.filter(F.col("event_date") != F.to_date("event_time")).count() == 0


def _groups(spark, d):
    return incidents.group_failures(incidents.decode_checks(spark.read.parquet(os.path.join(d, "check_messages.parquet"))))


def test_model_calls_fall_back_per_field_and_build_on_each_other(spark, sf0001):
    """A made-up service that fails on one incident's cause and answers the rest."""
    store = spark.read.parquet(os.path.join(sf0001, "incident_store.parquet")).orderBy("incident_id").limit(20).coalesce(1)
    store = store.withColumn("affected_components", F.concat(F.col("incident_id"), F.lit(",NULL_RATE")))
    stored = {r.incident_id: r for r in store.collect()}
    bad = min(stored)

    def service(kind, prompts):
        if kind == "root_cause" and any(bad in p for p in prompts):
            raise RuntimeError("timeout")
        content = {
            "classification": "Category: schema_compatibility_issue",
            "root_cause": " A producer changed its schema. ",
            "remediation": "1. Pin the producer schema version\n2) Replay the failed partitions",
        }[kind]
        return [json.dumps({"choices": [{"message": {"content": content}}]})] * len(prompts)

    out = enrich.enrich_incidents(store, enrich.live_answers("model_x", service)).collect()
    assert len(out) == len(stored) == 20
    for r in out:
        failed = r.incident_id == bad
        assert r.provider == "model_x"
        assert r.classification == "SCHEMA_COMPATIBILITY_ISSUE" and r.classification in r.cause_prompt
        assert r.model_cause == (None if failed else "A producer changed its schema.")
        assert r.root_cause_explanation == (stored[bad].root_cause_explanation if failed else r.model_cause)
        assert r.classification in r.steps_prompt and r.root_cause_explanation in r.steps_prompt
        assert r.recommended_remediations == r.model_steps == [
            "Pin the producer schema version", "Replay the failed partitions"]


def test_classifier_beats_majority_on_held_out_rows(spark, sf001):
    scored = jobs.train_incident_classifier(spark, sf001)
    rows = scored.collect()
    assert len(rows) == len(ref.rows(sf001, "incident_store"))
    test = [r for r in rows if r.split == "test"]
    assert test
    accuracy = sum(r.correct for r in test) / len(test)
    majority = Counter(r.classification for r in rows if r.split == "train").most_common(1)[0][1]
    share = majority / sum(1 for r in rows if r.split == "train")
    assert accuracy > share


def test_nightly_round_counts_match_its_steps(spark, sf001):
    steps = {r.step: r.row_count for r in jobs.nightly_batch_run(spark, sf001).collect()}
    assert steps["events_inserted"] == jobs.ingest_event_messages(spark, sf001).count()
    assert steps["dead_letters"] == jobs.event_dead_letters(spark, sf001).count()
    assert steps["incidents_detected"] == jobs.build_incidents(spark, sf001).count()
    found = {r.incident_id for r in jobs.build_incidents(spark, sf001).collect()}
    stored = {r.incident_id for r in jobs.store_incidents(spark, sf001).collect()}
    assert steps["incidents_stored"] == len(stored | found)
    assert steps["quality_alerts"] == jobs.quality_monitoring_run(spark, sf001).count()
    assert steps["metric_dates_refreshed"] == jobs.refresh_daily_metrics(spark, sf001).count()


def test_recorded_replies_fill_the_fields_of_stored_incidents(spark, sf001):
    stored = {r["incident_id"]: r for r in ref.rows(sf001, "incident_store")}
    spoke = defaultdict(set)
    for r in ref.rows(sf001, "model_replies"):
        spoke[r["incident_id"]].add(r["provider"])
    out = jobs.enrich_incidents_with_models(spark, sf001).collect()
    assert {r.incident_id for r in out} == set(stored) and len(out) == len(stored)
    assert sum(r.model_cause is not None for r in out) > 0 and sum(r.model_steps is not None for r in out) > 0
    for r in out:
        assert r.provider == min(spoke[r.incident_id], default="rules")
        assert r.classification and r.root_cause_explanation and r.recommended_remediations
        if r.provider == "rules":
            assert r.classification == (stored[r.incident_id]["classification"] or r.classification)
            assert r.model_cause is None and r.model_steps is None
