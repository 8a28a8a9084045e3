"""Check decoding, failure grouping and incident building against brute-force loops."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

import bruteforce as ref
from datasets import data_root
from vigil.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = os.path.join(data_root(), request.param)
    checks = ref.decode_checks(ref.rows(d, "check_messages"))
    return d, checks, ref.group_failures(checks)


def _key(r):
    return (r["table_name"], r["check_type"], r["group_no"])


def test_decode_check_messages(spark, case):
    d, checks, _ = case
    got = {(r.topic_partition, r.msg_offset): r.asDict() for r in jobs.decode_check_messages(spark, d).collect()}
    assert len(got) == len(checks)
    for c in checks:
        g = got[(c["topic_partition"], c["msg_offset"])]
        assert g["check_id"] == c["check_id"]
        assert g["table_name"] == c["table_name"]
        assert ref.naive(g["check_time"]) == c["check_time"]
        for f in ("threshold", "actual_value"):
            a, e = g[f], c[f]
            if isinstance(e, float) and math.isnan(e):
                assert math.isnan(a)
            else:
                assert a == e
        assert (json.loads(g["details_json"]) if g["details_json"] is not None else None) == c["details"]


def test_group_failures(spark, case):
    d, _, groups = case
    got = {_key(r.asDict()): r.asDict() for r in jobs.group_failures(spark, d).collect()}
    assert set(got) == {_key(g) for g in groups}
    for g in groups:
        r = got[_key(g)]
        assert r["check_ids"] == [c["check_id"] for c in g["checks"]]
        assert ref.naive(r["first_check_time"]) == g["checks"][0]["check_time"]
        assert ref.naive(r["last_check_time"]) == g["checks"][-1]["check_time"]


def test_build_incidents(spark, case):
    d, _, groups = case
    got = {_key(r.asDict()): r.asDict() for r in jobs.build_incidents(spark, d).collect()}
    assert set(got) == {_key(g) for g in groups}
    ids = [r["incident_id"] for r in got.values()]
    assert len(set(ids)) == len(ids)
    for g in groups:
        r = got[_key(g)]
        label = ref.classification(g["checks"][0]["check_type"])
        assert r["classification"] == label
        assert r["severity"] == ref.severity(g["checks"])
        assert r["affected_components"] == ref.components(g["checks"])
        assert r["status"] == "OPEN" and r["resolved_at"] is None
        assert ref.naive(r["detected_at"]) == g["checks"][-1]["check_time"]
        meta = json.loads(r["metadata_json"])
        assert meta["check_count"] == 3 and meta["ai_provider"] == "rules"
        assert r["root_cause_explanation"]
        if label != "UNKNOWN_DATA_ISSUE" and g["table_name"] is not None:
            assert g["table_name"] in r["root_cause_explanation"]
        assert len(r["recommended_remediations"]) == (2 if label == "UNKNOWN_DATA_ISSUE" else 3)


def test_detect_incidents_rerun_gives_same_ids(spark, case):
    d, _, _ = case
    first = {r.incident_id for r in jobs.detect_incidents(spark, d).collect()}
    second = {r.incident_id for r in jobs.detect_incidents(spark, d).collect()}
    assert first == second


def test_checks_daily_summary_sums_to_decoded(spark, case):
    d, checks, _ = case
    rows = jobs.checks_daily_summary(spark, d).collect()
    assert sum(r.check_count for r in rows) == len(checks)


def test_published_alerts_decode_back(spark, sf001):
    from vigil.operators.incidents import decode_checks

    alerts = {r.check_id: r.asDict() for r in jobs.quality_monitoring_run(spark, sf001).collect()}
    messages = jobs.publish_quality_alerts(spark, sf001)
    decoded = decode_checks(
        messages.select(
            F.lit(0).alias("topic_partition"),
            F.monotonically_increasing_id().alias("msg_offset"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("arrived_at"),
        )
    ).collect()
    assert len(decoded) == len(alerts) > 0
    for d in decoded:
        a = alerts[d.check_id]
        assert (d.table_name, d.check_type, d.status) == (a["table_name"], a["check_type"], a["status"])
        assert json.loads(d.details_json) == json.loads(a["details_json"])
        assert d.actual_value == a["actual_value"] or (d.actual_value is None and a["actual_value"] is None)
