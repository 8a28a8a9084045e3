"""Incident store and model-reply jobs against brute-force loops."""

from __future__ import annotations

import json
import os

import pytest

import bruteforce as ref
from datasets import data_root
from vigil.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_flatten_incidents(spark, data_dir):
    decoded = ref.decode_incidents(ref.rows(data_dir, "incident_messages"))
    got = {(r.topic_partition, r.msg_offset): r.asDict() for r in jobs.flatten_incidents(spark, data_dir).collect()}
    assert len(got) == len(decoded)
    for m in decoded:
        g = got[(m["topic_partition"], m["msg_offset"])]
        d = m["doc"]
        assert g["affected_components"] == ref.joined(d.get("affected_components"), ",")
        assert g["recommended_remediations"] == ref.joined(d.get("recommended_remediations"), ";")
        assert json.loads(g["metadata"]) == (d.get("metadata") if d.get("metadata") is not None else {})


def test_store_incidents(spark, data_dir):
    store = ref.rows(data_dir, "incident_store")
    decoded = ref.decode_incidents(ref.rows(data_dir, "incident_messages"))
    expected = ref.store_incidents(store, decoded)
    got = {r.incident_id: r.asDict() for r in jobs.store_incidents(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for iid, e in expected.items():
        g = got[iid]
        for f in ("severity", "status", "classification", "root_cause_explanation",
                  "affected_components", "recommended_remediations", "resolution_notes"):
            assert g[f] == e[f], (iid, f)
        assert ref.naive(g["detected_at"]) == ref.naive(e["detected_at"])
        assert ref.naive(g["resolved_at"]) == ref.naive(e["resolved_at"])
        if e["metadata"] is None:
            assert g["metadata"] is None
        else:
            assert json.loads(g["metadata"]) == json.loads(e["metadata"])
        assert g["created_at"] is not None and g["updated_at"] is not None


def test_extract_clean_and_parse_replies(spark, data_dir):
    replies = ref.rows(data_dir, "model_replies")
    texts = {r["reply_id"]: ref.reply_text(r["response_json"]) for r in replies}
    got = {r.reply_id: r.reply_text for r in jobs.extract_completions(spark, data_dir).collect()}
    assert got == texts
    kinds = {r["reply_id"]: r["call_kind"] for r in replies}
    labels = {r.reply_id: r.label for r in jobs.clean_classifications(spark, data_dir).collect()}
    expected = {
        k: ref.clean_label(t)
        for k, t in texts.items()
        if kinds[k] == "classification" and t is not None and t.strip(ref.WS) != ""
    }
    assert labels == expected
    steps = {r.reply_id: r.steps for r in jobs.parse_remediations(spark, data_dir).collect()}
    expected_steps = {
        k: ref.parse_steps(t) for k, t in texts.items() if kinds[k] == "remediation" and t is not None
    }
    assert steps == expected_steps


def test_incident_reopen_rate(spark, data_dir):
    decoded = ref.decode_incidents(ref.rows(data_dir, "incident_messages"))
    last_reopen = {}
    for m in decoded:
        if m["doc"].get("status") in ("OPEN", "INVESTIGATING"):
            iid = m["doc"]["incident_id"]
            at = ref.naive(m["arrived_at"])
            last_reopen[iid] = max(last_reopen.get(iid, at), at)
    expected = {}
    for r in ref.rows(data_dir, "incident_store"):
        if r["status"] != "RESOLVED":
            continue
        n, k = expected.get(r["classification"], (0, 0))
        at = last_reopen.get(r["incident_id"])
        hit = at is not None and (r["resolved_at"] is None or at > ref.naive(r["resolved_at"]))
        expected[r["classification"]] = (n + 1, k + hit)
    got = {
        r.classification: (r.resolved_count, r.reopened_count)
        for r in jobs.incident_reopen_rate(spark, data_dir).collect()
    }
    assert got == expected
