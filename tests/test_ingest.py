"""Ingestion jobs against brute-force loops, plus their laws."""

from __future__ import annotations

import json
import os

import pytest

import bruteforce as ref
from datasets import data_root
from vigil.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    return os.path.join(data_root(), folder)


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = _dir(request.param)
    messages = ref.rows(d, "event_messages")
    event_log = ref.rows(d, "event_log")
    return d, messages, ref.event_outcomes(messages, event_log)


def _by_pos(rows):
    return {(r["topic_partition"], r["msg_offset"]): r for r in rows}


def test_parse_events(spark, case):
    d, messages, outcomes = case
    got = _by_pos([r.asDict() for r in jobs.parse_events(spark, d).collect()])
    assert len(got) == len(messages)
    for o in outcomes:
        g = got[(o["topic_partition"], o["msg_offset"])]
        assert g["parsed"] == o["parsed"], o["msg_value"]
        if o["parsed"]:
            f = o["fields"]
            assert g["event_id"] == f["event_id"]
            assert g["event_type"] == f["event_type"]
            assert g["user_id"] == f["user_id"]
            assert g["schema_version"] == f["schema_version"]
            assert ref.naive(g["event_time"]) == f["event_time"], o["msg_value"]
            props = None if g["properties_json"] is None else json.loads(g["properties_json"])
            assert props == f["properties"]
        else:
            assert g["event_id"] is None and g["properties_json"] is None


def test_validate_events(spark, case):
    d, _, outcomes = case
    got = _by_pos([r.asDict() for r in jobs.validate_events(spark, d).collect()])
    for o in outcomes:
        g = got[(o["topic_partition"], o["msg_offset"])]
        assert g["valid"] == o["valid"]
        if o["valid"]:
            assert g["reason"] is None
        elif o["parsed"]:
            assert g["reason"] == "Missing required fields"
        else:
            assert g["reason"]


def test_normalize_events(spark, case):
    d, _, outcomes = case
    got = _by_pos([r.asDict() for r in jobs.normalize_events(spark, d).collect()])
    valid = [o for o in outcomes if o["valid"]]
    assert len(got) == len(valid)
    for o in valid:
        g = got[(o["topic_partition"], o["msg_offset"])]
        f = o["fields"]
        assert g["schema_version"] == (f["schema_version"] if f["schema_version"] is not None else "1.0")
        assert json.loads(g["properties_json"]) == (f["properties"] if f["properties"] is not None else {})
        assert g["message_key"] == o["msg_key"]
        assert ref.naive(g["ingested_at"]) >= ref.naive(o["arrived_at"])


def test_dedup_messages(spark, case):
    d, _, outcomes = case
    got = {(r.topic_partition, r.msg_offset) for r in jobs.dedup_messages(spark, d).collect()}
    expected = {(o["topic_partition"], o["msg_offset"]) for o in outcomes if not o["dropped"]}
    assert got == expected


def test_ingest_event_messages(spark, case):
    d, _, outcomes = case
    got = {r.event_id: r.asDict() for r in jobs.ingest_event_messages(spark, d).collect()}
    expected = {o["fields"]["event_id"]: o for o in outcomes if o["outcome"] == "inserted"}
    assert set(got) == set(expected)
    for eid, o in expected.items():
        assert got[eid]["message_key"] == o["msg_key"]
        assert ref.naive(got[eid]["event_time"]) == o["fields"]["event_time"]


def test_event_dead_letters(spark, case):
    d, _, outcomes = case
    got = _by_pos([r.asDict() for r in jobs.event_dead_letters(spark, d).collect()])
    expected = _by_pos([o for o in outcomes if o["outcome"] == "dead"])
    assert set(got) == set(expected)
    for k, o in expected.items():
        assert got[k]["raw_json"] == o["msg_value"]
        assert got[k]["error_message"]


def test_hourly_accounting(spark, case):
    d, messages, outcomes = case
    rows = jobs.ingest_hourly_accounting(spark, d).collect()
    assert sum(r.message_count for r in rows) == len(messages)
    for r in rows:
        assert r.inserted + r.dead + r.dropped + r.skipped == r.message_count
    for kind in ("inserted", "dead", "dropped", "skipped"):
        assert sum(getattr(r, kind) for r in rows) == sum(o["outcome"] == kind for o in outcomes)


def test_insert_if_absent_keeps_log_and_adds_first_writes(spark, case):
    d, _, outcomes = case
    table = {r.event_id: r.asDict() for r in jobs.insert_if_absent_events(spark, d).collect()}
    log = ref.rows(d, "event_log")
    stored = {e["event_id"] for e in log}
    assert stored <= set(table)
    first = {}
    for o in outcomes:
        if o["valid"] and o["fields"]["event_id"] not in stored:
            first.setdefault(o["fields"]["event_id"], o)
    assert set(table) - stored == set(first)
    for eid, o in first.items():
        assert table[eid]["message_key"] == o["msg_key"]


def test_dead_letter_reasons_daily(spark, case):
    d, _, outcomes = case
    rows = jobs.dead_letter_reasons_daily(spark, d).collect()
    dead = [o for o in outcomes if o["outcome"] == "dead"]
    assert sum(r.dead_count for r in rows) == len(dead)
    by_day = {}
    for o in dead:
        day = ref.naive(o["arrived_at"]).date()
        by_day[day] = by_day.get(day, 0) + 1
    got = {}
    for r in rows:
        got[r.day] = got.get(r.day, 0) + r.dead_count
        assert r.error_message
    assert got == by_day


def test_batches_of_any_streams_add_up(spark, case):
    """Other batches see what is stored; the same batch again replaces its part."""
    from vigil import session
    from vigil.sources.tables import read_table, table_path
    from vigil.streaming.ingest import IngestTables, ingest_batch

    d, _, outcomes = case
    tables = IngestTables(table_path(d, "event_log"), session.new_folder(spark, "ingest"))
    messages = read_table(spark, d, "event_messages").orderBy("arrived_at", "topic_partition", "msg_offset")
    middle = sorted(ref.naive(o["arrived_at"]) for o in outcomes)[len(outcomes) // 2]
    early, late = messages.where(messages.arrived_at < middle), messages.where(messages.arrived_at >= middle)
    got = {}
    for part, stream, number in ((early, "a", 0), (early, "a", 0), (late, "b", 0), (late, "b", 0)):
        got |= {(r.topic_partition, r.msg_offset): r.outcome for r in ingest_batch(part, tables, stream, number).collect()}
    assert got == {(o["topic_partition"], o["msg_offset"]): o["outcome"] for o in outcomes}
    assert tables.inserted(spark).count() == sum(o["outcome"] == "inserted" for o in outcomes)
    assert tables.dead_letters(spark).count() == sum(o["outcome"] == "dead" for o in outcomes)


def test_dead_letter_replay(spark, case):
    d, _, _ = case
    letters = sorted(ref.rows(d, "dead_letters"), key=lambda r: (ref.naive(r["ingested_at"]), r["letter_id"]))
    judged = {}
    messages = [{"topic_partition": 0, "msg_offset": i, "msg_key": None, "msg_value": r["raw_json"], "arrived_at": r["ingested_at"]}
                for i, r in enumerate(letters)]
    names = {"inserted": "INSERTED", "skipped": "SKIPPED", "dead": "DEAD"}
    for o in ref.event_outcomes(messages, ref.rows(d, "event_log")):
        judged[letters[o["msg_offset"]]["letter_id"]] = (names[o["outcome"]], o["fields"]["event_id"] if o["outcome"] == "inserted" else None)
    got = {r.letter_id: (r.outcome, r.event_id) for r in jobs.dead_letter_replay(spark, d).collect()}
    assert got == judged
