"""Hand-made inputs for boundary rules, built here (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vigil.operators import enrich, incidents, ingest, metrics, quality, store

T0 = dt.datetime(2026, 12, 1, 10, 0, 0)


def _messages(spark, rows):
    """rows: (offset, key, value); arrival one second apart, in order."""
    data = [(0, off, key, val, T0 + dt.timedelta(seconds=i)) for i, (off, key, val) in enumerate(rows)]
    return spark.createDataFrame(
        data, "topic_partition int, msg_offset bigint, msg_key string, msg_value string, arrived_at timestamp"
    )


def _event(eid, ts='"2026-12-01T09:00:00Z"', extra=""):
    return f'{{"event_id":"{eid}","event_type":"ORDER_PLACED","timestamp":{ts},"user_id":"user-1"{extra}}}'


EMPTY_LOG = "event_id string, event_type string, event_time timestamp, user_id string, schema_version string, properties_json string, ingested_at timestamp, message_key string"


def test_parse_accepts_and_rejects(spark):
    rows = [
        (1, "a", '{"event_id":"e1","timestamp":"2026-12-01T09:00:00Z"}'),
        (2, "b", "not json"),
        (3, "c", _event("e3").replace("ORDER_PLACED", "order_placed")),
        (4, "d", "null"),
        (5, "e", ""),
        (6, "f", '{"event_id":"e6"}'),
        (7, "g", _event("e7", ts="1798707600.5")),
        (8, "h", _event("e8", ts='"2026-12-01"')),
        (9, "i", _event("e9", extra=',"properties":[1]')),
        (10, "j", _event("e10", ts='"2026-12-01T10:00:00+01:00"')),
        (11, "k", None),
    ]
    got = {
        r.msg_offset: r
        for r in ingest.validate_events(ingest.parse_events(_messages(spark, rows))).collect()
    }
    assert got[1].valid and got[1].event_type is None
    assert [o for o, r in got.items() if not r.parsed] == [2, 3, 4, 5, 8, 9, 11]
    assert got[6].parsed and not got[6].valid and got[6].reason == "Missing required fields"
    assert got[7].event_time == dt.datetime(2026, 12, 31, 9, 0, 0, 500000)
    assert got[10].event_time == dt.datetime(2026, 12, 1, 9, 0, 0)
    n = ingest.normalize_events(ingest.validate_events(ingest.parse_events(_messages(spark, rows[:1]))))
    row = n.first()
    assert row.schema_version == "1.0" and json.loads(row.properties_json) == {}


def test_key_layer_then_id_layer(spark):
    rows = [
        (1, "k1", "broken"),  # invalid before the first valid: dead letter
        (2, "k1", _event("e1")),  # first valid of k1: inserted
        (3, "k1", "broken"),  # after a valid one: dropped
        (4, "k2", _event("e1", extra=',"properties":{"x":1}')),  # same id, other key: skipped
        (5, None, _event("e5")),  # null key: never dropped
        (6, None, _event("e5")),  # repeated id: skipped
    ]
    log = spark.createDataFrame([], EMPTY_LOG)
    got = {r.msg_offset: r.outcome for r in ingest.mark_outcomes(_messages(spark, rows), log).collect()}
    assert got == {1: "dead", 2: "inserted", 3: "dropped", 4: "skipped", 5: "inserted", 6: "skipped"}


def test_daily_revenue_rounding_and_missing_amounts(spark):
    def order(day, amount):
        props = "{}" if amount is None else json.dumps({"order_amount": amount})
        return ("x", "ORDER_PLACED", dt.datetime(2026, 12, day, 12), "u", "1.0", props, T0, None)

    events = spark.createDataFrame(
        [order(1, 10.0), order(1, 20.0), order(1, None), order(2, 0.12), order(2, 0.13),
         order(3, "12.50"), order(3, "N/A"), order(3, "12,50")],
        EMPTY_LOG,
    )
    got = {r.date.day: (float(r.total_revenue), r.order_count, float(r.avg_order_value))
           for r in metrics.daily_revenue(events).collect()}
    assert got == {1: (30.0, 3, 10.0), 2: (0.25, 2, 0.13), 3: (12.5, 3, 4.17)}


def test_funnel_rate_may_pass_100_and_views_only_day(spark):
    def ev(day, et):
        return ("x", et, dt.datetime(2026, 12, day, 12), "u", "1.0", "{}", T0, None)

    events = spark.createDataFrame(
        [ev(1, "USER_CREATED")] + [ev(1, "ORDER_PLACED")] * 10 + [ev(2, "PRODUCT_VIEWED")], EMPTY_LOG
    )
    got = {r.date.day: (r.users_created, r.orders_placed, float(r.conversion_rate))
           for r in metrics.user_funnel(events).collect()}
    assert got == {1: (1, 10, 1000.0), 2: (0, 0, 0.0)}


def test_retention_horizons(spark):
    rows = []
    for i, back in enumerate([0, 1, 7, 8, 30, 31]):
        rows.append((f"s{i}", "USER_CREATED", dt.datetime(2026, 11, 1, 9), f"u{i}", "1.0", "{}", T0, None))
        rows.append((f"v{i}", "PRODUCT_VIEWED", dt.datetime(2026, 11, 1, 10) + dt.timedelta(days=back),
                     f"u{i}", "1.0", "{}", T0, None))
    rows.append(("n", "USER_CREATED", dt.datetime(2026, 11, 5, 9), None, "1.0", "{}", T0, None))
    got = {r.cohort_date.day: tuple(r)[1:] for r in metrics.user_retention(spark.createDataFrame(rows, EMPTY_LOG)).collect()}
    assert got[1] == (6, 1, 2, 4)
    assert got[5] == (0, 0, 0, 0)


def test_row_count_grading_and_zero_baseline(spark):
    def snap(table, minute, count):
        return (table, T0 + dt.timedelta(minutes=minute), count)

    rows = [snap("t", 0, 100), snap("t", 1, 125), snap("t", 2, 126), snap("t", 3, 150), snap("t", 4, 151),
            snap("t", 5, 49), snap("t", 5, 49), snap("t", 6, None),
            snap("z", 0, 0), snap("z", 1, 0), snap("z", 2, 1)]
    snaps = spark.createDataFrame(rows, "table_name string, observed_at timestamp, row_count bigint")
    got = [(r.table_name, r.current_count, r.status, r.change_percent)
           for r in quality.row_count_anomalies(snaps).orderBy("table_name", "observed_at").collect()]
    assert [g[2] for g in got if g[0] == "t"] == ["PASSED", "WARNING", "WARNING", "FAILED", "FAILED"]
    assert [(g[2], g[3]) for g in got if g[0] == "z"] == [("PASSED", 0.0), ("FAILED", float("inf"))]


def test_null_rate_grades(spark):
    def window(nulls):
        at = dt.datetime(2026, 12, 1, 11, 30)
        return [("e", "X", at, None if i < nulls else "u", "1.0", "{}", at, None) for i in range(100)]

    as_of = dt.datetime(2026, 12, 1, 12, 0)
    grades = []
    for nulls in (5, 6, 10, 11):
        df = spark.createDataFrame(window(nulls), EMPTY_LOG)
        rows = {r.column_name: r.status for r in quality.null_rates(df, as_of).collect()}
        grades.append(rows["user_id"])
    assert grades == ["PASSED", "WARNING", "WARNING", "FAILED"]
    assert quality.null_rates(spark.createDataFrame([], EMPTY_LOG), as_of).count() == 0


def test_groups_of_three_ignore_warnings_and_grade_severity(spark):
    def check(i, status, value):
        body = {"check_id": f"c{i}", "table_name": "t", "check_type": "NULL_RATE", "status": status,
                "timestamp": "2026-12-01T10:00:00Z", "actual_value": value}
        return (i, f"c{i}", json.dumps(body).replace('"Infinity"', "Infinity"))

    statuses = ["FAILED", "WARNING", "FAILED", "FAILED", "WARNING", "FAILED", "FAILED", "WARNING",
                "FAILED", "WARNING", "FAILED", "WARNING"]
    values = [50.0, 1.0, 50.0, 50.0, 1.0, 50.01, None, 1.0, 1.0, 1.0, 1.0, 1.0]
    rows = [check(i, s, v) for i, (s, v) in enumerate(zip(statuses, values))]
    groups = incidents.group_failures(incidents.decode_checks(_messages(spark, rows)))
    built = {r.group_no: r for r in incidents.build_incidents(groups).collect()}
    assert sorted(built) == [1, 2]
    assert built[1].severity == "HIGH" and built[2].severity == "CRITICAL"
    assert built[1].affected_components == ["NULL_RATE", "t"]


def test_label_and_step_cleaning(spark):
    df = spark.createDataFrame(
        [('"Category: batch_job_failure"',), ("  I think it is X\\n",),
         ("1. Restart the loader\n- retry",), ("ok",), ("2) Check the job logs today\r\n* Re-run the daily batch",)],
        "t string",
    )
    got = df.select(enrich.clean_label(F.col("t")).alias("l"), enrich.parse_steps(F.col("t")).alias("s")).collect()
    assert got[0].l == "BATCH_JOB_FAILURE"
    assert got[2].s == ["Restart the loader"]
    assert got[3].s == ["ok"]
    assert got[4].s == ["Check the job logs today", "Re-run the daily batch"]


def test_store_reopens_resolved_and_keeps_notes(spark):
    stored = spark.createDataFrame(
        [("i1", "HIGH", "RESOLVED", T0, T0 + dt.timedelta(hours=1), "C", "t", "cause", "a;b", "{}",
          "fixed it", T0, T0)],
        "incident_id string, severity string, status string, detected_at timestamp, resolved_at timestamp, "
        "classification string, affected_components string, root_cause_explanation string, "
        "recommended_remediations string, metadata string, resolution_notes string, created_at timestamp, "
        "updated_at timestamp",
    )
    msg = json.dumps({"incident_id": "i1", "severity": "HIGH", "status": "OPEN",
                      "detected_at": "2026-12-02T00:00:00Z", "affected_components": ["t", "NULL_RATE"],
                      "recommended_remediations": None, "metadata": None})
    decoded = store.decode_incidents(_messages(spark, [(1, "i1", msg)]))
    row = store.upsert_incidents(stored, decoded).first()
    assert row.status == "OPEN" and row.resolved_at is None
    assert row.resolution_notes == "fixed it" and row.detected_at == T0
    assert row.affected_components == "t,NULL_RATE" and row.recommended_remediations is None
    assert row.metadata == "{}"
