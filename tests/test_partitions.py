"""Missing partitions against plain sets of days."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

import bruteforce as ref
from vigil.operators.incidents import decode_checks
from vigil.operators.partitions import partition_alerts, partition_checks
from vigil.operators.quality import alert_messages
from vigil.plans import jobs


def test_every_day_and_table_has_a_row(spark, odd):
    events = ref.rows(odd, "event_log")
    day = lambda e: ref.naive(e["event_time"]).date()
    expected = {
        "raw_events": Counter(map(day, events)),
        "analytics_daily_revenue": Counter({day(e) for e in events if e["event_type"] == "ORDER_PLACED"}),
        "analytics_user_funnel": Counter(set(map(day, events))),
        "analytics_user_retention": Counter({day(e) for e in events if e["event_type"] == "USER_CREATED"}),
    }
    got = {(r.partition_date, r.table_name): (r.row_count, r.status) for r in jobs.missing_partition_checks(spark, odd).collect()}
    days = [dt.date(2026, 10, 1) + dt.timedelta(days=i) for i in range(89)]
    assert got == {(d, t): (n[d], "PASSED" if n[d] else "FAILED") for t, n in expected.items() for d in days}
    assert len(got) == 356


def test_missing_days_become_readable_checks(spark):
    rows = spark.createDataFrame([(dt.date(2026, 1, 2),)], "date date")
    checks = partition_checks({"t": (rows, "date")}, dt.date(2026, 1, 1), dt.date(2026, 1, 3))
    messages = alert_messages(partition_alerts(checks)).select(
        "*", F.lit(0).alias("topic_partition"), F.lit(0).alias("msg_offset"), F.current_timestamp().alias("arrived_at"))
    found = decode_checks(messages).collect()
    assert sorted(r.details_json for r in found) == ['{"partition_date":"2026-01-01"}', '{"partition_date":"2026-01-03"}']
    assert {(r.table_name, r.check_type, r.status) for r in found} == {("t", "MISSING_PARTITION", "FAILED")}
