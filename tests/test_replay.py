"""Replaying a batch (a retried micro-batch, a restarted job) changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from vigil import session
from vigil.operators.metrics import daily_revenue
from vigil.operators.store import STORE_COLUMNS, decode_incidents, upsert_incidents
from vigil.sources import snapshots
from vigil.sources.tables import read_table, table_path
from vigil.streaming.ingest import IngestTables, ingest_batch
from vigil.streaming.metrics import refresh_revenue


def _set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_batch_twice_equals_once(spark, sf001):
    session.prepare(spark)
    messages = read_table(spark, sf001, "event_messages")
    tables = IngestTables(table_path(sf001, "event_log"), session.new_folder(spark, "replay"))
    seen = []
    for _ in range(2):
        ingest_batch(messages, tables, "topic", 7)
        seen.append((_set(tables.inserted(spark), ["event_id", "message_key"]),
                     _set(tables.dead_letters(spark), ["topic_partition", "msg_offset"])))
    assert seen[0] == seen[1]
    assert all(seen[0])


def test_store_upsert_twice_equals_once(spark, sf001):
    store = read_table(spark, sf001, "incident_store")
    decoded = decode_incidents(read_table(spark, sf001, "incident_messages"))
    table = session.new_folder(spark, "replay_store")
    snapshots.write(upsert_incidents(store, decoded).select(*STORE_COLUMNS), table)
    once = snapshots.read(spark, table)
    snapshots.write(upsert_incidents(once, decoded).select(*STORE_COLUMNS), table)
    twice = snapshots.read(spark, table)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_revenue_refresh_twice_equals_once(spark, sf001):
    events = read_table(spark, sf001, "event_log")
    revenue = daily_revenue(events.filter(F.col("event_type") != "ORDER_PLACED"))
    dates = events.select(F.to_date("event_time").alias("date"))
    once = refresh_revenue(events, revenue, dates)
    twice = refresh_revenue(events, once, dates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, daily_revenue(events).collect()))
