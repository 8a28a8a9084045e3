"""Records sent to topics decode to what they were made from; keys are forgotten in time."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from vigil import session
from vigil.operators.incidents import decode_checks
from vigil.operators.store import decode_incidents
from vigil.plans import jobs
from vigil.sources.messages import send_records, topic_records
from vigil.sources.tables import SCHEMAS, read_table, table_path
from vigil.streaming.ingest import IngestTables, start_ingest_stream


def _same(rows):
    as_json = lambda name, v: json.dumps(json.loads(v), sort_keys=True) if name.endswith("_json") and v else v
    return sorted(str([(k, as_json(k, v)) for k, v in sorted(r.asDict(recursive=True).items())]) for r in rows)


def test_records_decode_to_all_alerts_and_incidents(spark, sf001):
    records = jobs.service_topic_records(spark, sf001)
    messages = records.select("topic", F.lit(0).alias("topic_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
                              F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.current_timestamp().alias("arrived_at"))
    checks = decode_checks(messages.where(F.col("topic") == jobs.CHECKS_TOPIC)).withColumnRenamed("check_time", "checked_at")
    alerts = jobs.quality_monitoring_run(spark, sf001)
    assert _same(checks.select(alerts.columns).collect()) == _same(alerts.collect())
    found = decode_incidents(messages.where(F.col("topic") == jobs.INCIDENTS_TOPIC))
    sent = jobs.build_incidents(spark, sf001).drop("table_name", "check_type", "group_no")
    assert _same(found.select(sent.columns).collect()) == _same(sent.collect())
    assert records.select("key").distinct().count() == records.count() == alerts.count() + sent.count()


def test_records_go_to_the_given_sink(spark):
    session.prepare(spark)
    folder = session.new_folder(spark, "topics")
    rows = topic_records("checks", spark.createDataFrame([("k", "{}")], "msg_key string, msg_value string"))
    send_records(rows, folder)
    assert [tuple(r) for r in spark.read.parquet(folder).select("topic", "key", "value").collect()] == [("checks", "k", "{}")]
    elsewhere = session.new_folder(spark, "broker")
    send_records(rows, folder, broker={"path": elsewhere}, sink="json")
    assert spark.read.json(elsewhere).count() == spark.read.parquet(folder).count() == 1


def test_keys_are_forgotten_but_no_event_is_lost(spark, sf001):
    """With a memory longer than the topic's span, the result equals remembering keys for good."""
    session.prepare(spark)
    messages = read_table(spark, sf001, "event_messages")
    landing, checkpoint = session.new_folder(spark, "landing"), session.new_folder(spark, "checkpoints")
    tables = IngestTables(table_path(sf001, "event_log"), session.new_folder(spark, "ingest"))
    middle = messages.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    for number, part in enumerate((F.col("arrived_at") < middle, F.col("arrived_at") >= middle)):
        messages.where(part).write.parquet(f"{landing}/{number}")
        stream = spark.readStream.schema(SCHEMAS["event_messages"]).parquet(f"{landing}/*")
        start_ingest_stream(stream, tables, checkpoint, key_memory="7 days").awaitTermination()
    ids = lambda df: {r.event_id for r in df.select("event_id").collect()}
    assert ids(tables.inserted(spark)) == ids(jobs.ingest_event_messages(spark, sf001))
    assert tables.taken_keys(spark).count() == tables.event_table(spark).count()
