"""The incident table fed by three streams, against applying every change one by one."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from vigil import session
from vigil.operators.incidents import build_incidents, decode_checks, group_failures
from vigil.operators.store import STORE_COLUMNS, decode_incidents, flatten_incidents
from vigil.sources.messages import stream_messages
from vigil.sources.tables import SCHEMAS, read_table
from vigil.streaming.incidents import detected_incidents, start_detection_stream
from vigil.streaming.store import incident_table, start_incident_service

SENT = ["severity", "status", "resolved_at", "classification", "affected_components", "root_cause_explanation",
        "recommended_remediations", "metadata"]


def one_by_one(spark, folder):
    """Expected rows by incident id: every message and request applied in order of time."""
    table = {r.incident_id: r.asDict() for r in read_table(spark, folder, "incident_store").collect()}
    decoded = decode_incidents(read_table(spark, folder, "incident_messages"))
    text = flatten_incidents(decoded)
    sent = decoded.drop("affected_components", "recommended_remediations").join(
        text.drop("incident_id"), ["topic_partition", "msg_offset"]).collect()
    changes = [((m.arrived_at, 0, m.topic_partition, m.msg_offset), m.asDict()) for m in sent]
    for r in read_table(spark, folder, "resolutions").collect():
        changes.append(((r.requested_at, 1, r.resolution is not None, r.resolution or ""), r.asDict()))
    for (when, kind, *_), change in sorted(changes, key=lambda c: c[0]):
        row = table.get(change["incident_id"])
        if kind == 0:
            if row is None:
                row = dict.fromkeys(STORE_COLUMNS) | {
                    "incident_id": change["incident_id"], "detected_at": change["detected_at"], "created_at": when}
                table[change["incident_id"]] = row
            row.update({c: change[c] for c in SENT})
        elif row:
            row.update(status="RESOLVED", resolved_at=when, resolution_notes=change["resolution"] or "")
    for i in build_incidents(group_failures(decode_checks(read_table(spark, folder, "check_messages"))), "rules",
                             F.element_at("checks", -1).alias("third")).collect():
        table[f"check-{i.third.topic_partition}-{i.third.msg_offset}"] = {
            "severity": i.severity, "status": "OPEN", "resolved_at": None, "classification": i.classification,
            "affected_components": ",".join(i.affected_components), "root_cause_explanation": i.root_cause_explanation,
            "recommended_remediations": ";".join(i.recommended_remediations), "metadata": i.metadata_json,
            "detected_at": i.detected_at, "resolution_notes": None}
    return table


def test_any_cut_into_batches_gives_the_same_table(spark, odd):
    """Requests run ahead of the incidents they name, and streams restart between batches."""
    session.prepare(spark)
    landing, tables, checkpoint = (session.new_folder(spark, name) for name in ("landing", "service", "checkpoints"))
    names = ["check_messages", "incident_messages", "resolutions"]
    rows = {name: read_table(spark, odd, name) for name in names}
    middle = rows["check_messages"].agg(F.percentile_approx("arrived_at", 0.4)).first()[0]
    parts = {
        "check_messages": [F.col("arrived_at") < middle, F.col("arrived_at") >= middle],
        # Incident messages come in no order of time at all.
        "incident_messages": [F.col("msg_offset") % 2 == 1, F.col("msg_offset") % 2 == 0],
        "resolutions": [F.lit(True), F.lit(False)],
    }
    for number in range(2):
        for name in names:
            rows[name].where(parts[name][number]).write.parquet(f"{landing}/{name}/{number}")
        streams = [spark.readStream.schema(SCHEMAS[name]).parquet(f"{landing}/{name}/*") for name in names]
        for query in start_incident_service(*streams, tables, checkpoint):
            query.awaitTermination()
    found = {r.incident_id: r.asDict() for r in incident_table(spark, tables, read_table(spark, odd, "incident_store")).collect()}
    expected = one_by_one(spark, odd)
    assert set(found) == set(expected)
    for name, row in expected.items():
        for column in [*SENT, "detected_at", "resolution_notes"]:
            assert found[name][column] == row[column], (name, column)
    topic = spark.read.schema("msg_key string, msg_value string, stream string, batch int").parquet(f"{tables}/incidents_topic")
    detected = {name for name in expected if name.startswith("check-")}
    assert sorted(r.msg_key for r in topic.collect()) == sorted(detected) and detected


def test_counting_goes_on_over_many_small_batches(spark):
    """Made-up checks of one busy table, in batches of uneven size."""
    r = random.Random(2)
    start = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(200):
        status = r.choice(["FAILED", "FAILED", "PASSED"])
        table = r.choice(['"busy"', '"busy"', "null"])
        value = f'{{"check_id": "c{i}", "table_name": {table}, "check_type": "NULL_RATE", "status": "{status}"}}'
        rows.append((0, i, f"c{i}", value, start + dt.timedelta(minutes=7 * i)))
    messages = spark.createDataFrame(rows, SCHEMAS["check_messages"])
    session.prepare(spark)
    landing, tables, checkpoint = (session.new_folder(spark, name) for name in ("landing", "detection", "checkpoints"))
    edges = [0, 1, 2, 40, 45, 200]
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        messages.where(F.col("msg_offset").between(low, high - 1)).write.parquet(f"{landing}/{number}")
        start_detection_stream(stream_messages(spark, f"{landing}/*"), tables, checkpoint).awaitTermination()
    key = ["table_name", "check_type", "group_no", "incident_id", "metadata_json"]
    expected = build_incidents(group_failures(decode_checks(messages))).select(key).collect()
    assert sorted(map(str, detected_incidents(spark, tables).select(key).collect())) == sorted(map(str, expected))
    assert len(expected) > 30
