"""Streaming incident detection: a count window of failures per table and check type.

FAILED checks of one ``(table_name, check_type)`` form groups of three in
arrival order, whatever batches they come in. Each batch leaves the unfinished
group of every key, and the next batch counts on from there, with no timeout.
New failures are ranked as in batch detection, so a table with very many
failures is spread over tasks.

Every batch writes its groups, incidents and messages as its own part of the
output tables; a repeated batch replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.constants import RULES_PROVIDER
from vigil.operators.incidents import (
    OPEN_GROUP_SCHEMA,
    build_incidents,
    continue_groups,
    decode_checks,
    finished_groups,
    incident_messages,
    unfinished_groups,
)
from vigil.sources.batches import read_batch, read_batches, start_batches, stream_id, write_batch

INCIDENT_TABLE_SCHEMA = (
    "table_name string, check_type string, group_no bigint, incident_id string, "
    "severity string, status string, detected_at timestamp, resolved_at timestamp, "
    "classification string, affected_components array<string>, "
    "root_cause_explanation string, recommended_remediations array<string>, "
    "metadata_json string"
)
#: Where the check that completed the incident's group lies in its topic.
POSITION_SCHEMA = "arrived_at timestamp, topic_partition int, msg_offset bigint"


def detect_batch(
    check_messages: DataFrame, tables: str, stream: str, batch_id: int, named_by_check: bool = False
) -> DataFrame:
    """Incidents that a batch of check messages completes; written, published and returned.

    ``named_by_check`` gives an incident the id ``check-P-N``, from the topic
    partition and offset of the check that completed it.
    """
    spark = check_messages.sparkSession
    before = (
        read_batch(spark, f"{tables}/unfinished", OPEN_GROUP_SCHEMA, stream, batch_id - 1)
        if batch_id else spark.createDataFrame([], OPEN_GROUP_SCHEMA)
    )
    write_batch(continue_groups(decode_checks(check_messages), before), f"{tables}/groups", stream, batch_id)
    groups = read_batch(spark, f"{tables}/groups", OPEN_GROUP_SCHEMA, stream, batch_id)
    last = F.element_at("checks", -1)
    position = [last[field.split()[0]].alias(field.split()[0]) for field in POSITION_SCHEMA.split(", ")]
    incidents = build_incidents(finished_groups(groups), RULES_PROVIDER, *position)
    if named_by_check:
        incidents = incidents.withColumn("incident_id", F.format_string("check-%d-%d", "topic_partition", "msg_offset"))
    write_batch(incidents, f"{tables}/incidents", stream, batch_id)
    found = read_batch(spark, f"{tables}/incidents", f"{INCIDENT_TABLE_SCHEMA}, {POSITION_SCHEMA}", stream, batch_id)
    write_batch(incident_messages(found), f"{tables}/incidents_topic", stream, batch_id)
    # Last, as the next batch counts on from it.
    write_batch(unfinished_groups(groups, before), f"{tables}/unfinished", stream, batch_id)
    return found


def detected_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """All incidents that streams writing to ``tables`` have detected."""
    return read_batches(spark, f"{tables}/incidents", INCIDENT_TABLE_SCHEMA).dropDuplicates(["incident_id"])


def start_detection_stream(check_messages: DataFrame, tables: str, checkpoint: str, available_now: bool = True):
    """Start streaming detection; incidents go to a table and a topic under ``tables``.

    The topic must deliver checks in arrival order. With ``available_now`` the stream
    stops when its input is used up, else it runs until stopped.
    """
    spark = check_messages.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        detect_batch(batch, tables, stream_id(spark, checkpoint), batch_id)

    return start_batches(check_messages, run, checkpoint, available_now)

