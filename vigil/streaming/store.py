"""The incident table kept current by streams.

Incident messages, resolve requests and detected incidents arrive by streams of
their own, which may run ahead of each other. Each batch adds what it changes
per incident: the first and last message, and the last request. These merge by
time, so the table doesn't depend on which stream delivers first, on how
batches are cut or on repeated ones, and no batch rewrites the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.store import (
    CHANGE_SCHEMA,
    apply_changes,
    decode_incidents,
    requested_changes,
    sent_changes,
)
from vigil.sources import snapshots
from vigil.sources.batches import read_batches, start_batches, stream_id, write_batch
from vigil.streaming.incidents import detect_batch


def incident_table(spark: SparkSession, tables: str, stored: DataFrame) -> DataFrame:
    """The incidents ``stored`` at the start, with all changes since."""
    return apply_changes(stored, read_batches(spark, f"{tables}/changes", CHANGE_SCHEMA))


def save_incident_table(spark: SparkSession, tables: str, stored: DataFrame, target: str) -> DataFrame:
    """Write the current incident table as a new snapshot of ``target`` and return it."""
    snapshots.write(incident_table(spark, tables, stored), target)
    return snapshots.read(spark, target)


def start_store_stream(incident_messages: DataFrame, tables: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying incident messages; read the result with ``incident_table``."""
    spark = incident_messages.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(sent_changes(decode_incidents(batch)), f"{tables}/changes", stream_id(spark, checkpoint), batch_id)

    return start_batches(incident_messages, run, checkpoint, available_now)


def start_request_stream(requests: DataFrame, tables: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start applying resolve requests (``incident_id``, ``resolution``, ``requested_at``)."""
    spark = requests.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(requested_changes(batch), f"{tables}/changes", stream_id(spark, checkpoint), batch_id)

    return start_batches(requests, run, checkpoint, available_now)


def start_incident_service(
    check_messages: DataFrame, incident_messages: DataFrame, requests: DataFrame, tables: str, checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start detecting, storing and resolving incidents together.

    Detected incidents are published as JSON under ``{tables}/incidents_topic`` and stored as
    if sent when the check that completed them arrived; don't feed them back through
    ``incident_messages``. The streams run side by side until stopped, or until their
    input is used up.
    """
    spark = check_messages.sparkSession

    def detect(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(spark, f"{checkpoint}/checks")
        found = detect_batch(batch, tables, stream, batch_id, named_by_check=True)
        write_batch(sent_changes(found), f"{tables}/changes", stream, batch_id)

    return [
        start_batches(check_messages, detect, f"{checkpoint}/checks", available_now),
        start_store_stream(incident_messages, tables, f"{checkpoint}/incidents", available_now),
        start_request_stream(requests, tables, f"{checkpoint}/requests", available_now),
    ]
