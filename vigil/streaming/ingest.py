"""Streaming ingestion of the event topic, restart-safe.

Each batch runs the batch ingestion rules against everything stored so far:
the base event table, the events that other batches appended and the keys
that their valid messages claimed. Its outputs are its own part of these tables:

* ``events/``       - inserted events, the event table's new rows;
* ``dead_letters/`` - rejected messages;
* ``claimed_keys/`` - keys of valid messages that stored no event, as these stay taken too;
* ``outcomes/``     - what became of every message.

A batch that was cut off and runs again looks past its own part and replaces
it. Late events are never dropped: there is no watermark on event time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.common import instant
from vigil.operators.ingest import dead_letters, inserted_events, mark_outcomes, parse_events, validate_events
from vigil.sources.batches import read_batch, read_batches, start_batches, stream_id, write_batch
from vigil.sources.tables import SCHEMAS

DEAD_LETTER_SCHEMA = (
    "topic_partition int, msg_offset bigint, raw_json string, error_message string, "
    "ingested_at timestamp"
)


@dataclass(frozen=True)
class IngestTables:
    """The stored event table and the folder that ingestion adds its tables to."""

    base_events: str
    root: str

    def inserted(self, spark: SparkSession, before: tuple[str, int] | None = None) -> DataFrame:
        """Events that ingestion has added; without those of the (stream, batch) ``before``."""
        return read_batches(spark, f"{self.root}/events", SCHEMAS["event_log"], before)

    def dead_letters(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.root}/dead_letters", DEAD_LETTER_SCHEMA)

    def event_table(self, spark: SparkSession, before: tuple[str, int] | None = None) -> DataFrame:
        """The event table as stored now: base rows plus added rows."""
        base = spark.read.schema(SCHEMAS["event_log"]).parquet(self.base_events)
        return base.unionByName(self.inserted(spark, before))

    def taken_keys(self, spark: SparkSession, before: tuple[str, int] | None = None) -> DataFrame:
        """Message keys of stored events, and of valid messages that stored none, as ``msg_key``."""
        claimed = read_batches(spark, f"{self.root}/claimed_keys", "msg_key string", before)
        return self.event_table(spark, before).select(F.col("message_key").alias("msg_key")).unionByName(claimed)


def ingest_batch(
    messages: DataFrame, tables: IngestTables, stream: str, batch_id: int, claim_keys: bool = True
) -> DataFrame:
    """Ingest one batch of event messages; returns what became of each message.

    ``stream`` and ``batch_id`` name the batch for good: the same name replaces
    what the batch stored before, another name adds to it. Without ``claim_keys``
    only the keys of stored events stay taken.
    """
    spark = messages.sparkSession
    own = (stream, batch_id)
    steps = iter(("parsed", "keyed"))

    def as_table(df: DataFrame) -> DataFrame:
        # Written, so that the JSON is parsed once and a lost executor costs little.
        folder = f"{tables.root}/{next(steps)}"
        write_batch(df, folder, *own)
        return read_batch(spark, folder, df.schema, *own)

    outcomes = mark_outcomes(
        messages,
        tables.event_table(spark, own),
        stored_keys=tables.taken_keys(spark, own),
        ingested_at=instant(dt.datetime.now(dt.timezone.utc)),
        materialize=as_table,
    )
    write_batch(outcomes, f"{tables.root}/outcomes", *own)
    outcomes = read_batch(spark, f"{tables.root}/outcomes", outcomes.schema, *own)
    if claim_keys:
        claims = outcomes.filter((F.col("outcome") == "skipped") & F.col("msg_key").isNotNull())
        write_batch(claims.select("msg_key"), f"{tables.root}/claimed_keys", *own)
    write_batch(dead_letters(outcomes), f"{tables.root}/dead_letters", *own)
    write_batch(inserted_events(outcomes), f"{tables.root}/events", *own)
    return outcomes


def without_recent_keys(messages: DataFrame, memory: str) -> DataFrame:
    """A stream without valid messages whose key another one had within ``memory`` before.

    Keys are forgotten by arrival time, so what the stream remembers stops growing. The
    time of the event itself plays no part: late events count.
    """
    judged = validate_events(parse_events(messages))
    keyed = F.col("valid") & F.col("msg_key").isNotNull()
    # Other messages are told apart by where they lie in the topic.
    name = F.when(keyed, F.col("msg_key")).otherwise(F.format_string("%d-%d", "topic_partition", "msg_offset"))
    named = judged.select(*messages.columns, keyed.alias("_keyed"), name.alias("_name"))
    return named.withWatermark("arrived_at", memory).dropDuplicatesWithinWatermark(["_keyed", "_name"]).drop("_keyed", "_name")


def start_ingest_stream(
    messages: DataFrame, tables: IngestTables, checkpoint: str, available_now: bool = True, key_memory: str | None = None
):
    """Start ingestion of a stream of event messages.

    With ``available_now`` it stops when its input is used up, else it runs until stopped.
    Keys of messages that stored no event are remembered for good, or for as long as
    ``key_memory`` says (``"7 days"``). Then the topic must deliver every message within
    that time of its arrival; later ones are lost.
    """
    spark = messages.sparkSession
    if key_memory:
        messages = without_recent_keys(messages, key_memory)

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, tables, stream_id(spark, checkpoint), batch_id, claim_keys=not key_memory)

    return start_batches(messages, run, checkpoint, available_now)
