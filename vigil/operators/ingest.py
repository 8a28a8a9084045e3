"""Event ingestion: envelope parsing, validation, deduplication, dead letters.

A message on the event topic carries a JSON envelope with ``event_id``,
``event_type``, ``timestamp`` (ISO-8601 text or epoch seconds), ``user_id``,
``schema_version`` and ``properties``. Ingestion decides one outcome per
message:

* ``dropped``  - its non-null key was already taken, by a stored event or by
  an earlier valid message (invalid messages never claim a key);
* ``dead``     - it is invalid and not dropped; it becomes a dead letter;
* ``skipped``  - valid, not dropped, but its event id is already stored or
  was inserted by an earlier message;
* ``inserted`` - the first valid, undropped message of a new event id.

Arrival order is ``(arrived_at, topic_partition, msg_offset)``. Both
deduplication layers are aggregations plus joins, so a hot key (one key or
user holding a large share of the messages) is combined map-side instead of
being collected into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.common import arrival_order, iso_instant, json_object
from vigil.functions.constants import DEFAULT_SCHEMA_VERSION, EVENT_TYPES
from vigil.sources.tables import EVENT_COLUMNS

MISSING_FIELDS = "Missing required fields"
# Latest instant a timestamp may name, as epoch seconds (year 9999).
_MAX_EPOCH_SECONDS = 253402300799

PARSED_FIELDS = [
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "schema_version",
    "properties_json",
]


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message envelope and flag what makes it unreadable.

    Adds ``parsed`` (boolean), ``parse_error`` (null when parsed) and the six
    envelope fields, which are null when the message does not parse. Field
    names are case-sensitive and unknown fields are ignored. The JSON type of
    a field is read from the first character of its JSON text (``"`` string,
    ``{`` object, digit or ``-`` number).
    """
    df = messages.withColumn("_doc", json_object(F.col("msg_value")))
    d = F.col("_doc")
    df = df.withColumns(
        {
            "_et": F.to_json(_field(d, "event_type")),
            "_ts": _field(d, "timestamp"),
            "_pj": F.to_json(_field(d, "properties")),
        }
    )
    df = df.withColumn("_tj", F.to_json(F.col("_ts")))
    et_j, ts_j, pr_j = F.col("_et"), F.col("_tj"), F.col("_pj")

    def present(text: Column) -> Column:
        return text.isNotNull() & (text != "null")

    et_text = F.try_variant_get(d, "$.event_type", "string")
    et_ok = ~present(et_j) | (et_j.startswith('"') & et_text.isin(*EVENT_TYPES))

    ts_seconds = F.try_variant_get(F.col("_ts"), "$", "decimal(38,9)")
    ts_from_number = F.when(
        F.abs(ts_seconds) <= F.lit(_MAX_EPOCH_SECONDS),
        F.timestamp_micros((ts_seconds * F.lit(1000000)).cast("decimal(38,0)").cast("long")),
    )
    ts_from_text = iso_instant(F.try_variant_get(F.col("_ts"), "$", "string"))
    ts_value = (
        F.when(ts_j.rlike("^[-0-9]"), ts_from_number)
        .when(ts_j.startswith('"'), ts_from_text)
    )
    df = df.withColumn("_tsval", F.when(present(ts_j), ts_value))
    ts_ok = ~present(ts_j) | F.col("_tsval").isNotNull()

    props_ok = ~present(pr_j) | pr_j.startswith("{")
    is_object = d.isNotNull()

    error = (
        F.when(F.col("msg_value").isNull(), F.lit("Empty message"))
        .when(~is_object, F.lit("Malformed JSON: not a JSON object"))
        .when(~et_ok, F.lit("Unknown event type"))
        .when(~ts_ok, F.lit("Invalid timestamp"))
        .when(~props_ok, F.lit("Properties is not a JSON object"))
    )
    df = df.withColumn("parse_error", error).withColumn("parsed", F.col("parse_error").isNull())
    ok = F.col("parsed")
    df = df.withColumns(
        {
            "event_id": F.when(ok, F.try_variant_get(d, "$.event_id", "string")),
            "event_type": F.when(ok, et_text),
            "event_time": F.when(ok, F.col("_tsval")),
            "user_id": F.when(ok, F.try_variant_get(d, "$.user_id", "string")),
            "schema_version": F.when(ok, F.try_variant_get(d, "$.schema_version", "string")),
            "properties_json": F.when(ok & present(pr_j), pr_j),
        }
    )
    return df.drop("_doc", "_et", "_ts", "_pj", "_tj", "_tsval")


def validate_events(parsed: DataFrame) -> DataFrame:
    """Mark parsed messages valid when both ``event_id`` and ``timestamp`` are set.

    Adds ``valid`` and ``reason``: null when valid, ``Missing required
    fields`` for a readable envelope without id or time, else the parse error.
    """
    missing = F.col("event_id").isNull() | F.col("event_time").isNull()
    reason = (
        F.when(~F.col("parsed"), F.col("parse_error"))
        .when(missing, F.lit(MISSING_FIELDS))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def validated_messages(
    messages: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Parse and validate each message once, materialised with ``checkpoint()``.

    Ingestion reads the parsed messages from several branches (key layer,
    id layer, dead letters). Without a cut, the optimizer pushes filters on
    ``valid`` through the parsing projection and re-parses the JSON in every
    branch; the checkpoint makes the parse a single pass and keeps lineage
    short when a task is retried. ``materialize`` may instead write the
    parsed messages as a table and read it back.
    """
    return materialize(validate_events(parse_events(messages)))


def normalize_events(valid: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Project valid messages to the stored event shape.

    ``schema_version`` defaults to ``1.0`` and ``properties_json`` to ``{}``;
    ``message_key`` is the message key; ``ingested_at`` is the storing time,
    never before arrival.
    """
    stored_at = ingested_at if ingested_at is not None else F.current_timestamp()
    return valid.withColumns(
        {
            "schema_version": F.coalesce(F.col("schema_version"), F.lit(DEFAULT_SCHEMA_VERSION)),
            "properties_json": F.coalesce(F.col("properties_json"), F.lit("{}")),
            "message_key": F.col("msg_key"),
            "ingested_at": F.greatest(F.col("arrived_at"), stored_at),
        }
    )


def mark_dropped_keys(validated: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Add ``dropped``: the message's key was taken before it.

    A non-null key is taken by any of ``stored_keys.msg_key`` or by an earlier
    valid message with the same key. Null keys are never dropped.
    """
    df = validated.withColumn("_ord", arrival_order())
    keyed = df.filter(F.col("msg_key").isNotNull())
    unkeyed = df.filter(F.col("msg_key").isNull()).withColumn("dropped", F.lit(False))
    keys = keyed.groupBy("msg_key").agg(F.min(F.when(F.col("valid"), F.col("_ord"))).alias("_first_valid"))
    # Semi-join first: only the batch's keys of the stored table are gathered.
    taken = stored_keys.join(keys.select("msg_key"), "msg_key", "left_semi").distinct().withColumn("_taken", F.lit(True))
    marked = keyed.join(keys.join(taken, "msg_key", "left"), "msg_key")
    dropped = F.col("_taken").isNotNull() | F.coalesce(F.col("_ord") > F.col("_first_valid"), F.lit(False))
    marked = marked.withColumn("dropped", dropped).drop("_first_valid", "_taken")
    return marked.unionByName(unkeyed).drop("_ord")


def mark_outcomes(
    messages: DataFrame,
    event_log: DataFrame,
    stored_keys: DataFrame | None = None,
    ingested_at: Column | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Decide every message's outcome against the stored event table.

    Returns one row per message with the normalized event columns, ``valid``,
    ``reason``, ``dropped`` and ``outcome`` in {inserted, dead, dropped,
    skipped}. ``stored_keys`` (``msg_key``) defaults to the keys of ``event_log``.
    """
    if stored_keys is None:
        stored_keys = event_log.select(F.col("message_key").alias("msg_key"))
    validated = validated_messages(messages, materialize)
    marked = mark_dropped_keys(validated, stored_keys)
    # the key decision feeds three branches below; materialise it once
    marked = materialize(normalize_events(marked, ingested_at)).withColumn("_ord", arrival_order())

    candidates = marked.filter(F.col("valid") & ~F.col("dropped"))
    first_by_id = candidates.groupBy("event_id").agg(F.min("_ord").alias("_first"))
    known = (
        event_log.select("event_id")
        .join(first_by_id.select("event_id"), "event_id", "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    firsts = first_by_id.join(known, "event_id", "left")

    live = candidates.join(firsts, "event_id", "left")
    is_new_first = (F.col("_ord") == F.col("_first")) & F.col("_known").isNull()
    live = live.withColumn(
        "outcome", F.when(is_new_first, F.lit("inserted")).otherwise(F.lit("skipped"))
    ).drop("_first", "_known")
    rest = marked.filter(~(F.col("valid") & ~F.col("dropped"))).withColumn(
        "outcome", F.when(F.col("dropped"), F.lit("dropped")).otherwise(F.lit("dead"))
    )
    return live.unionByName(rest).drop("_ord")


def inserted_events(outcomes: DataFrame) -> DataFrame:
    """The new event rows, in the stored event shape."""
    return outcomes.filter(F.col("outcome") == "inserted").select(*EVENT_COLUMNS)


def dead_letters(outcomes: DataFrame) -> DataFrame:
    """Dead-letter rows for invalid, undropped messages."""
    return outcomes.filter(F.col("outcome") == "dead").select(
        "topic_partition",
        "msg_offset",
        F.col("msg_value").alias("raw_json"),
        F.col("reason").alias("error_message"),
        "ingested_at",
    )


def replay_letters(letters: DataFrame, event_log: DataFrame) -> DataFrame:
    """Judge dead letters by today's rules: ``letter_id``, ``outcome`` and the event columns.

    Letters count in order of ``ingested_at``, ties by ``letter_id``. The outcome is ``DEAD`` for
    letters that are still invalid, ``SKIPPED`` if the event is stored or an earlier letter
    holds it, else ``INSERTED``; only the latter have an event. Letters keep no message
    key, so ``event_id`` alone tells duplicates.
    """
    messages = letters.select(
        "letter_id", F.lit(None).cast("string").alias("msg_key"), F.col("raw_json").alias("msg_value"),
        F.col("ingested_at").alias("arrived_at"))
    judged = checkpointed(normalize_events(validate_events(parse_events(messages))))
    order = F.struct("arrived_at", "letter_id")
    first = judged.where("valid").groupBy("event_id").agg(F.min(order)["letter_id"].alias("letter_id"))
    known = event_log.select("event_id").join(first.select("event_id"), "event_id", "left_semi").distinct()
    new = first.join(known, "event_id", "left_anti").select("letter_id", F.lit(True).alias("_new"))
    outcome = F.when(~F.col("valid"), "DEAD").when(F.col("_new"), "INSERTED").otherwise("SKIPPED")
    event = [F.when(F.col("_new"), F.col(c)).alias(c) for c in EVENT_COLUMNS if c != "message_key"]
    return judged.join(new, "letter_id", "left").select("letter_id", outcome.alias("outcome"), *event)


def first_write_wins(candidates: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row with the least ``order`` (partial aggregation)."""
    cols = [c for c in candidates.columns]
    picked = candidates.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row")
    )
    return picked.select("_row.*")


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, order: Column) -> DataFrame:
    """The target plus, for each new key, the first of ``rows`` carrying it.

    Target rows are kept unchanged; applying the result again adds nothing.
    """
    firsts = first_write_wins(rows, key, order).select(*target.columns)
    present = target.select(key).join(firsts.select(key), key, "left_semi").distinct()
    new_rows = firsts.join(present, key, "left_anti")
    return target.unionByName(new_rows)


def hourly_accounting(outcomes: DataFrame) -> DataFrame:
    """Per arrival hour: message count and the count of each outcome."""
    hour = F.date_trunc("hour", F.col("arrived_at")).alias("arrival_hour")
    o = F.col("outcome")
    return outcomes.groupBy(hour).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "dead").alias("dead"),
        F.count_if(o == "dropped").alias("dropped"),
        F.count_if(o == "skipped").alias("skipped"),
    )
