"""The incident store: decode, flatten, upsert, resolve and look up incidents.

The stored shape keeps lists as text (components joined with ``,``, steps
with ``;``) and metadata as JSON text. Upserts are last-write-wins in
arrival order per incident id, except ``detected_at``, ``created_at`` and
``resolution_notes``, which keep their stored values. Every change is a new
table snapshot, computed as one aggregation of the messages per id and one
full outer join with the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.common import arrival_order, is_json_object, iso_instant
from vigil.functions.constants import CHECK_TYPES, INCIDENT_STATUSES, SEVERITIES

INCIDENT_MESSAGE_SCHEMA = (
    "incident_id string, severity string, status string, detected_at string, "
    "resolved_at string, classification string, affected_components array<string>, "
    "root_cause_explanation string, recommended_remediations array<string>, metadata string"
)
STORE_COLUMNS = [
    "incident_id",
    "severity",
    "status",
    "detected_at",
    "resolved_at",
    "classification",
    "affected_components",
    "root_cause_explanation",
    "recommended_remediations",
    "metadata",
    "resolution_notes",
    "created_at",
    "updated_at",
]


def decode_incidents(messages: DataFrame) -> DataFrame:
    """Typed incident rows from incident messages; unreadable ones skipped.

    A message counts when it is a JSON object with an ``incident_id``, a
    known or null severity and status, and ISO-8601 or null times.
    """
    body = F.from_json(
        F.col("msg_value"), INCIDENT_MESSAGE_SCHEMA, {"allowSingleQuotes": "false"}
    )
    def c(name: str) -> Column:
        return F.col(f"_i.{name}")

    valid = (
        is_json_object(F.col("msg_value"))
        & c("incident_id").isNotNull()
        & (c("severity").isNull() | c("severity").isin(*SEVERITIES))
        & (c("status").isNull() | c("status").isin(*INCIDENT_STATUSES))
    )
    decoded = messages.withColumn("_i", body).filter(valid)
    decoded = decoded.withColumns(
        {"_dt": iso_instant(c("detected_at")), "_rt": iso_instant(c("resolved_at"))}
    ).filter(
        (c("detected_at").isNull() | F.col("_dt").isNotNull())
        & (c("resolved_at").isNull() | F.col("_rt").isNotNull())
    )
    return decoded.select(
        "topic_partition",
        "msg_offset",
        "arrived_at",
        c("incident_id").alias("incident_id"),
        c("severity").alias("severity"),
        c("status").alias("status"),
        F.col("_dt").alias("detected_at"),
        F.col("_rt").alias("resolved_at"),
        c("classification").alias("classification"),
        c("affected_components").alias("affected_components"),
        c("root_cause_explanation").alias("root_cause_explanation"),
        c("recommended_remediations").alias("recommended_remediations"),
        c("metadata").alias("metadata_json"),
    )


def joined_components(components: Column) -> Column:
    return F.array_join(components, ",")


def joined_steps(steps: Column) -> Column:
    return F.array_join(steps, ";")


def metadata_text(metadata_json: Column) -> Column:
    return F.coalesce(metadata_json, F.lit("{}"))


def flatten_incidents(decoded: DataFrame) -> DataFrame:
    """Decoded incidents in the stored text shape (lists joined, metadata text)."""
    return decoded.select(
        "topic_partition",
        "msg_offset",
        "incident_id",
        joined_components(F.col("affected_components")).alias("affected_components"),
        joined_steps(F.col("recommended_remediations")).alias("recommended_remediations"),
        metadata_text(F.col("metadata_json")).alias("metadata"),
    )


def upsert_incidents(store: DataFrame, decoded: DataFrame) -> DataFrame:
    """Apply decoded incident messages to the store, last write wins.

    Per id the last message sets severity, status, resolved_at,
    classification, cause, components, steps and metadata. ``detected_at``
    keeps the stored value, or the first message's for new ids;
    ``resolution_notes`` and ``created_at`` keep the stored values.
    ``updated_at`` becomes the arrival time of the last message applied.
    A re-sent OPEN incident reopens a resolved one; notes are kept.
    """
    fields = [
        "severity",
        "status",
        "resolved_at",
        "classification",
        "affected_components",
        "root_cause_explanation",
        "recommended_remediations",
        "metadata_json",
    ]
    ordered = decoded.withColumn("_ord", arrival_order())
    latest = ordered.groupBy("incident_id").agg(
        F.max_by(F.struct(*fields), F.col("_ord")).alias("_last"),
        F.min_by(F.col("detected_at"), F.col("_ord")).alias("_first_detected"),
        F.min("arrived_at").alias("_first_arrival"),
        F.max("arrived_at").alias("_last_arrival"),
    )
    s = store.alias("s")
    m = latest.alias("m")
    joined = s.join(m, F.col("s.incident_id") == F.col("m.incident_id"), "full_outer")
    has_msg = F.col("m.incident_id").isNotNull()
    stored = F.col("s.incident_id").isNotNull()

    def last(field: str) -> Column:
        return F.col(f"m._last.{field}")

    def pick(new: Column, old: str) -> Column:
        return F.when(has_msg, new).otherwise(F.col(f"s.{old}"))

    return joined.select(
        F.coalesce(F.col("s.incident_id"), F.col("m.incident_id")).alias("incident_id"),
        pick(last("severity"), "severity").alias("severity"),
        pick(last("status"), "status").alias("status"),
        F.when(stored, F.col("s.detected_at")).otherwise(F.col("m._first_detected")).alias(
            "detected_at"
        ),
        pick(last("resolved_at"), "resolved_at").alias("resolved_at"),
        pick(last("classification"), "classification").alias("classification"),
        pick(joined_components(last("affected_components")), "affected_components").alias(
            "affected_components"
        ),
        pick(last("root_cause_explanation"), "root_cause_explanation").alias(
            "root_cause_explanation"
        ),
        pick(joined_steps(last("recommended_remediations")), "recommended_remediations").alias(
            "recommended_remediations"
        ),
        pick(metadata_text(last("metadata_json")), "metadata").alias("metadata"),
        F.col("s.resolution_notes").alias("resolution_notes"),
        F.when(stored, F.col("s.created_at")).otherwise(F.col("m._first_arrival")).alias(
            "created_at"
        ),
        F.when(
            has_msg,
            F.greatest(F.col("s.updated_at"), F.col("m._last_arrival")),
        )
        .otherwise(F.col("s.updated_at"))
        .alias("updated_at"),
    )


def resolve_incidents(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Mark requested incidents RESOLVED with time and notes; ignore unknown ids.

    Requests apply in ``requested_at`` order, ties by resolution ascending
    with null first; the last request of an id wins. ``updated_at`` and all
    other columns stay as stored.
    """
    order = F.struct(
        F.col("requested_at"), F.col("resolution").isNotNull(), F.col("resolution")
    )
    last = requests.groupBy("incident_id").agg(
        F.max_by(F.struct("requested_at", "resolution"), order).alias("_req")
    )
    joined = store.join(last, "incident_id", "left")
    hit = F.col("_req").isNotNull()
    return joined.select(
        "incident_id",
        "severity",
        F.when(hit, F.lit("RESOLVED")).otherwise(F.col("status")).alias("status"),
        "detected_at",
        F.when(hit, F.col("_req.requested_at")).otherwise(F.col("resolved_at")).alias(
            "resolved_at"
        ),
        "classification",
        "affected_components",
        "root_cause_explanation",
        "recommended_remediations",
        "metadata",
        F.when(hit, F.coalesce(F.col("_req.resolution"), F.lit(""))).otherwise(
            F.col("resolution_notes")
        ).alias("resolution_notes"),
        "created_at",
        "updated_at",
    )


_ARRIVAL = "struct<a: timestamp, p: int, o: bigint>"
_SENT_FIELDS = (
    "severity", "status", "resolved_at", "classification", "affected_components",
    "root_cause_explanation", "recommended_remediations", "metadata",
)
CHANGE_SCHEMA = (
    f"incident_id string, first struct<at: {_ARRIVAL}, detected_at: timestamp>, "
    f"last struct<at: {_ARRIVAL}, "
    + ", ".join(f"{f}: {'timestamp' if f == 'resolved_at' else 'string'}" for f in _SENT_FIELDS)
    + ">, request struct<requested_at: timestamp, noted: boolean, resolution: string>"
)


def sent_changes(decoded: DataFrame) -> DataFrame:
    """What decoded incident messages change, per incident: its first and its last message."""
    at = arrival_order()
    text = decoded.withColumns({
        "affected_components": joined_components(F.col("affected_components")),
        "recommended_remediations": joined_steps(F.col("recommended_remediations")),
        "metadata": metadata_text(F.col("metadata_json"))})
    rows = text.select(
        "incident_id", F.struct(at.alias("at"), "detected_at").alias("first"),
        F.struct(at.alias("at"), *_SENT_FIELDS).alias("last"))
    return merge_changes(_as_changes(rows))


def requested_changes(requests: DataFrame) -> DataFrame:
    """What resolve requests change, per incident: the last request."""
    request = F.struct("requested_at", F.col("resolution").isNotNull().alias("noted"), "resolution")
    return merge_changes(_as_changes(requests.select("incident_id", request.alias("request"))))


def _as_changes(rows: DataFrame) -> DataFrame:
    empty = rows.sparkSession.createDataFrame([], CHANGE_SCHEMA)
    return empty.unionByName(rows, allowMissingColumns=True)


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per incident from any number of changes, in whatever order they came.

    First and last are a minimum and a maximum by arrival, so batches may be
    cut and delivered in any way, and repeating one changes nothing.
    """
    return changes.groupBy("incident_id").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("request").alias("request"))


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored incidents after all changes, as if these had come one by one in order of time.

    Messages act as in ``upsert_incidents`` and requests as in ``resolve_incidents``;
    at equal times messages act first. A request for an incident that is neither
    stored nor sent by then changes nothing.
    """
    stored_rows = store.withColumn("_stored", F.lit(True)).alias("s")
    joined = stored_rows.join(merge_changes(changes).alias("c"), "incident_id", "full_outer")
    stored, sent = F.col("_stored").isNotNull(), F.col("c.last").isNotNull()
    when = F.col("c.request.requested_at")
    asked = F.coalesce(when.isNotNull() & (stored | (when >= F.col("c.first.at.a"))), F.lit(False))
    resolved = asked & (~sent | (when >= F.col("c.last.at.a")))
    new = {name: F.when(sent, F.col(f"c.last.{name}")).otherwise(F.col(f"s.{name}")) for name in _SENT_FIELDS}
    new |= {
        "status": F.when(resolved, F.lit("RESOLVED")).otherwise(new["status"]),
        "resolved_at": F.when(resolved, when).otherwise(new["resolved_at"]),
        "detected_at": F.when(stored, F.col("s.detected_at")).otherwise(F.col("c.first.detected_at")),
        "resolution_notes": F.when(asked, F.coalesce("c.request.resolution", F.lit(""))).otherwise(F.col("s.resolution_notes")),
        "created_at": F.coalesce("s.created_at", "c.first.at.a"),
        "updated_at": F.greatest("s.updated_at", "c.last.at.a"),
    }
    return joined.where(stored | sent).select(
        "incident_id", *[new[name].alias(name) for name in STORE_COLUMNS if name != "incident_id"])


SIMILAR_COLUMNS = [
    "incident_id",
    "severity",
    "status",
    "detected_at",
    "classification",
    "root_cause_explanation",
    "recommended_remediations",
]


def newest_by_class(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently detected incidents of every classification.

    Ordered by ``detected_at`` descending with nulls first, ties by id. The
    rank filter becomes a per-partition top-k before the shuffle, so a large
    class never reaches one task whole.
    """
    w = Window.partitionBy("classification").orderBy(
        F.col("detected_at").desc_nulls_first(), F.col("incident_id").asc()
    )
    return (
        incidents.filter(F.col("classification").isNotNull())
        .select(*SIMILAR_COLUMNS)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def similar_incidents(incidents: DataFrame, classification: str, k: int = 10) -> DataFrame:
    """The ``k`` newest incidents of one classification (exact text), any status."""
    return newest_by_class(incidents.filter(F.col("classification") == classification), k)


def incident_backlog(incidents: DataFrame) -> DataFrame:
    """OPEN and INVESTIGATING incidents per classification and severity."""
    return (
        incidents.filter(F.col("status").isin("OPEN", "INVESTIGATING"))
        .groupBy("classification", "severity")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.min("detected_at").alias("oldest_detected_at"),
        )
    )


def time_to_resolve(incidents: DataFrame) -> DataFrame:
    """Mean and longest detection-to-resolution time, in hours, per classification."""
    hours = (
        F.unix_micros(F.col("resolved_at")) - F.unix_micros(F.col("detected_at"))
    ) / F.lit(3_600_000_000.0)
    return (
        incidents.filter(
            (F.col("status") == "RESOLVED")
            & F.col("detected_at").isNotNull()
            & F.col("resolved_at").isNotNull()
        )
        .withColumn("_h", hours)
        .groupBy("classification")
        .agg(
            F.count(F.lit(1)).alias("resolved_count"),
            F.avg("_h").alias("mean_hours"),
            F.max("_h").alias("max_hours"),
        )
    )


def incident_tables(affected_components: Column) -> Column:
    """Table names in a joined component list: parts that are not check types."""
    parts = F.split(affected_components, ",")
    return F.filter(
        parts, lambda p: (F.length(p) > 0) & ~p.isin(*CHECK_TYPES)
    )


def reopen_rate(store: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per classification: resolved incidents and how many a later message reopens.

    A stored RESOLVED incident is reopened when a message for it arrives
    after its ``resolved_at`` (or any message, when that time is unknown)
    with status OPEN or INVESTIGATING; the store's last-write-wins upsert
    would set it back to open. Messages are reduced to one row per incident
    before the join.
    """
    reopening = (
        decoded.filter(F.col("status").isin("OPEN", "INVESTIGATING"))
        .groupBy("incident_id")
        .agg(F.max("arrived_at").alias("_last_reopen"))
    )
    resolved = store.filter(F.col("status") == "RESOLVED").select(
        "incident_id", "classification", "resolved_at"
    )
    joined = resolved.join(reopening, "incident_id", "left")
    reopened = F.col("_last_reopen").isNotNull() & (
        F.col("resolved_at").isNull() | (F.col("_last_reopen") > F.col("resolved_at"))
    )
    return (
        joined.groupBy("classification")
        .agg(F.count(F.lit(1)).alias("resolved_count"), F.count_if(reopened).alias("reopened_count"))
        .withColumn(
            "reopen_rate", F.col("reopened_count").cast("double") / F.col("resolved_count").cast("double")
        )
    )
