"""Explicit schemas of the stored tables and message topics, and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "topic_partition int, msg_offset bigint, msg_key string, msg_value string, "
    "arrived_at timestamp"
)

SCHEMAS = {
    "event_log": (
        "event_id string, event_type string, event_time timestamp, user_id string, "
        "schema_version string, properties_json string, ingested_at timestamp, "
        "message_key string"
    ),
    "event_messages": MESSAGE_SCHEMA,
    "check_messages": MESSAGE_SCHEMA,
    "incident_messages": MESSAGE_SCHEMA,
    "dead_letters": "letter_id string, raw_json string, error_message string, ingested_at timestamp",
    "count_snapshots": "table_name string, observed_at timestamp, row_count bigint",
    "incident_store": (
        "incident_id string, severity string, status string, detected_at timestamp, "
        "resolved_at timestamp, classification string, affected_components string, "
        "root_cause_explanation string, recommended_remediations string, "
        "metadata string, resolution_notes string, created_at timestamp, "
        "updated_at timestamp"
    ),
    "resolutions": "incident_id string, resolution string, requested_at timestamp",
    "lineage_nodes": (
        "node_label string, node_name string, node_type string, declared_at timestamp"
    ),
    "lineage_edges": (
        "src_label string, src_name string, rel string, dst_label string, "
        "dst_name string, declared_at timestamp"
    ),
    "model_replies": (
        "reply_id string, incident_id string, call_kind string, provider string, "
        "response_json string, replied_at timestamp"
    ),
}

EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "event_time",
    "user_id",
    "schema_version",
    "properties_json",
    "ingested_at",
    "message_key",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
