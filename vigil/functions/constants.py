"""Enumerations, thresholds and the rule tables of the incident diagnosis."""

# Event types an event message may carry.
EVENT_TYPES = ("USER_CREATED", "ORDER_PLACED", "PAYMENT_PROCESSED", "PRODUCT_VIEWED")

# Data-quality check types and statuses.
CHECK_TYPES = (
    "ROW_COUNT_ANOMALY",
    "NULL_RATE",
    "VALUE_DISTRIBUTION",
    "SCHEMA_DRIFT",
    "MISSING_PARTITION",
)
CHECK_STATUSES = ("PASSED", "FAILED", "WARNING")

# Incident severities and statuses.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
INCIDENT_STATUSES = ("OPEN", "INVESTIGATING", "RESOLVED", "FALSE_POSITIVE")

# Default schema version and the version every event should carry.
DEFAULT_SCHEMA_VERSION = "1.0"

# Tables watched by the row-count monitor.
RAW_EVENTS_TABLE = "raw_events"
METRIC_TABLES = (
    "analytics_daily_revenue",
    "analytics_user_funnel",
    "analytics_user_retention",
)

# Grading thresholds (all comparisons strict).
ROW_COUNT_FAILED_PCT = 50.0
ROW_COUNT_WARNING_PCT = 25.0
NULL_RATE_FAILED_PCT = 10.0
NULL_RATE_WARNING_PCT = 5.0
SEVERITY_CRITICAL_VALUE = 50.0

# Failed checks of one table and type that make one incident.
GROUP_SIZE = 3

# Classification of a failure group by the type of its first check.
CLASSIFICATION_BY_CHECK_TYPE = {
    "ROW_COUNT_ANOMALY": "DATA_INGESTION_FAILURE",
    "NULL_RATE": "DATA_QUALITY_DEGRADATION",
    "SCHEMA_DRIFT": "SCHEMA_COMPATIBILITY_ISSUE",
    "MISSING_PARTITION": "BATCH_JOB_FAILURE",
}
UNKNOWN_CLASSIFICATION = "UNKNOWN_DATA_ISSUE"

# Likely-cause sentences per classification; %s is the table name.
ROOT_CAUSE_TEMPLATES = {
    "DATA_INGESTION_FAILURE": (
        "Row counts of %s moved sharply, so ingestion into it or its upstream "
        "source was probably disrupted."
    ),
    "DATA_QUALITY_DEGRADATION": (
        "Null values rose in %s, so a validation step or a transformation "
        "feeding it has probably failed."
    ),
    "SCHEMA_COMPATIBILITY_ISSUE": (
        "Unexpected schema versions reached %s, so an upstream schema change "
        "has probably broken compatibility."
    ),
    "BATCH_JOB_FAILURE": (
        "Expected partitions of %s are missing, so the batch job that builds "
        "it probably failed or did not run."
    ),
}
GENERIC_ROOT_CAUSE = (
    "Repeated data-quality checks failed; the cause is not clear from the "
    "check type and needs investigation."
)

# Steps per classification: which job shows the fault, and what its answer means.
REMEDIATION_STEPS = {
    "DATA_INGESTION_FAILURE": [
        "Run ingest_hourly_accounting: an hour with few messages points to the sender, many dead ones to their format",
        "If messages were rejected, fix the cause that event_dead_letters names and send them again",
        "Run refresh_daily_metrics once the missing events are stored, so that the affected days are counted anew",
    ],
    "DATA_QUALITY_DEGRADATION": [
        "Run null_rate_history to find the hour in which a column began to lose its values",
        "Compare event_type_mix_by_hour around that hour: a type that appears or vanishes names the sender to ask",
        "Use affected_tables to list the inputs of the table and repair the first one with the same gap",
    ],
    "SCHEMA_COMPATIBILITY_ISSUE": [
        "Run schema_drift_history to see which version arrived first, and when",
        "Decide whether that version is accepted; if so, extend the parser and its tests before more of it is stored",
        "Ask downstream_dependencies which jobs read the table and rerun those that ran since",
    ],
    "BATCH_JOB_FAILURE": [
        "Use affected_tables to find the job that writes the missing partition and the tables it waits for",
        "Rerun that job for the missing dates only; write_event_partitions shows which dates exist",
        "Run impact_analysis from the table and rerun what was built without the partition",
    ],
}
GENERIC_REMEDIATION_STEPS = [
    "Open checks_daily_summary for the table and note on which day its checks began to fail",
    "Look up similar_incidents and try first what resolved the latest of them",
]

# Name recorded in incident metadata when the rules produced the diagnosis.
RULES_PROVIDER = "rules"
