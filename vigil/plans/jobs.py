"""Jobs: each reads the tables of a data folder and runs one unit of work.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that
write (snapshots, dead letters, topics, baselines) do so under the
session's shared work folder (``spark.checkpoint.dir``) and return what
they wrote, read back. Parameters with defaults (evaluation times, the
classification looked up) are keyword arguments.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil import session
from vigil.functions.common import arrival_order, instant
from vigil.functions.constants import RAW_EVENTS_TABLE
from vigil.operators import (
    buyers,
    classifier,
    distributions,
    enrich,
    incidents,
    ingest,
    lineage,
    metrics,
    outages,
    partitions,
    quality,
    sketches,
    store,
)
from vigil.sources import snapshots
from vigil.sources.batches import read_batch, write_batch
from vigil.sources.messages import send_records, topic_records, write_messages
from vigil.sources.tables import EVENT_COLUMNS, SCHEMAS, read_table, table_path
from vigil.streaming.ingest import IngestTables, ingest_batch

UTC = dt.timezone.utc
# Evaluation times of the monitoring and metric jobs (UTC).
MONITOR_AS_OF = dt.datetime(2026, 12, 28, 12, 0, 0)
COUNTS_AS_OF = dt.datetime(2026, 12, 29, 0, 0, 0)
BUYERS_CUT = dt.datetime(2026, 12, 22, 0, 0, 0)
RETENTION_AS_OF = dt.date(2026, 12, 29)
HISTORY_FIRST = dt.datetime(2026, 10, 1, 1, 0, 0)
HISTORY_LAST = dt.datetime(2026, 12, 29, 0, 0, 0)
TREND_ORIGIN = dt.datetime(2026, 10, 1, 0, 0, 0, tzinfo=UTC)
RETENTION_LOOKBACK_DAYS = 30
CHECKS_TOPIC, INCIDENTS_TOPIC = "data-quality-checks", "incidents"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, name)


def _ts(value: dt.datetime) -> F.Column:
    return instant(value)


# ---------------------------------------------------------------- ingestion

def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = ingest.parse_events(_t(spark, data_dir, "event_messages"))
    return parsed.select("topic_partition", "msg_offset", "msg_key", "parsed", *ingest.PARSED_FIELDS)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    v = ingest.validate_events(ingest.parse_events(_t(spark, data_dir, "event_messages")))
    return v.select("topic_partition", "msg_offset", "valid", "reason")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    v = ingest.validated_messages(_t(spark, data_dir, "event_messages"))
    n = ingest.normalize_events(v.filter("valid"))
    return n.select("topic_partition", "msg_offset", *EVENT_COLUMNS)


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _t(spark, data_dir, "event_messages")
    event_log = _t(spark, data_dir, "event_log")
    v = ingest.validated_messages(messages)
    marked = ingest.mark_dropped_keys(v, event_log.select(F.col("message_key").alias("msg_key")))
    return marked.filter(~F.col("dropped")).select("topic_partition", "msg_offset", "msg_key", "valid")


def insert_if_absent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after inserting new ids, written as a new snapshot."""
    event_log = _t(spark, data_dir, "event_log")
    v = ingest.validated_messages(_t(spark, data_dir, "event_messages"))
    candidates = ingest.normalize_events(v.filter("valid")).withColumn("_ord", arrival_order())
    table = ingest.insert_if_absent(event_log, candidates.select(*EVENT_COLUMNS, "_ord"), "event_id", F.col("_ord"))
    target = session.new_folder(spark, "event_table")
    snapshots.write(table, target)
    return snapshots.read(spark, target, SCHEMAS["event_log"])


def _ingest(spark: SparkSession, data_dir: str, root: str) -> IngestTables:
    """Ingest the event topic of a data folder; what it adds lies under ``root``."""
    tables = IngestTables(table_path(data_dir, "event_log"), root)
    ingest_batch(_t(spark, data_dir, "event_messages"), tables, stream="job", batch_id=0)
    return tables


def ingest_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingestion; inserted rows are appended to the event table's new part."""
    session.prepare(spark)
    return _ingest(spark, data_dir, session.new_folder(spark, "ingest")).inserted(spark)


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead letters batch ingestion appends for rejected messages."""
    session.prepare(spark)
    return _ingest(spark, data_dir, session.new_folder(spark, "ingest")).dead_letters(spark)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-ingest stored dead letters under today's rules.

    Inserted events go to the event table's new part; letters that are still invalid stay
    dead letters. A rerun replaces both, so it adds no duplicates.
    """
    letters = _t(spark, data_dir, "dead_letters")
    tables = IngestTables(table_path(data_dir, "event_log"), session.new_folder(spark, "replay"))
    own = ("dead-letters", 0)
    found = ingest.replay_letters(letters, tables.event_table(spark, own))
    write_batch(found, f"{tables.root}/letters", *own)
    found = read_batch(spark, f"{tables.root}/letters", found.schema, *own)
    inserted = found.where("outcome = 'INSERTED'").withColumn("message_key", F.lit(None).cast("string"))
    write_batch(inserted.select(*EVENT_COLUMNS), f"{tables.root}/events", *own)
    dead = letters.join(found.where("outcome = 'DEAD'").select("letter_id"), "letter_id", "left_semi")
    write_batch(dead, f"{tables.root}/still_dead", *own)
    return found.drop("ingested_at")


def ingest_hourly_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = ingest.mark_outcomes(_t(spark, data_dir, "event_messages"), _t(spark, data_dir, "event_log"))
    return ingest.hourly_accounting(outcomes)


def dead_letter_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per arrival day and reason, to see which fault kinds grow."""
    outcomes = ingest.mark_outcomes(_t(spark, data_dir, "event_messages"), _t(spark, data_dir, "event_log"))
    return (
        outcomes.filter(F.col("outcome") == "dead")
        .groupBy(F.to_date("arrived_at").alias("day"), F.col("reason").alias("error_message"))
        .agg(F.count(F.lit(1)).alias("dead_count"))
    )


# ---------------------------------------------------------------- metrics

def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_revenue(_t(spark, data_dir, "event_log"))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_funnel(_t(spark, data_dir, "event_log"))


def user_retention(spark: SparkSession, data_dir: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    since = as_of - dt.timedelta(days=RETENTION_LOOKBACK_DAYS)
    return metrics.user_retention(_t(spark, data_dir, "event_log"), since=since)


def user_retention_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.user_retention(_t(spark, data_dir, "event_log"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, with what each viewed, ordered and spent."""
    return metrics.user_sessions(_t(spark, data_dir, "event_log"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _t(spark, data_dir, "event_log")
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return events.groupBy(metrics.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(lag_us > F.lit(3_600_000_000)).alias("late_count"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lateness_seconds"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def event_type_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event type (null included) among events ingested per hour.

    A producer that stops sending one type shows as a share dropping to
    zero. Counts are aggregated per (hour, type) first, so the share window
    sees at most five rows per hour.
    """
    counts = (
        _t(spark, data_dir, "event_log")
        .groupBy(F.date_trunc("hour", "ingested_at").alias("ingest_hour"), "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
    hour_total = F.sum("event_count").over(Window.partitionBy("ingest_hour"))
    return counts.withColumn("share", F.col("event_count").cast("double") / hour_total.cast("double"))


def write_event_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the event table partitioned by ``event_date``.

    Each event table has one such layout; readers see the old one until the new one is complete.
    """
    events = _t(spark, data_dir, "event_log").withColumn("event_date", metrics.event_date())
    source = hashlib.sha256(table_path(data_dir, "event_log").encode()).hexdigest()[:16]
    target = f"{session.work_root(spark)}/event_table_by_date/{source}"
    # Few files per date; a date with very many events is split.
    snapshots.write(events.hint("rebalance", "event_date"), target, partition_by=["event_date"])
    return snapshots.read(spark, target, SCHEMAS["event_log"] + ", event_date date")


def _metric_tables(events: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    since = as_of - dt.timedelta(days=RETENTION_LOOKBACK_DAYS)
    return {
        "analytics_daily_revenue": metrics.daily_revenue(events),
        "analytics_user_funnel": metrics.user_funnel(events),
        "analytics_user_retention": metrics.user_retention(events, since=since),
    }


def _refresh(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, IngestTables]:
    """Ingest, then recompute and upsert the metric rows of every touched date."""
    tables = _ingest(spark, data_dir, f"{root}/ingest")
    inserted = tables.inserted(spark)
    combined = tables.event_table(spark)
    touched = inserted.select(metrics.event_date().alias("date")).distinct()
    scoped = combined.filter(metrics.within_dates(touched))
    revenue = metrics.daily_revenue(scoped)
    funnel = metrics.user_funnel(scoped)
    now = _ts(dt.datetime.now(UTC).replace(tzinfo=None))
    for name, rows, key in (
        ("analytics_daily_revenue", revenue, "date"),
        ("analytics_user_funnel", funnel, "date"),
    ):
        path = f"{root}/{name}"
        base = snapshots.read(spark, path) if snapshots.exists(spark, path) else None
        snapshots.write(metrics.upsert_metrics(base, rows, key, now), path)
    retention_path = f"{root}/analytics_user_retention"
    base = snapshots.read(spark, retention_path) if snapshots.exists(spark, retention_path) else None
    cohorts = metrics.user_retention(
        combined, since=RETENTION_AS_OF - dt.timedelta(days=RETENTION_LOOKBACK_DAYS)
    )
    snapshots.write(metrics.upsert_metrics(base, cohorts, "cohort_date", now), retention_path)
    out_revenue = snapshots.read(spark, f"{root}/analytics_daily_revenue")
    out_funnel = snapshots.read(spark, f"{root}/analytics_user_funnel")
    refreshed = (
        touched.join(out_revenue.drop("created_at", "updated_at"), "date", "left")
        .join(out_funnel.drop("created_at", "updated_at"), "date", "left")
    )
    return refreshed, tables


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return _refresh(spark, data_dir, session.new_folder(spark, "metrics"))[0]


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric table as stored: revenue from history, then upserted after ingestion."""
    session.prepare(spark)
    root = session.new_folder(spark, "metrics")
    events = _t(spark, data_dir, "event_log")
    first = _ts(dt.datetime.now(UTC).replace(tzinfo=None))
    snapshots.write(
        metrics.upsert_metrics(None, metrics.daily_revenue(events), "date", first),
        f"{root}/analytics_daily_revenue",
    )
    _refresh(spark, data_dir, root)
    return snapshots.read(spark, f"{root}/analytics_daily_revenue")


def next_week_buyers(spark: SparkSession, data_dir: str, cut: dt.datetime = BUYERS_CUT) -> DataFrame:
    """Every known user's probability of an order in the coming week."""
    return buyers.score_buyers(_t(spark, data_dir, "event_log"), cut)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_active_users(_t(spark, data_dir, "event_log"))


def approx_order_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_order_amount_percentiles(_t(spark, data_dir, "event_log"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_users(_t(spark, data_dir, "event_log"))


# ---------------------------------------------------------------- quality

def table_row_counts(spark: SparkSession, data_dir: str, as_of: dt.datetime = COUNTS_AS_OF) -> DataFrame:
    events = _t(spark, data_dir, "event_log")
    tables = {RAW_EVENTS_TABLE: events, **_metric_tables(events, as_of.date())}
    return quality.table_row_counts(tables, _ts(as_of))


def _baselines(spark: SparkSession, snapshots_df: DataFrame, path: str) -> DataFrame:
    """Row-count baselines, persisted: known tables keep theirs, new tables are added."""
    fresh = quality.row_count_baselines(snapshots_df)
    if snapshots.exists(spark, path):
        known = snapshots.read(spark, path)
        fresh = known.unionByName(fresh.join(known.select("table_name"), "table_name", "left_anti"))
    snapshots.write(fresh, path)
    return snapshots.read(spark, path)


def _baseline_table(spark: SparkSession, data_dir: str) -> str:
    """The persisted baselines of one data folder, kept across runs."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{session.work_root(spark)}/row_count_baselines/{key}"


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _t(spark, data_dir, "count_snapshots")
    baselines = _baselines(spark, counts, _baseline_table(spark, data_dir))
    return quality.row_count_anomalies(counts, baselines).select(
        "table_name", "observed_at", "baseline_count", "current_count", "change_percent",
        "actual_value", "threshold", "status",
    )


def null_rates(spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF) -> DataFrame:
    return quality.null_rates(_t(spark, data_dir, "event_log"), as_of)


def null_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rate_history(_t(spark, data_dir, "event_log"), HISTORY_FIRST, HISTORY_LAST)


def schema_drift(spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF) -> DataFrame:
    return quality.schema_drift(_t(spark, data_dir, "event_log"), as_of)


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_drift_history(_t(spark, data_dir, "event_log"), HISTORY_FIRST, HISTORY_LAST)


def _alerts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime, root: str, events: DataFrame | None = None
) -> DataFrame:
    """Alerts of one monitoring round over ``events`` (the stored event table by default)."""
    counts = _t(spark, data_dir, "count_snapshots")
    events = _t(spark, data_dir, "event_log") if events is None else events
    baselines = _baselines(spark, counts, _baseline_table(spark, data_dir))
    return quality.quality_alerts(
        quality.row_count_anomalies(counts, baselines),
        quality.null_rates(events, as_of),
        quality.schema_drift(events, as_of),
        as_of,
    )


def quality_monitoring_run(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF
) -> DataFrame:
    """One monitoring round; alerts are published to the checks topic folder."""
    session.prepare(spark)
    root = session.new_folder(spark, "monitoring")
    alerts_path = f"{root}/alerts"
    snapshots.write(_alerts(spark, data_dir, as_of, root), alerts_path)
    alerts = snapshots.read(spark, alerts_path)
    write_messages(quality.alert_messages(alerts), f"{root}/checks_topic")
    return alerts


def publish_quality_alerts(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF
) -> DataFrame:
    session.prepare(spark)
    root = session.new_folder(spark, "monitoring")
    topic = f"{root}/checks_topic"
    write_messages(quality.alert_messages(_alerts(spark, data_dir, as_of, root)), topic)
    return spark.read.schema("msg_key string, msg_value string").parquet(topic)


def checks_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.daily_check_summary(incidents.decode_checks(_t(spark, data_dir, "check_messages")))


def row_count_trend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count_trend_anomalies(_t(spark, data_dir, "count_snapshots"), TREND_ORIGIN)


def value_distribution_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily shifts in order and payment amounts; those that don't pass are published as checks."""
    events = _t(spark, data_dir, "event_log")
    root = session.new_folder(spark, "distributions")
    snapshots.write(distributions.distribution_checks(events), f"{root}/checks")
    checks = snapshots.read(spark, f"{root}/checks")
    write_messages(quality.alert_messages(distributions.distribution_alerts(checks)), f"{root}/checks_topic")
    return checks


def missing_partition_checks(
    spark: SparkSession, data_dir: str, metric_tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Days for which a monitored table has no data; these are published as checks.

    ``metric_tables`` names the stored metric tables to check. Without it, the metrics are
    computed from the event table in their place.
    """
    events = _t(spark, data_dir, "event_log").withColumn("event_date", metrics.event_date())
    stored = metric_tables or {
        "analytics_daily_revenue": metrics.daily_revenue(events),
        "analytics_user_funnel": metrics.user_funnel(events),
        "analytics_user_retention": metrics.user_retention(events),
    }
    keyed = {name: (rows, "cohort_date" if "cohort_date" in rows.columns else "date") for name, rows in stored.items()}
    root = session.new_folder(spark, "partitions")
    found = partitions.partition_checks(
        {RAW_EVENTS_TABLE: (events, "event_date")} | keyed, HISTORY_FIRST.date(), MONITOR_AS_OF.date())
    snapshots.write(found, f"{root}/checks")
    checks = snapshots.read(spark, f"{root}/checks")
    write_messages(quality.alert_messages(partitions.partition_alerts(checks)), f"{root}/checks_topic")
    return checks


def quality_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each monitored table was failing a kind of check, from the first failure to the next pass."""
    return outages.quality_outages(incidents.decode_checks(_t(spark, data_dir, "check_messages")))


# ---------------------------------------------------------------- incidents

def decode_check_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.decode_checks(_t(spark, data_dir, "check_messages"))


def _groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.group_failures(incidents.decode_checks(_t(spark, data_dir, "check_messages")))


_KEY = ["table_name", "check_type", "group_no"]


def group_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _groups(spark, data_dir).drop("checks")


def classify_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.classify_incidents(_groups(spark, data_dir)).select(*_KEY, "classification")


def incident_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_severity(_groups(spark, data_dir)).select(*_KEY, "severity")


def affected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.affected_components(_groups(spark, data_dir)).select(*_KEY, "affected_components")


def explain_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    g = incidents.explain_root_cause(incidents.classify_incidents(_groups(spark, data_dir)))
    return g.select(*_KEY, "classification", "root_cause_explanation")


def recommend_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    g = incidents.recommend_remediations(incidents.classify_incidents(_groups(spark, data_dir)))
    return g.select(
        *_KEY,
        "classification",
        "recommended_remediations",
        F.size("recommended_remediations").cast("int").alias("step_count"),
    )


def build_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.build_incidents(_groups(spark, data_dir))


def detect_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch detection over the whole checks topic; incidents are published."""
    session.prepare(spark)
    root = session.new_folder(spark, "detection")
    snapshots.write(build_incidents(spark, data_dir), f"{root}/incidents")
    found = snapshots.read(spark, f"{root}/incidents")
    write_messages(incidents.incident_messages(found), f"{root}/incidents_topic")
    return found


def service_topic_records(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF, broker: dict[str, str] | None = None
) -> DataFrame:
    """A monitoring round's alerts and all detected incidents, sent to their topics.

    ``broker`` holds a message broker's options; without it the records go to a folder.
    """
    session.prepare(spark)
    root = session.new_folder(spark, "service_topics")
    alerts = topic_records(CHECKS_TOPIC, quality.alert_messages(_alerts(spark, data_dir, as_of, root)))
    found = topic_records(INCIDENTS_TOPIC, incidents.incident_messages(build_incidents(spark, data_dir)))
    # Written first, so that what is returned is what was sent.
    snapshots.write(alerts.unionByName(found), f"{root}/records")
    records = snapshots.read(spark, f"{root}/records")
    send_records(records, f"{root}/topics", broker)
    return records


def events_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    history = quality.null_rate_history(_t(spark, data_dir, "event_log"), HISTORY_FIRST, HISTORY_LAST)
    return incidents.group_null_rate_failures(history)


def diagnosis_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.diagnosis_prompts(_groups(spark, data_dir))


# ---------------------------------------------------------------- incident store

def decode_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.decode_incidents(_t(spark, data_dir, "incident_messages"))


def flatten_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.flatten_incidents(store.decode_incidents(_t(spark, data_dir, "incident_messages")))


def store_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incidents topic into the store, written as a new snapshot."""
    current = _t(spark, data_dir, "incident_store")
    decoded = store.decode_incidents(_t(spark, data_dir, "incident_messages"))
    target = session.new_folder(spark, "incident_store")
    snapshots.write(store.upsert_incidents(current, decoded).select(*store.STORE_COLUMNS), target)
    return snapshots.read(spark, target, SCHEMAS["incident_store"])


def apply_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.resolve_incidents(_t(spark, data_dir, "incident_store"), _t(spark, data_dir, "resolutions"))


def similar_incidents(
    spark: SparkSession, data_dir: str, classification: str = "DATA_QUALITY_DEGRADATION", k: int = 10
) -> DataFrame:
    rows = store.similar_incidents(_t(spark, data_dir, "incident_store"), classification, k)
    return rows.withColumn("rank", F.col("rank").cast("int"))


def similar_incidents_all_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = store.newest_by_class(_t(spark, data_dir, "incident_store"))
    return rows.withColumn("rank", F.col("rank").cast("int"))


def incident_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often resolved incidents are reopened by re-sent messages, per classification."""
    decoded = store.decode_incidents(_t(spark, data_dir, "incident_messages"))
    return store.reopen_rate(_t(spark, data_dir, "incident_store"), decoded)


def incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.incident_backlog(_t(spark, data_dir, "incident_store"))


def incident_time_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.time_to_resolve(_t(spark, data_dir, "incident_store"))


# ---------------------------------------------------------------- model replies

def extract_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.extract_completions(_t(spark, data_dir, "model_replies"))


def clean_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.clean_classifications(enrich.extract_completions(_t(spark, data_dir, "model_replies")))


def parse_remediations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.parse_remediations(enrich.extract_completions(_t(spark, data_dir, "model_replies")))


def model_vs_rules_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = enrich.clean_classifications(enrich.extract_completions(_t(spark, data_dir, "model_replies")))
    return enrich.model_vs_rules_agreement(labels, _t(spark, data_dir, "incident_store"))


def enrich_incidents_with_models(
    spark: SparkSession, data_dir: str, prefer: tuple[str, ...] = ("provider_a", "provider_b")
) -> DataFrame:
    """Stored incidents, diagnosed by the recorded replies of text models."""
    replies = enrich.recorded_answers(_t(spark, data_dir, "model_replies"), prefer)
    return enrich.enrich_incidents(_t(spark, data_dir, "incident_store"), replies)


def train_incident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.classify_with_holdout(_t(spark, data_dir, "incident_store"))


# ---------------------------------------------------------------- lineage

def refresh_lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge declarations: write the node and edge tables, return the edges."""
    nodes = _t(spark, data_dir, "lineage_nodes")
    edges = _t(spark, data_dir, "lineage_edges")
    root = session.new_folder(spark, "lineage")
    snapshots.write(lineage.merged_nodes(nodes, edges), f"{root}/nodes")
    snapshots.write(lineage.distinct_edges(edges), f"{root}/edges")
    return snapshots.read(spark, f"{root}/edges")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "lineage_edges")


def affected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.affected_tables(_edges(spark, data_dir)).withColumn("depth", F.col("depth").cast("int"))


def affected_tables_multi_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.affected_tables_multi_hop(_edges(spark, data_dir))


def downstream_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.downstream_dependencies(_edges(spark, data_dir))


def impact_analysis(spark: SparkSession, data_dir: str, source: str = RAW_EVENTS_TABLE) -> DataFrame:
    return lineage.impact_analysis(_edges(spark, data_dir), source)


def impact_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.impact_closure(_edges(spark, data_dir))


def lineage_cycle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.cycle_members(_edges(spark, data_dir))


def undeclared_lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.undeclared_nodes(_t(spark, data_dir, "lineage_nodes"), _edges(spark, data_dir))


def _open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incidents with the tables that they name."""
    return _t(spark, data_dir, "incident_store").filter(F.col("status") == "OPEN").select(
        "incident_id", "detected_at", store.incident_tables(F.col("affected_components")).alias("tables"))


def incident_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.blast_radius(_open_incidents(spark, data_dir), _edges(spark, data_dir))


def incident_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open incident, the upstream table that failed first, as its likely origin."""
    return lineage.incident_origins(_open_incidents(spark, data_dir), _edges(spark, data_dir))


# ---------------------------------------------------------------- scheduled round

def nightly_batch_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITOR_AS_OF) -> DataFrame:
    """One scheduled round: ingest, refresh metrics, check, detect, store.

    Returns one row per step with the number of rows it produced.
    """
    session.prepare(spark)
    root = session.new_folder(spark, "nightly")
    refreshed, tables = _refresh(spark, data_dir, f"{root}/metrics")
    alerts = _alerts(spark, data_dir, as_of, root, tables.event_table(spark))
    snapshots.write(alerts, f"{root}/alerts")
    write_messages(quality.alert_messages(snapshots.read(spark, f"{root}/alerts")), f"{root}/checks_topic")
    snapshots.write(build_incidents(spark, data_dir), f"{root}/incidents")
    found = snapshots.read(spark, f"{root}/incidents")
    write_messages(incidents.incident_messages(found), f"{root}/incidents_topic")
    current = _t(spark, data_dir, "incident_store")
    # What the round detected arrives at the store after all earlier messages.
    published = incidents.incident_messages(found).select(
        F.lit(-1).alias("topic_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        "msg_key", "msg_value", F.current_timestamp().alias("arrived_at"))
    decoded = store.decode_incidents(_t(spark, data_dir, "incident_messages").unionByName(published))
    snapshots.write(store.upsert_incidents(current, decoded).select(*store.STORE_COLUMNS), f"{root}/incident_store")
    steps = [
        ("events_inserted", tables.inserted(spark)),
        ("dead_letters", tables.dead_letters(spark)),
        ("metric_dates_refreshed", refreshed),
        ("quality_alerts", snapshots.read(spark, f"{root}/alerts")),
        ("incidents_detected", found),
        ("incidents_stored", snapshots.read(spark, f"{root}/incident_store")),
    ]
    out = None
    for name, df in steps:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("step"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
