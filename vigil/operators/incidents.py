"""Incident detection: decode checks, group repeated failures, diagnose.

FAILED checks of one ``(table_name, check_type)`` form disjoint groups of
three in arrival order; each full group becomes one OPEN incident with a
rule-based classification, severity, components, likely cause and
remediation steps. A null table name is a key value of its own.

Grouping needs each check's rank within its key. A plain window per key
would sort a hot key (one table can hold a large share of the checks) in a
single task, so ranks are computed in two phases: counts per (key, arrival
hour) give each hour's starting offset, then a window per (key, hour) ranks
locally. Each task holds one hour of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.common import is_json_object, iso_instant, stable_id, utc_iso
from vigil.functions.constants import (
    CHECK_STATUSES,
    CHECK_TYPES,
    CLASSIFICATION_BY_CHECK_TYPE,
    GENERIC_REMEDIATION_STEPS,
    GENERIC_ROOT_CAUSE,
    GROUP_SIZE,
    REMEDIATION_STEPS,
    ROOT_CAUSE_TEMPLATES,
    RULES_PROVIDER,
    SEVERITY_CRITICAL_VALUE,
    UNKNOWN_CLASSIFICATION,
)

CHECK_MESSAGE_SCHEMA = (
    "check_id string, table_name string, check_type string, status string, "
    "timestamp string, details string, threshold double, actual_value double"
)
_JSON_OPTIONS = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def decode_checks(messages: DataFrame) -> DataFrame:
    """Typed check rows from check messages; unreadable or unknown ones skipped.

    NaN and Infinity numbers are accepted; redeliveries count again.
    """
    body = F.from_json(F.col("msg_value"), CHECK_MESSAGE_SCHEMA, _JSON_OPTIONS)
    return (
        messages.withColumn("_c", body)
        .filter(
            is_json_object(F.col("msg_value"))
            & F.col("_c.check_type").isin(*CHECK_TYPES)
            & F.col("_c.status").isin(*CHECK_STATUSES)
        )
        .select(
            "topic_partition",
            "msg_offset",
            "arrived_at",
            F.col("_c.check_id").alias("check_id"),
            F.col("_c.table_name").alias("table_name"),
            F.col("_c.check_type").alias("check_type"),
            F.col("_c.status").alias("status"),
            iso_instant(F.col("_c.timestamp")).alias("check_time"),
            details_text(F.col("msg_value"), F.col("_c.details")).alias("details_json"),
            F.col("_c.threshold").alias("threshold"),
            F.col("_c.actual_value").alias("actual_value"),
        )
    )


def details_text(msg_value: Column, parsed: Column) -> Column:
    """The ``details`` object as sent.

    Re-serialising the parsed object would turn the non-finite numbers
    checks carry (``Infinity``, ``NaN``) into strings, so a flat object is
    taken from the message text as it is; nested objects fall back to the
    parsed text.
    """
    raw = F.regexp_extract(msg_value, r'"details"\s*:\s*(\{[^{}]*\})', 1)
    return F.when(parsed.isNotNull(), F.coalesce(F.nullif(raw, F.lit("")), parsed))


def rank_in_key(df: DataFrame, keys: list[str], order: Column, bucket: Column) -> DataFrame:
    """Add ``rank`` (1, 2, ...) within ``keys`` by ``order``, splitting hot keys.

    ``bucket`` must be non-decreasing in ``order`` (e.g. the hour of the
    leading order field). Key columns must be non-null.
    """
    df = df.withColumns({"_bucket": bucket, "_order": order})
    counts = df.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    local = Window.partitionBy(*keys, "_bucket").orderBy("_order")
    ranked = df.withColumn("_local", F.row_number().over(local)).join(
        offsets.select(*keys, "_bucket", "_offset"), [*keys, "_bucket"]
    )
    return ranked.withColumn("rank", F.col("_offset") + F.col("_local")).drop(
        "_bucket", "_order", "_local", "_offset"
    )


_GROUP_KEYS = ["_tn_null", "_tn", "check_type"]
CHECK_ITEM = (
    "rank bigint, check_id string, table_name string, check_type string, check_time timestamp, "
    "threshold double, actual_value double, details_json string, "
    "arrived_at timestamp, topic_partition int, msg_offset bigint"
)
#: Failures counted so far: each key's unfinished group, with the checks it has.
OPEN_GROUP_SCHEMA = f"table_name string, check_type string, group_no bigint, checks array<struct<{CHECK_ITEM}>>"


def _keyed(df: DataFrame) -> DataFrame:
    """Key columns that join and group a null table name like any other."""
    return df.withColumns({
        "_tn_null": F.col("table_name").isNull(), "_tn": F.coalesce(F.col("table_name"), F.lit(""))})


def _ranked_failures(checks: DataFrame) -> DataFrame:
    """FAILED checks with their rank within (table, type) in arrival order."""
    failed = _keyed(checks.filter(F.col("status") == "FAILED"))
    order = F.struct("arrived_at", "topic_partition", "msg_offset")
    return rank_in_key(failed, _GROUP_KEYS, order, F.date_trunc("hour", F.col("arrived_at")))


def _gathered(ranked: DataFrame, size: int) -> DataFrame:
    """Checks with consecutive ranks as groups of ``size``; a key's last group may be smaller."""
    item = F.struct(*[field.split()[0] for field in CHECK_ITEM.split(", ")])
    return (
        ranked.groupBy(*_GROUP_KEYS, "table_name", (F.floor((F.col("rank") - 1) / size) + 1).cast("bigint").alias("group_no"))
        .agg(F.sort_array(F.collect_list(item)).alias("checks"))
        .select("table_name", "check_type", "group_no", "checks")
    )


def _described(groups: DataFrame) -> DataFrame:
    return groups.select(
        "table_name",
        "check_type",
        "group_no",
        F.transform("checks", lambda c: c["check_id"]).alias("check_ids"),
        F.col("checks")[0]["check_time"].alias("first_check_time"),
        F.element_at("checks", -1)["check_time"].alias("last_check_time"),
        "checks",
    )


def group_failures(checks: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """Disjoint groups of ``size`` FAILED checks per (table, type) in arrival order.

    Warnings and passes neither join nor break a group; a trailing partial
    group forms nothing. Returns ``table_name, check_type, group_no,
    check_ids, first_check_time, last_check_time, checks`` where ``checks``
    is the ordered array of the group's checks.
    """
    return _described(_gathered(_ranked_failures(checks), size).filter(F.size("checks") == size))


def continue_groups(checks: DataFrame, unfinished: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """Groups that grow by ``checks``, which all arrived after those in ``unfinished``.

    ``unfinished`` and the result have the columns of ``OPEN_GROUP_SCHEMA``. New
    failures are ranked as in ``group_failures`` and their ranks continue
    those of the key's unfinished group.
    """
    known = _keyed(unfinished)
    counted = known.select(*_GROUP_KEYS, ((F.col("group_no") - 1) * size + F.size("checks")).alias("_n"))
    new = _ranked_failures(checks).join(counted, _GROUP_KEYS, "left").withColumn(
        "rank", F.col("rank") + F.coalesce("_n", F.lit(0)))
    carried = known.select(*_GROUP_KEYS, F.explode("checks").alias("c")).select("_tn_null", "_tn", "c.*")
    return _gathered(new.select(carried.columns).unionByName(carried), size)


def finished_groups(groups: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """The complete ones among groups, in the shape of ``group_failures``."""
    return _described(groups.filter(F.size("checks") == size))


def unfinished_groups(groups: DataFrame, before: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """What to count on from: each key's last group, or an empty one after a complete one."""
    last = groups.unionByName(before).groupBy("table_name", "check_type").agg(
        F.max(F.struct("group_no", F.size("checks").alias("n"), "checks")).alias("g"))
    full = F.col("g.n") == size
    return last.select(
        "table_name", "check_type", (F.col("g.group_no") + full.cast("bigint")).alias("group_no"),
        F.when(full, F.slice("g.checks", 1, 0)).otherwise(F.col("g.checks")).alias("checks"))


def classification_of(check_type: Column) -> Column:
    """Classification of a group by the type of its first check."""
    expr = None
    for ctype, label in CLASSIFICATION_BY_CHECK_TYPE.items():
        expr = (F.when if expr is None else expr.when)(check_type == ctype, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_CLASSIFICATION))


def classify_incidents(groups: DataFrame) -> DataFrame:
    return groups.withColumn("classification", classification_of(F.col("checks")[0]["check_type"]))


def severity_of(checks: Column, limit: float = SEVERITY_CRITICAL_VALUE) -> Column:
    """CRITICAL if any actual value exceeds ``limit`` (strictly), else HIGH.

    Null and NaN never count; +Infinity does.
    """
    over = F.exists(
        checks,
        lambda c: F.coalesce(
            (c["actual_value"] > F.lit(limit)) & ~F.isnan(c["actual_value"]), F.lit(False)
        ),
    )
    return F.when(over, F.lit("CRITICAL")).otherwise(F.lit("HIGH"))


def incident_severity(groups: DataFrame) -> DataFrame:
    return groups.withColumn("severity", severity_of(F.col("checks")))


def components_of(checks: Column) -> Column:
    """Distinct non-null table names and check types of the checks, sorted."""
    names = F.concat(
        F.transform(checks, lambda c: c["table_name"]),
        F.transform(checks, lambda c: c["check_type"]),
    )
    return F.array_sort(F.array_distinct(F.filter(names, lambda x: x.isNotNull())))


def affected_components(groups: DataFrame) -> DataFrame:
    return groups.withColumn("affected_components", components_of(F.col("checks")))


def root_cause_of(classification: Column, table_name: Column) -> Column:
    """A likely-cause sentence chosen by classification, naming the table."""
    name = F.coalesce(table_name, F.lit("an unnamed table"))
    expr = None
    for label, template in ROOT_CAUSE_TEMPLATES.items():
        sentence = F.format_string(template, name)
        expr = (F.when if expr is None else expr.when)(classification == label, sentence)
    return expr.otherwise(F.lit(GENERIC_ROOT_CAUSE))


def explain_root_cause(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "root_cause_explanation", root_cause_of(F.col("classification"), F.col("table_name"))
    )


def _steps(steps: list[str]) -> Column:
    return F.array(*[F.lit(s) for s in steps])


def remediations_of(classification: Column) -> Column:
    """Ordered remediation steps for a classification."""
    expr = None
    for label, steps in REMEDIATION_STEPS.items():
        expr = (F.when if expr is None else expr.when)(classification == label, _steps(steps))
    return expr.otherwise(_steps(GENERIC_REMEDIATION_STEPS))


def recommend_remediations(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "recommended_remediations", remediations_of(F.col("classification"))
    )


INCIDENT_COLUMNS = [
    "table_name",
    "check_type",
    "group_no",
    "incident_id",
    "severity",
    "status",
    "detected_at",
    "resolved_at",
    "classification",
    "affected_components",
    "root_cause_explanation",
    "recommended_remediations",
    "metadata_json",
]


def incident_id_of(table_name: Column, check_type: Column, group_no: Column) -> Column:
    """Deterministic incident id of a failure group."""
    return stable_id(F.lit("incident"), table_name, check_type, group_no)


def build_incidents(groups: DataFrame, provider: str = RULES_PROVIDER, *kept: Column) -> DataFrame:
    """One OPEN incident per failure group, diagnosed by the rules; ``kept`` adds columns of the group."""
    g = recommend_remediations(
        explain_root_cause(affected_components(incident_severity(classify_incidents(groups))))
    )
    metadata = F.to_json(
        F.struct(
            F.size("checks").alias("check_count"),
            utc_iso(F.col("first_check_time")).alias("first_check_time"),
            utc_iso(F.col("last_check_time")).alias("last_check_time"),
            F.lit(provider).alias("ai_provider"),
        ),
        {"ignoreNullFields": "false"},
    )
    return g.withColumns(
        {
            "incident_id": incident_id_of(F.col("table_name"), F.col("check_type"), F.col("group_no")),
            "status": F.lit("OPEN"),
            "detected_at": F.col("last_check_time"),
            "resolved_at": F.lit(None).cast("timestamp"),
            "metadata_json": metadata,
        }
    ).select(*INCIDENT_COLUMNS, *kept)


def incident_messages(incidents: DataFrame) -> DataFrame:
    """Incidents as topic messages: key ``incident_id``, value the incident JSON."""
    value = F.to_json(
        F.struct(
            "incident_id",
            "severity",
            "status",
            utc_iso(F.col("detected_at")).alias("detected_at"),
            utc_iso(F.col("resolved_at")).alias("resolved_at"),
            "classification",
            "affected_components",
            "root_cause_explanation",
            "recommended_remediations",
            F.parse_json(F.col("metadata_json")).alias("metadata"),
        )
    )
    return incidents.select(F.col("incident_id").alias("msg_key"), value.alias("msg_value"))


def group_null_rate_failures(history: DataFrame, size: int = GROUP_SIZE) -> DataFrame:
    """Incidents from replayed null-rate checks of the event table.

    All FAILED rows share one key (the event table and NULL_RATE), so
    columns mix: ordered by ``evaluated_at`` then ``column_name``, every
    ``size`` consecutive checks form a group.
    """
    failed = history.filter(F.col("status") == "FAILED").withColumn("_one", F.lit(0))
    order = F.struct("evaluated_at", "column_name")
    ranked = rank_in_key(failed, ["_one"], order, F.date_trunc("day", F.col("evaluated_at")))
    ranked = ranked.withColumn("group_no", F.floor((F.col("rank") - 1) / size) + 1)
    item = F.struct("rank", "evaluated_at", "column_name", "actual_value")
    groups = (
        ranked.groupBy("group_no")
        .agg(F.sort_array(F.collect_list(item)).alias("checks"))
        .filter(F.size("checks") == size)
    )
    return groups.select(
        F.col("group_no").cast("bigint").alias("group_no"),
        F.lit(CLASSIFICATION_BY_CHECK_TYPE["NULL_RATE"]).alias("classification"),
        severity_of(F.col("checks")).alias("severity"),
        F.lit("OPEN").alias("status"),
        F.col("checks")[0]["evaluated_at"].alias("first_check_time"),
        F.element_at("checks", -1)["evaluated_at"].alias("detected_at"),
        F.array_sort(F.array_distinct(F.transform("checks", lambda c: c["column_name"]))).alias(
            "columns"
        ),
    )


def daily_check_summary(checks: DataFrame) -> DataFrame:
    """Decoded checks counted per (UTC day, table, type, status)."""
    return checks.groupBy(
        F.to_date("check_time").alias("day"), "table_name", "check_type", "status"
    ).agg(F.count(F.lit(1)).alias("check_count"))
