"""Data-quality checks: row counts, row-count anomalies, null rates, drift.

Every check row carries a ``status`` (PASSED, WARNING, FAILED), a
``threshold`` and an ``actual_value``; non-passing rows become alerts. The
trailing-hour checks take one evaluation time, or replay every whole hour of
a span in one pass: a row with ingestion time ``x`` falls in the window
``(t - 1 hour, t]`` of exactly one whole hour ``t`` (``x`` rounded up to the
hour), so the replay is one aggregation, not one scan per hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.common import instant, stable_id, utc_iso
from vigil.functions.constants import (
    DEFAULT_SCHEMA_VERSION,
    NULL_RATE_FAILED_PCT,
    NULL_RATE_WARNING_PCT,
    RAW_EVENTS_TABLE,
    ROW_COUNT_FAILED_PCT,
    ROW_COUNT_WARNING_PCT,
)

# Columns of the event table whose null rate is monitored.
NULL_RATE_COLUMNS = ("user_id", "event_time", "event_type")
HOUR = dt.timedelta(hours=1)


def grade(value: Column, failed: float, warning: float) -> Column:
    """FAILED above ``failed``, WARNING above ``warning``, else PASSED (strict)."""
    return (
        F.when(value > F.lit(failed), F.lit("FAILED"))
        .when(value > F.lit(warning), F.lit("WARNING"))
        .otherwise(F.lit("PASSED"))
    )


def table_row_counts(tables: dict[str, DataFrame], observed_at: Column) -> DataFrame:
    """One row per named table: ``table_name, observed_at, row_count``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), observed_at.alias("observed_at"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_baselines(snapshots: DataFrame) -> DataFrame:
    """Each table's first observation: earliest time, ties to the smaller count."""
    clean = snapshots.filter(F.col("row_count").isNotNull())
    first = clean.groupBy("table_name").agg(
        F.min(F.struct("observed_at", "row_count")).alias("_b")
    )
    return first.select(
        "table_name",
        F.col("_b.observed_at").alias("baseline_at"),
        F.col("_b.row_count").alias("baseline_count"),
    )


def row_count_anomalies(snapshots: DataFrame, baselines: DataFrame | None = None) -> DataFrame:
    """Grade each observation by its percent change from the table's baseline.

    Null counts are ignored and identical rows count once. The baseline
    emits nothing and never changes; a zero baseline gives 0.0 for a zero
    count and +Infinity otherwise. Graded on the absolute change: above 50
    FAILED, above 25 WARNING.
    """
    obs = (
        snapshots.filter(F.col("row_count").isNotNull())
        .select("table_name", "observed_at", "row_count")
        .distinct()
    )
    if baselines is None:
        baselines = row_count_baselines(obs)
    joined = obs.join(baselines, "table_name").filter(
        F.col("observed_at") > F.col("baseline_at")
    )
    b = F.col("baseline_count").cast("double")
    c = F.col("row_count").cast("double")
    change = (
        F.when(F.col("baseline_count") == 0,
               F.when(F.col("row_count") == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
        .otherwise((c - b) / b * F.lit(100.0))
    )
    return joined.select(
        "table_name",
        "observed_at",
        "baseline_count",
        F.col("row_count").alias("current_count"),
        change.alias("change_percent"),
    ).withColumns(
        {
            "actual_value": F.abs(F.col("change_percent")),
            "threshold": F.lit(ROW_COUNT_FAILED_PCT),
        }
    ).withColumn(
        "status", grade(F.col("actual_value"), ROW_COUNT_FAILED_PCT, ROW_COUNT_WARNING_PCT)
    )


def _null_rate_rows(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot per-column null counts into graded null-rate rows."""
    stacked = counted.select(
        *keys,
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("_nulls"))
                    for c in NULL_RATE_COLUMNS
                ]
            )
        ).alias("_c"),
    )
    rate = F.col("_c._nulls").cast("double") / F.col("_rows").cast("double") * F.lit(100.0)
    return stacked.select(
        *keys,
        F.col("_c.column_name").alias("column_name"),
        rate.alias("null_rate_percent"),
    ).withColumns(
        {
            "status": grade(F.col("null_rate_percent"), NULL_RATE_FAILED_PCT, NULL_RATE_WARNING_PCT),
            "threshold": F.lit(NULL_RATE_FAILED_PCT),
            "actual_value": F.col("null_rate_percent"),
        }
    )


def _null_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in NULL_RATE_COLUMNS
    ]


def _trailing_hour(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    return events.filter(
        (F.col("ingested_at") > instant(as_of - HOUR)) & (F.col("ingested_at") <= instant(as_of))
    )


def null_rates(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Null rates of user, time and type among rows ingested in ``(as_of - 1h, as_of]``.

    One shared scan and aggregate; an empty window gives no rows. The event
    time is named ``timestamp``, as in event and check messages.
    """
    counted = _trailing_hour(events, as_of).agg(*_null_counts()).filter(F.col("_rows") > 0)
    return _null_rate_rows(counted, []).replace({"event_time": "timestamp"}, subset="column_name").select(
        "column_name", "null_rate_percent", "status", "threshold", "actual_value"
    )


def evaluation_hour(col: str = "ingested_at") -> Column:
    """The whole hour ``t`` with ``t - 1 hour < x <= t``: ``x`` rounded up."""
    x = F.col(col)
    floor = F.date_trunc("hour", x)
    return F.when(floor == x, x).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def _in_span(events: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    return events.filter(
        (F.col("ingested_at") > instant(first - HOUR)) & (F.col("ingested_at") <= instant(last))
    )


def null_rate_history(events: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """The trailing-hour null-rate check at every whole hour from ``first`` to ``last``."""
    counted = (
        _in_span(events, first, last)
        .groupBy(evaluation_hour().alias("evaluated_at"))
        .agg(*_null_counts())
    )
    return _null_rate_rows(counted, ["evaluated_at"])


def _drift_rows(counted: DataFrame) -> DataFrame:
    return counted.withColumns(
        {
            "status": F.lit("WARNING"),
            "threshold": F.lit(None).cast("double"),
            "actual_value": F.lit(None).cast("double"),
        }
    )


def _unexpected(expected: str) -> Column:
    return ~F.col("schema_version").eqNullSafe(F.lit(expected))


def schema_drift(
    events: DataFrame, as_of: dt.datetime, expected: str = DEFAULT_SCHEMA_VERSION
) -> DataFrame:
    """One WARNING per unexpected version (null included) in the trailing hour."""
    counted = (
        _trailing_hour(events, as_of)
        .filter(_unexpected(expected))
        .groupBy(F.col("schema_version").alias("unexpected_schema_version"))
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )
    return _drift_rows(counted)


def schema_drift_history(
    events: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    expected: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """The trailing-hour drift check at every whole hour from ``first`` to ``last``."""
    counted = (
        _in_span(events, first, last)
        .filter(_unexpected(expected))
        .groupBy(
            evaluation_hour().alias("evaluated_at"),
            F.col("schema_version").alias("unexpected_schema_version"),
        )
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )
    return _drift_rows(counted)


CHECK_COLUMNS = [
    "check_id",
    "table_name",
    "check_type",
    "status",
    "checked_at",
    "details_json",
    "threshold",
    "actual_value",
]


def numbers_json(details: Column) -> Column:
    """A struct of numbers as JSON, non-finite values written as bare numbers."""
    return F.regexp_replace(F.to_json(details), r'"(-?Infinity|NaN)"', "$1")


def as_checks(df: DataFrame, check_type: str, details: Column, discriminator: Column) -> DataFrame:
    """Graded rows (``table_name, checked_at, status, threshold, actual_value``) in the shape of all checks.

    ``discriminator`` tells apart checks of one table and time.
    """
    out = df.withColumns({"check_type": F.lit(check_type), "details_json": details})
    return out.withColumn(
        "check_id",
        stable_id(F.col("check_type"), F.col("table_name"), F.col("checked_at"), discriminator),
    ).select(*CHECK_COLUMNS)


def quality_alerts(
    anomalies: DataFrame, rates: DataFrame, drift: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Merge the three checks into one shape and keep the non-passing ones.

    ``check_id`` is a hash of the check's natural key, so a rerun agrees.
    """
    row_counts = as_checks(
        anomalies.withColumn("checked_at", F.col("observed_at")),
        "ROW_COUNT_ANOMALY",
        numbers_json(F.struct("baseline_count", "current_count", "change_percent")),
        F.col("current_count"),
    )
    at = instant(as_of)
    null_checks = as_checks(
        rates.withColumns({"table_name": F.lit(RAW_EVENTS_TABLE), "checked_at": at}),
        "NULL_RATE",
        F.to_json(F.struct("column_name", "null_rate_percent")),
        F.col("column_name"),
    )
    drift_checks = as_checks(
        drift.withColumns({"table_name": F.lit(RAW_EVENTS_TABLE), "checked_at": at}),
        "SCHEMA_DRIFT",
        F.to_json(F.struct("unexpected_schema_version", "occurrence_count"), {"ignoreNullFields": "false"}),
        F.coalesce(F.col("unexpected_schema_version"), F.lit("\u0000null")),
    )
    return (
        row_counts.unionByName(null_checks)
        .unionByName(drift_checks)
        .filter(F.col("status") != "PASSED")
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alerts as check messages: key ``check_id``, value the check as JSON.

    ``details`` is spliced in as the object text itself, so non-finite
    numbers stay numbers (``Infinity``), which check decoding accepts.
    """
    head = F.to_json(
        F.struct(
            "check_id",
            "table_name",
            "check_type",
            "status",
            utc_iso(F.col("checked_at")).alias("timestamp"),
            "threshold",
            "actual_value",
        ),
        {"ignoreNullFields": "false"},
    )
    value = F.concat(
        F.expr("substring(_head, 1, length(_head) - 1)"),
        F.lit(',"details":'),
        F.coalesce(F.col("details_json"), F.lit("null")),
        F.lit("}"),
    )
    return alerts.withColumn("_head", head).select(
        F.col("check_id").alias("msg_key"), value.alias("msg_value")
    )


def row_count_trend_anomalies(
    snapshots: DataFrame, origin: dt.datetime, sigmas: float = 3.0, min_points: int = 3
) -> DataFrame:
    """Fit ``row_count = a + b t`` per table and flag points far from the line.

    ``t`` is days since ``origin``. Least squares from per-table moments
    (``covar_pop`` / ``var_pop``), then the population standard deviation
    ``s`` of the residuals; rows with ``|residual| > sigmas * s`` are flagged
    (none when ``s`` is 0). Two small per-table aggregates; no row leaves
    its partition except through them.
    """
    obs = (
        snapshots.filter(F.col("row_count").isNotNull())
        .select("table_name", "observed_at", "row_count")
        .distinct()
        .withColumn(
            "_t",
            (F.unix_micros(F.col("observed_at")) - F.lit(int(origin.timestamp() * 1_000_000)))
            / F.lit(86_400_000_000.0),
        )
        .withColumn("_y", F.col("row_count").cast("double"))
    )
    fit = (
        obs.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("_t").alias("_mt"),
            F.avg("_y").alias("_my"),
            F.covar_pop("_t", "_y").alias("_cov"),
            F.var_pop("_t").alias("_vt"),
        )
        .filter(F.col("_n") >= min_points)
    )
    slope = F.when(F.col("_vt") > 0, F.col("_cov") / F.col("_vt")).otherwise(F.lit(0.0))
    fit = fit.withColumn("_b", slope).withColumn("_a", F.col("_my") - F.col("_b") * F.col("_mt"))
    resid = obs.join(fit.select("table_name", "_a", "_b"), "table_name").withColumn(
        "expected_count", F.col("_a") + F.col("_b") * F.col("_t")
    ).withColumn("residual", F.col("_y") - F.col("expected_count"))
    spread = resid.groupBy("table_name").agg(F.stddev_pop("residual").alias("_s"))
    return (
        resid.join(spread, "table_name")
        .filter((F.col("_s") > 0) & (F.abs(F.col("residual")) > F.lit(sigmas) * F.col("_s")))
        .select("table_name", "observed_at", "row_count", "expected_count", "residual")
    )
