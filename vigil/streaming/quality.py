"""Continuous null-rate and schema-drift monitoring over sliding windows.

Windows are ``[start, start + 1 hour)`` of ingestion time, starting every 2
minutes (null rates) or 5 minutes (drift), aligned to the epoch. Both are
Structured Streaming aggregations in update mode with no watermark, so a
row counts however late it arrives; the state per window is a few counters.
Each micro-batch's updated windows replace their rows in a result table
(a new snapshot), so a replayed batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.constants import (
    DEFAULT_SCHEMA_VERSION,
    NULL_RATE_FAILED_PCT,
    NULL_RATE_WARNING_PCT,
)
from vigil.operators.quality import NULL_RATE_COLUMNS, grade
from vigil.sources import snapshots

NULL_SLIDE = "2 minutes"
DRIFT_SLIDE = "5 minutes"
WINDOW = "1 hour"


def null_rate_windows(events: DataFrame, slide: str = NULL_SLIDE) -> DataFrame:
    """Per sliding window: row count and null count of each monitored column."""
    return events.groupBy(F.window("ingested_at", WINDOW, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in NULL_RATE_COLUMNS],
    ).select(F.col("w.end").alias("window_end"), "rows", *[f"nulls_{c}" for c in NULL_RATE_COLUMNS])


def drift_windows(
    events: DataFrame, slide: str = DRIFT_SLIDE, expected: str = DEFAULT_SCHEMA_VERSION
) -> DataFrame:
    """Per sliding window and unexpected version (null included): its count."""
    return (
        events.filter(~F.col("schema_version").eqNullSafe(F.lit(expected)))
        .groupBy(F.window("ingested_at", WINDOW, slide).alias("w"), "schema_version")
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
        .select(F.col("w.end").alias("window_end"), "schema_version", "occurrence_count")
    )


def monitor_rows(null_windows: DataFrame, drift: DataFrame) -> DataFrame:
    """Shape window aggregates into graded check rows."""
    rates = null_windows.select(
        "window_end",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (F.col(f"nulls_{c}").cast("double") / F.col("rows").cast("double") * 100.0).alias(
                            "rate"
                        ),
                    )
                    for c in NULL_RATE_COLUMNS
                ]
            )
        ).alias("r"),
    ).select(
        "window_end",
        F.lit("NULL_RATE").alias("check_type"),
        F.col("r.column_name").alias("column_name"),
        F.lit(None).cast("string").alias("schema_version"),
        grade(F.col("r.rate"), NULL_RATE_FAILED_PCT, NULL_RATE_WARNING_PCT).alias("status"),
        F.col("r.rate").alias("actual_value"),
        F.lit(None).cast("bigint").alias("occurrence_count"),
    )
    versions = drift.select(
        "window_end",
        F.lit("SCHEMA_DRIFT").alias("check_type"),
        F.lit(None).cast("string").alias("column_name"),
        "schema_version",
        F.lit("WARNING").alias("status"),
        F.lit(None).cast("double").alias("actual_value"),
        "occurrence_count",
    )
    return rates.unionByName(versions)


def _upsert_sink(table: str, keys: list[str]):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if snapshots.exists(spark, table):
            current = snapshots.read(spark, table)
            merged = current.join(batch.select(*keys), [*keys], "left_anti").unionByName(batch)
        else:
            merged = batch
        snapshots.write(merged, table)

    return run


def start_monitor_streams(events: DataFrame, root: str, checkpoint: str) -> list:
    """Start both window aggregations; results go to ``root/null_rates`` and ``root/drift``."""
    nulls = (
        null_rate_windows(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/null_rates")
        .foreachBatch(_upsert_sink(f"{root}/null_rates", ["window_end"]))
        .trigger(availableNow=True)
        .start()
    )
    drift = (
        drift_windows(events)
        .withColumn("_version_key", F.coalesce(F.col("schema_version"), F.lit("\u0000null")))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/drift")
        .foreachBatch(_upsert_sink(f"{root}/drift", ["window_end", "_version_key"]))
        .trigger(availableNow=True)
        .start()
    )
    return [nulls, drift]


NULL_WINDOW_SCHEMA = "window_end timestamp, rows bigint, " + ", ".join(
    f"nulls_{c} bigint" for c in NULL_RATE_COLUMNS
)
DRIFT_WINDOW_SCHEMA = "window_end timestamp, schema_version string, occurrence_count bigint"


def _read_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if snapshots.exists(spark, table):
        return snapshots.read(spark, table)
    return spark.createDataFrame([], schema)


def monitor_results(spark: SparkSession, root: str) -> DataFrame:
    """The current graded rows of both monitors."""
    drift = _read_or_empty(spark, f"{root}/drift", DRIFT_WINDOW_SCHEMA)
    return monitor_rows(
        _read_or_empty(spark, f"{root}/null_rates", NULL_WINDOW_SCHEMA),
        drift.select("window_end", "schema_version", "occurrence_count"),
    )
