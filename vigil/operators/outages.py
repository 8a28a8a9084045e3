"""Outages: for how long each table kept failing a kind of check.

An outage of a table and check type lasts from a FAILED check to the next
PASSED one. Warnings neither begin nor end it. All failures with the same
number of passes before them belong to one outage, and the next pass ends it.
So counting passes is enough, and counts combine: a table with very many
checks is counted hour by hour in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.operators.incidents import rank_in_key

_KEYS = ["_tn_null", "_tn", "check_type"]


def first_deliveries(checks: DataFrame) -> DataFrame:
    """Checks without redeliveries: the first of each non-null ``check_id``, and all without one."""
    named = checks.where("check_id is not null")
    order = F.struct("arrived_at", "topic_partition", "msg_offset")
    first = named.groupBy("check_id").agg(F.min_by(F.struct(*checks.columns), order).alias("c")).select("c.*")
    return first.unionByName(checks.where("check_id is null"))


def quality_outages(checks: DataFrame) -> DataFrame:
    """One row per outage, numbered per table and check type by start.

    ``ended_at`` is null while an outage lasts; ``worst_value`` is the greatest
    ``actual_value`` of its failures, null and NaN ignored. A null table name is a
    key of its own.
    """
    keyed = first_deliveries(checks).where("status != 'WARNING'").withColumns({
        "_tn_null": F.col("table_name").isNull(), "_tn": F.coalesce("table_name", F.lit("")),
        "_hour": F.date_trunc("hour", "arrived_at"), "_passed": (F.col("status") == "PASSED").cast("bigint")})
    before = Window.partitionBy(*_KEYS).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = keyed.groupBy(*_KEYS, "_hour").agg(F.sum("_passed").alias("n")).select(
        *_KEYS, "_hour", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*_KEYS, "_hour").orderBy("arrived_at", "topic_partition", "msg_offset").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = keyed.withColumn("_local", F.sum("_passed").over(so_far)).join(hours, [*_KEYS, "_hour"])
    failed = F.col("_passed") == 0
    value = F.when(failed & ~F.isnan("actual_value"), F.col("actual_value"))
    outages = (
        # A pass itself belongs to what it ends.
        counted.groupBy(*_KEYS, "table_name", (F.col("_before") + F.col("_local") - F.col("_passed")).alias("_passes"))
        .agg(F.min(F.when(failed, F.col("arrived_at"))).alias("started_at"),
             F.max(F.when(~failed, F.col("arrived_at"))).alias("ended_at"),
             F.count_if(failed).alias("failed_count"), F.max(value).alias("worst_value"))
        .where("failed_count > 0")
    )
    return rank_in_key(outages, _KEYS, F.col("_passes"), F.date_trunc("day", "started_at")).select(
        "table_name", "check_type", F.col("rank").cast("bigint").alias("outage_no"),
        "started_at", "ended_at", "failed_count", "worst_value")
