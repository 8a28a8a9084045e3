"""Approximate answers for dashboards: distinct users, percentiles, heavy hitters.

Each is a mergeable per-partition sketch or partial aggregate, so a hot day
or a hot user is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.metrics import event_date, orders_with_amount


def approx_daily_active_users(events: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Distinct non-null users per UTC day of events (HyperLogLog++)."""
    return (
        events.groupBy(event_date().alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


def approx_order_amount_percentiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order amount per day.

    Rank error is at most ``1 / accuracy`` of the day's amounts.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders_with_amount(events)
        .filter(F.col("amount").isNotNull())
        .groupBy("date")
        .agg(q.alias("_q"))
        .select(
            "date",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def heavy_users(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most events.

    Counts are exact partial aggregates (combined per partition before the
    shuffle), then a distributed top-k; the result is within any error a
    sketch would allow.
    """
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc(), F.col("user_id").asc())
        .limit(k)
    )
