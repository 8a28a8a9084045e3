"""Shifts in the distribution of values: each day against the week before it.

Two sides are compared by the greatest distance between their cumulative
distributions (the two-sample Kolmogorov-Smirnov statistic). Days are reduced
to counts per distinct value first. These merge, so a sliding baseline is a sum
of counts and no event is read more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.constants import RAW_EVENTS_TABLE
from vigil.operators.metrics import amount_of
from vigil.operators.quality import as_checks

#: Monitored property by the type of the events that carry it.
MONITORED = {"ORDER_PLACED": "order_amount", "PAYMENT_PROCESSED": "payment_amount"}
BASELINE_DAYS = 7
FAILED_PCT, WARNING_PCT = 50, 25
_KEY = ["column_name", "check_date"]


def value_counts(events: DataFrame) -> DataFrame:
    """How often each amount was ingested per day: ``column_name, date, value, n``."""
    first, second = MONITORED
    is_first, document = F.col("event_type") == first, F.try_parse_json("properties_json")
    held = [F.try_variant_get(document, f"$.{MONITORED[kind]}", "variant") for kind in (first, second)]
    rows = events.where(F.col("event_type").isin(first, second)).select(
        F.when(is_first, F.lit(MONITORED[first])).otherwise(F.lit(MONITORED[second])).alias("column_name"),
        F.to_date("ingested_at").alias("date"), F.when(is_first, held[0]).otherwise(held[1]).alias("held"))
    counts = rows.groupBy("column_name", "date", amount_of(F.col("held")).alias("value")).agg(F.count("*").alias("n"))
    return counts.where("value is not null")


def greatest_distances(sides: DataFrame) -> DataFrame:
    """Per column and date the two sides' sizes and the greatest gap between their running shares.

    ``sides`` has a row per value with its counts ``own`` and ``earlier``. The gap is
    returned as ``gap / (own * earlier)``, in whole numbers. Running counts are
    taken within slots of neighbouring values and added to the slots' totals, so a
    day with very many distinct values is spread over tasks.
    """
    sides = sides.withColumn("slot", F.floor("value"))
    within = Window.partitionBy(*_KEY)
    before = within.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = ["own", "earlier"]
    slots = sides.groupBy(*_KEY, "slot").agg(*[F.sum(c).alias(f"slot_{c}") for c in counts]).select(
        *_KEY, "slot",
        *[F.coalesce(F.sum(f"slot_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in counts],
        *[F.sum(f"slot_{c}").over(within).alias(f"all_{c}") for c in counts])
    local = Window.partitionBy(*_KEY, "slot").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = sides.select(*_KEY, "slot", *[F.sum(c).over(local).alias(c) for c in counts]).join(slots, [*_KEY, "slot"])

    def wide(c: Column) -> Column:
        return c.cast("decimal(19,0)")

    own, earlier = (wide(F.col(f"before_{c}") + F.col(c)) for c in counts)
    gap = F.abs(own * wide(F.col("all_earlier")) - earlier * wide(F.col("all_own")))
    return running.where("all_own > 0 and all_earlier > 0").groupBy(*_KEY).agg(
        F.first("all_own").alias("value_count"), F.first("all_earlier").alias("baseline_count"), F.max(gap).alias("gap"))


def distribution_checks(events: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """Each day's amounts against those of the ``days`` days before, one row per column and date.

    Dates are those of ingestion. ``actual_value`` is the greatest difference between
    the two sides' shares of values up to any number, in per cent. Dates without
    values on both sides have no row.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(days)))
    sides = (
        value_counts(events).select("column_name", "value", "date", "n", later.alias("later"))
        .groupBy("column_name", F.date_add("date", F.col("later")).alias("check_date"), "value")
        .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("own"),
             F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("earlier"))
    )
    # Read twice below; a checkpoint keeps events from being parsed twice.
    found = greatest_distances(sides.checkpoint())
    pairs = F.col("value_count").cast("decimal(19,0)") * F.col("baseline_count").cast("decimal(19,0)")
    status = (
        F.when(F.col("gap") * 100 > pairs * FAILED_PCT, F.lit("FAILED"))
        .when(F.col("gap") * 100 > pairs * WARNING_PCT, F.lit("WARNING"))
        .otherwise(F.lit("PASSED"))
    )
    return found.select(
        "check_date", "column_name", "value_count", "baseline_count",
        (F.col("gap").cast("double") * 100 / pairs.cast("double")).alias("actual_value"),
        F.lit(float(FAILED_PCT)).alias("threshold"), status.alias("status"))


def distribution_alerts(checks: DataFrame) -> DataFrame:
    """The checks that didn't pass, in the shape of all checks, timed at the end of their day."""
    late = checks.where("status != 'PASSED'").withColumns({
        "table_name": F.lit(RAW_EVENTS_TABLE), "checked_at": F.date_add("check_date", 1).cast("timestamp")})
    details = F.to_json(F.struct("column_name", "check_date", "value_count", "baseline_count"))
    return as_checks(late, "VALUE_DISTRIBUTION", details, F.col("column_name"))
