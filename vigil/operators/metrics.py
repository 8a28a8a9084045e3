"""Product analytics over the stored event table.

* ``daily_revenue`` - per UTC day of placed orders: total, count, average;
* ``user_funnel``   - per UTC day: signup, order and payment event counts and
  the order-to-signup conversion rate;
* ``user_retention`` - per signup day: cohort size and users seen again the
  next day, within 7 and within 30 days;
* ``upsert_metrics`` - insert-or-replace rows of a metric table by key,
  keeping ``created_at`` and refreshing ``updated_at``.

All are partial aggregations on the event date, so they scale with the
number of days rather than the number of events per task. Retention first
reduces events to one row per (user, day), which bounds a hot user's work by
the number of days it was active.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.common import instant, start_of_day

AMOUNT_TYPE = "decimal(20,6)"
METRIC_TYPE = "decimal(15,2)"
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def event_date(col: str = "event_time") -> Column:
    """The UTC date of a timestamp column (session time zone is UTC)."""
    return F.to_date(F.col(col))


def amount(properties_json: Column, name: str = "order_amount") -> Column:
    """The amount in a property: a JSON number, or a string holding a plain decimal.

    Junk text, empty strings, null and missing amounts give null.
    """
    return amount_of(F.try_variant_get(F.try_parse_json(properties_json), f"$.{name}", "variant"))


def amount_of(value: Column) -> Column:
    """The amount that a variant holds, as in ``amount``."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind.rlike(_NUMERIC_VARIANT), F.try_variant_get(value, "$", AMOUNT_TYPE))
        .when((kind == "STRING") & as_text.rlike(_PLAIN_DECIMAL), as_text.try_cast(AMOUNT_TYPE))
    )


def within_dates(dates: DataFrame, column: str = "event_time") -> Column:
    """A filter on ``column`` for the UTC days listed in ``dates.date``.

    Days are collected (one row per calendar day, so the list is bounded by
    the span of the data, not its size) and merged into contiguous ranges;
    the resulting range predicates reach the Parquet scan, which skips row
    groups outside them, instead of a join that reads the whole table.
    """
    # As numbers, since Python's dates end with the year 9999 and Spark's don't.
    days = sorted(r[0] for r in dates.select(F.unix_date("date")).distinct().collect() if r[0] is not None)
    ranges: list[list[int]] = []
    for day in days:
        if ranges and day - ranges[-1][1] == 1:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    cond = F.lit(False)
    for first, last in ranges:
        cond = cond | ((F.col(column) >= start_of_day(first)) & (F.col(column) < start_of_day(last + 1)))
    return cond


def orders_with_amount(events: DataFrame) -> DataFrame:
    """Placed orders with their date and parsed amount (null when missing)."""
    return events.filter(F.col("event_type") == "ORDER_PLACED").select(
        event_date().alias("date"), amount(F.col("properties_json")).alias("amount")
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue per day of placed orders.

    ``avg_order_value`` divides by every order, including those without an
    amount, so it is not ``avg(amount)``. Rounding is half away from zero.
    """
    total = F.coalesce(F.sum("amount"), F.lit(0).cast(AMOUNT_TYPE))
    return (
        orders_with_amount(events)
        .groupBy("date")
        .agg(total.alias("_total"), F.count(F.lit(1)).alias("order_count"))
        .select(
            "date",
            F.col("_total").cast(METRIC_TYPE).alias("total_revenue"),
            "order_count",
            (F.col("_total") / F.col("order_count")).cast(METRIC_TYPE).alias("avg_order_value"),
        )
    )


def user_funnel(events: DataFrame) -> DataFrame:
    """Signup, order and payment event counts per day, and the conversion rate.

    Events are counted, not users, in no step order; any event (null types
    included) creates the day's row. The rate is orders / signups * 100,
    0 without signups, and may exceed 100.
    """
    et = F.col("event_type")
    counts = events.groupBy(event_date().alias("date")).agg(
        F.count_if(et == "USER_CREATED").alias("users_created"),
        F.count_if(et == "ORDER_PLACED").alias("orders_placed"),
        F.count_if(et == "PAYMENT_PROCESSED").alias("payments_processed"),
    )
    rate = F.when(
        F.col("users_created") > 0,
        (
            F.col("orders_placed").cast("decimal(20,0)")
            * F.lit(100)
            / F.col("users_created").cast("decimal(20,0)")
        ).cast(METRIC_TYPE),
    ).otherwise(F.lit(0).cast(METRIC_TYPE))
    return counts.withColumn("conversion_rate", rate)


def user_retention(
    events: DataFrame,
    since: dt.date | None = None,
    horizons: tuple[int, int, int] = (1, 7, 30),
) -> DataFrame:
    """Cohort retention per signup day.

    A user joins the cohort of every day with a USER_CREATED of theirs;
    ``day_1_active`` counts cohort users with any event exactly one day
    later, ``day_7_active`` and ``day_30_active`` with any event from one to
    7 (30) days later. A day whose signups all lack a user gives zeros.
    ``since`` keeps cohorts on or after that date (no upper bound).

    The ``EXISTS`` range semi-joins reduce to one window: for each user's
    distinct active days, the next active day after a signup day decides all
    three horizons at once.
    """
    h1, h7, h30 = horizons
    scoped = events
    if since is not None:
        scoped = events.filter(F.col("event_time") >= instant(dt.datetime.combine(since, dt.time())))
    signup = F.col("event_type") == "USER_CREATED"

    cohort_days = (
        scoped.filter(signup).select(event_date().alias("cohort_date")).distinct()
    )
    user_days = (
        scoped.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", event_date().alias("day"))
        .agg(F.max(signup).alias("signed_up"))
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    gaps = user_days.withColumn("next_day", F.lead("day").over(by_user)).filter("signed_up")
    gap = F.datediff(F.col("next_day"), F.col("day"))
    cohorts = gaps.groupBy(F.col("day").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("user_count"),
        F.count_if(gap == h1).alias("day_1_active"),
        F.count_if(gap <= h7).alias("day_7_active"),
        F.count_if(gap <= h30).alias("day_30_active"),
    )
    zero = F.lit(0).cast("bigint")
    return cohort_days.join(cohorts, "cohort_date", "left").select(
        "cohort_date",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("user_count", "day_1_active", "day_7_active", "day_30_active")
        ],
    )


def upsert_metrics(
    target: DataFrame | None, rows: DataFrame, key: str, as_of: Column
) -> DataFrame:
    """Insert or replace metric rows by ``key``; never delete.

    Replaced rows keep their ``created_at`` and get ``updated_at = as_of``;
    new rows get both set to ``as_of``; rows not in ``rows`` stay as they
    are.
    """
    value_cols = [c for c in rows.columns if c != key]
    if target is None:
        return rows.withColumns({"created_at": as_of, "updated_at": as_of})
    t = target.alias("t")
    r = rows.alias("r")
    joined = t.join(r, F.col(f"t.{key}") == F.col(f"r.{key}"), "full_outer")
    has_new = F.col(f"r.{key}").isNotNull()
    out = [F.coalesce(F.col(f"r.{key}"), F.col(f"t.{key}")).alias(key)]
    out += [
        F.when(has_new, F.col(f"r.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in value_cols
    ]
    out.append(F.coalesce(F.col("t.created_at"), as_of).alias("created_at"))
    out.append(F.when(has_new, as_of).otherwise(F.col("t.updated_at")).alias("updated_at"))
    return joined.select(*out)


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a user's events with no pause of more than ``gap_minutes`` between them.

    Events of one time slot as long as the gap always belong together, so they
    are summed first. The window then sees a user's active slots, however many
    events the user has.
    """
    gap = F.lit(gap_minutes * 60_000_000).cast("bigint")
    at = F.unix_micros("event_time")
    counts = {"view_count": "PRODUCT_VIEWED", "order_count": "ORDER_PLACED", "payment_count": "PAYMENT_PROCESSED"}
    spent = F.when(F.col("event_type") == "ORDER_PLACED", amount(F.col("properties_json")))
    slots = events.where("user_id is not null").groupBy("user_id", (at - F.pmod(at, gap)).alias("slot")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count("*").alias("event_count"),
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counts.items()],
        F.sum(spent).alias("revenue"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    visits = slots.withColumn("_new", F.when(pause > gap, 1).otherwise(0)).withColumn("_visit", F.sum("_new").over(in_order))
    return visits.groupBy("user_id", "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in ("event_count", *counts)],
        F.round(F.coalesce(F.sum("revenue"), F.lit(0)), 2).cast("decimal(15,2)").alias("revenue"),
    ).drop("_visit")
