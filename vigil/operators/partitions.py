"""Missing partitions: days for which a monitored table has no data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.quality import as_checks


def partition_checks(tables: dict[str, tuple[DataFrame, str]], first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` and table: ``partition_date, table_name, row_count, status``.

    ``tables`` gives each table by name, with its date column. A day without rows is FAILED,
    also when no table has any.
    """
    counts = None
    for name, (rows, column) in tables.items():
        day = F.col(column).alias("partition_date")
        # Filtered by day first, so that the scan skips other days where it can.
        part = rows.where(F.col(column).between(F.lit(first), F.lit(last))).groupBy(day).agg(
            F.count("*").alias("n")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    days = counts.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("partition_date"))
    every = days.withColumn("table_name", F.explode(F.array(*map(F.lit, tables))))
    found = F.coalesce("n", F.lit(0)).cast("bigint")
    return every.join(counts, ["partition_date", "table_name"], "left").select(
        "partition_date", "table_name", found.alias("row_count"),
        F.when(found == 0, "FAILED").otherwise("PASSED").alias("status"))


def partition_alerts(checks: DataFrame) -> DataFrame:
    """The missing partitions in the shape of all checks, timed at the end of their day."""
    missing = checks.where("status = 'FAILED'").withColumns({
        "checked_at": F.date_add("partition_date", 1).cast("timestamp"),
        "threshold": F.lit(None).cast("double"), "actual_value": F.lit(0.0)})
    return as_checks(missing, "MISSING_PARTITION", F.to_json(F.struct("partition_date")), F.col("partition_date"))
