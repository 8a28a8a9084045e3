"""Daily revenue kept current while events stream in.

Each micro-batch ingests its messages (same rules and state as the
ingestion stream), then recomputes revenue for every date that the batch's
valid events touch, over the whole stored event table, and replaces those
dates' rows in the revenue table (a new snapshot). Late events simply touch
an old date. Recomputing a date from the stored events is idempotent, so a
replayed batch cannot double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.metrics import daily_revenue, within_dates
from vigil.sources import snapshots
from vigil.sources.batches import start_batches, stream_id
from vigil.streaming.ingest import IngestTables, ingest_batch


def refresh_revenue(events: DataFrame, revenue: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue rows of ``dates`` recomputed from ``events``; other dates kept."""
    touched = dates.select("date").distinct()
    fresh = daily_revenue(events.filter(within_dates(touched)))
    kept = revenue.join(touched, "date", "left_anti")
    return kept.unionByName(fresh)


def start_revenue_stream(
    messages: DataFrame,
    tables: IngestTables,
    revenue_table: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start ingestion plus revenue upkeep on a stream of event messages."""
    spark = messages.sparkSession
    if not snapshots.exists(spark, revenue_table):
        snapshots.write(daily_revenue(tables.event_table(spark)), revenue_table)

    def run(batch: DataFrame, batch_id: int) -> None:
        outcomes = ingest_batch(batch, tables, stream_id(spark, checkpoint), batch_id)
        dates = outcomes.filter(F.col("outcome").isin("inserted", "skipped")).select(
            F.to_date("event_time").alias("date")
        )
        current = snapshots.read(spark, revenue_table)
        snapshots.write(refresh_revenue(tables.event_table(spark), current, dates), revenue_table)

    return start_batches(messages, run, checkpoint, available_now)
