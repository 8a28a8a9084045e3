"""Tables that streams write to, one folder per stream and batch.

A batch that runs again, after a failure or a restart, replaces the rows it
wrote before, so nothing is lost or written twice. Streams are told apart by
the lasting id in their checkpoint: a stream that starts anew, with a new
checkpoint, never replaces the rows of an earlier one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the started stream that keeps its state in ``checkpoint``."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def write_batch(rows: DataFrame, table: str, stream: str, batch_id: int) -> None:
    """Make ``rows`` the batch's part of ``table``."""
    rows.write.mode("overwrite").parquet(f"{table}/stream={stream}/batch={batch_id}")


def read_batch(spark: SparkSession, table: str, schema: str | StructType, stream: str, batch_id: int) -> DataFrame:
    """One batch's part of ``table``."""
    return spark.read.schema(schema).parquet(f"{table}/stream={stream}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str, before: tuple[str, int] | None = None) -> DataFrame:
    """All parts of ``table``, but for the one of the (stream, batch) named by ``before``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    rows = spark.read.schema(f"{schema}, stream string, batch bigint").parquet(table)
    if before:
        rows = rows.where((F.col("stream") != before[0]) | (F.col("batch") != before[1]))
    return rows.drop("stream", "batch")


def start_batches(
    rows: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a stream that hands every batch of ``rows`` and its number to ``run``.

    With ``available_now`` it stops when its input is used up, else it runs until stopped.
    """
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()
