"""Message topics as tables: batch and streaming readers, and a JSON sink.

A topic is a folder of Parquet files with the columns
``topic_partition, msg_offset, msg_key, msg_value, arrived_at``. The same
shape comes from Kafka's ``key``/``value``/``partition``/``offset`` columns,
so a Kafka source can replace the file source one-for-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import MESSAGE_SCHEMA


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder or file as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a topic folder as a stream, oldest files first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map a Kafka source DataFrame to the topic shape used here."""
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Append keyed messages to a topic folder (a file-based topic sink)."""
    messages.write.mode("append").parquet(path)


def topic_records(topic: str, messages: DataFrame) -> DataFrame:
    """Keyed messages (``msg_key``, ``msg_value``) as records of a topic: ``topic, key, value``."""
    return messages.select(F.lit(topic).alias("topic"), F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def send_records(records: DataFrame, folder: str, broker: dict[str, str] | None = None, sink: str = "kafka") -> None:
    """Send records to the topics they name.

    ``broker`` holds the options of a message broker's sink, such as
    ``kafka.bootstrap.servers``; without it, records are appended to ``folder``, a
    subfolder per topic. A broker may get a record again when a task is retried.
    """
    if broker:
        records.write.format(sink).options(**broker).mode("append").save()
    else:
        records.write.partitionBy("topic").mode("append").parquet(folder)
