"""Versioned Parquet tables: every write is a new snapshot folder.

A table is a folder of ``v00000001``-style snapshot folders. A writer never
touches a folder that readers may be using: it writes the next version, and
Spark's commit marks it complete with ``_SUCCESS``. Readers take the newest
complete version, so a crashed write is simply ignored and a replacement
becomes visible only once it is whole. Works on any Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
_WIDTH = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table: str) -> list[tuple[int, bool]]:
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[1:]), done))
    return sorted(found)


def current_version(spark: SparkSession, table: str) -> int | None:
    complete = [v for v, done in _versions(spark, table) if done]
    return complete[-1] if complete else None


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:0{_WIDTH}d}"


def exists(spark: SparkSession, table: str) -> bool:
    return current_version(spark, table) is not None


def read(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read the newest complete snapshot of a table."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {table}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(table, version))


def write(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its folder.

    The input may itself read the current snapshot: the new folder is
    distinct, so nothing being read is overwritten.
    """
    spark = df.sparkSession
    versions = _versions(spark, table)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = version_path(table, nxt)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
