"""Reading inputs, keeping intermediate tables and small column helpers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_folder, prepare

#: White space between words, as a regular expression class body.
BLANKS = r"\x20\x09-\x0D"


_SENT: set[str] = set()


def ready(spark: SparkSession) -> SparkSession:
    """Pin the session settings and send this package to the Python workers, once."""
    context = prepare(spark).sparkContext
    if context.applicationId not in _SENT:
        _SENT.add(context.applicationId)
        package = Path(__file__).parent.parent
        archive = shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='vigil-')}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
    return spark


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, with the session settings that the operators rely on."""
    return ready(spark).read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The copy survives lost executors and cuts the plan's lineage.
    """
    folder = new_folder(df.sparkSession, purpose)
    ready(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key's text modulo ``divisor``: a stable split of the rows."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
