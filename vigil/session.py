"""Session settings and the shared work folder.

Jobs write snapshots, checkpoints and stream state under one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir`` (it
must be visible to every executor). Only a local session without that
setting gets a private folder, created here once per session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="vigil-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return _LOCAL_ROOTS[key]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the work root for one run's output."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
