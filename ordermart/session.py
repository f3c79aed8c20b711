"""Where jobs keep their work: the cluster's shared checkpoint folder.

Jobs that write tables without an explicit destination, and streaming jobs that keep
progress, put their files under ``spark.checkpoint.dir``, the folder the cluster names
for checkpoints (every executor can reach it).  A local session without that setting
gets a fresh folder of its own; a cluster session without it is refused, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions when missing)."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ordermart-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/ordermart/{job}/{uuid.uuid4().hex}"


def run_tag() -> str:
    """A short unique suffix for names made by one run (tables, views)."""
    return uuid.uuid4().hex[:12]


# Java never compiles a method of over 8,000 bytes. Code that types and trims dozens of columns in
# one method would be interpreted, so Spark is told to generate smaller methods for it.
SMALL_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for what runs inside, then put back what was set before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(spark, settings)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# Bytes a shuffle or scan partition should hold: small enough to sort and aggregate
# in an executor's memory share without spilling much, large enough to keep task
# overheads low.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# More shuffle partitions than this make per-map-output bookkeeping the bottleneck;
# beyond it partitions grow instead (sorts spill to disk in bounded runs).
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_settings(input_bytes: int | None = None, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for large runs of the mart's jobs.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time (one customer can hold a tenth of all lines).  With the
    input size known, the initial shuffle partition count is sized so that each
    partition of the widest shuffle (the full export, deduplicated) holds about
    ``target_bytes``, at most ``MAX_SHUFFLE_PARTITIONS``; adaptive execution then
    coalesces what turns out smaller.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
    }
    if input_bytes:
        # the dedup shuffle carries every export column, uncompressed, about 3x Parquet
        partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-3 * input_bytes // target_bytes)))
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return settings


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a session (only those not fixed at start-up)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
