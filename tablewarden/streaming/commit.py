"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

A micro-batch may run again after a failure (Structured Streaming replays the
last uncommitted batch).  Each batch's output is written to a fresh attempt
folder and renamed to ``<dir>/batch_id=<id>``; if that folder already exists
the batch was committed before and the replay writes nothing.  Readers take
only committed ``batch_id=`` folders (Spark skips names starting with ``_``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.sources.files import child_names, path_exists, rename


def committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    return path_exists(spark, f"{base}/batch_id={batch_id}")


def commit_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write ``df`` as the output of micro-batch ``batch_id`` under ``base``."""
    spark = df.sparkSession
    target = f"{base}/batch_id={batch_id}"
    if path_exists(spark, target):
        return
    attempt = f"{base}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(attempt)
    if not rename(spark, attempt, target) and not path_exists(spark, target):
        raise RuntimeError(f"could not commit micro-batch {batch_id} to {target}")


def read_committed(spark: SparkSession, base: str) -> DataFrame | None:
    """All committed batches under ``base`` with their ``batch_id`` column, or
    None while no batch has been committed."""
    if not any(name.startswith("batch_id=") for name in child_names(spark, base)):
        return None
    return spark.read.parquet(base)


def read_last(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The last committed batch under ``base`` (before batch ``before``, if given); older ones are not read."""
    ids = [int(name.removeprefix("batch_id=")) for name in child_names(spark, base) if name.startswith("batch_id=")]
    ids = [k for k in ids if before is None or k < before]
    return spark.read.parquet(f"{base}/batch_id={max(ids)}") if ids else None


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` for each key of a change log.

    ``max_by`` is a partial aggregate, so even a key changed in every batch is
    combined map-side.
    """
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("__latest"))
    return latest.select(*keys, "__latest.*")
