"""A table kept current from a feed of numbered changes that arrive in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.streaming.commit import commit_batch, latest_per_key, read_committed


def follow_changes(changes: DataFrame, key: str, sequence: str, values: Sequence[str], checkpoint_dir: str, out_dir: str) -> None:
    """Run the stream ``changes`` until it has caught up, keeping the deciding change of every ``key``.

    A change sets all ``values``, or removes the row if its column ``removed`` is true.  The highest ``sequence`` number of a
    key decides, whatever arrived last.  Spark's state store holds one change per key, combined before
    the shuffle, so a key with many changes costs no more than others.  Read the result with :func:`current_rows` and
    :func:`contradictions`.
    """
    state = F.struct("removed", *[F.when(~F.col("removed"), F.col(name)).alias(name) for name in values])
    mark = F.xxhash64(F.to_json(state, {"ignoreNullFields": "false"}))
    # The largest and the smallest mark among the changes with the highest number; they differ if two of them disagree.
    rows = changes.withColumns({"state": state, "mark": mark, "inverse": F.bitwise_not(mark)})
    last = rows.groupBy(key).agg(F.max(F.struct(sequence, "mark", "state")).alias("top"), F.max(F.struct(sequence, "inverse")).alias("low"))
    kept = last.select(key, (F.col("top.mark") != F.bitwise_not("low.inverse")).alias("contradicted"), "top.state.*")

    def sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, f"{out_dir}/changes", batch_id)

    query = kept.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def _latest(spark: SparkSession, out_dir: str, key: str) -> DataFrame | None:
    log = read_committed(spark, f"{out_dir}/changes")
    return None if log is None else latest_per_key(log, [key])


def current_rows(spark: SparkSession, out_dir: str, key: str, schema: str) -> DataFrame:
    """The rows that exist: neither removed last nor contradicted.  ``schema`` names the key and all values."""
    latest = _latest(spark, out_dir, key)
    if latest is None:
        return spark.createDataFrame([], schema)
    return latest.where("not removed and not contradicted").drop("removed", "contradicted")


def contradictions(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Keys whose latest changes have one number but differ in effect."""
    latest = _latest(spark, out_dir, key)
    return spark.createDataFrame([], f"{key} long") if latest is None else latest.where("contradicted").select(key)
