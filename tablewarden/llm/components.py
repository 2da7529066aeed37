"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.session import checkpoint_root, scratch_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared folder, for results too wide for a checkpoint."""
    path = scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every vertex of ``links`` (columns ``a`` and ``b``, integers).

    Returns ``id`` and ``root``, the smallest vertex that can be reached.  In every pass each vertex
    merges with the neighbour of the lowest hash, if that is lower than its own, and only links between
    merged vertices go on to the next pass.  At most about half of the vertices are their
    neighbourhood's lowest, so links and vertices shrink from pass to pass, however ids are ordered.
    Loops and repeated links are harmless; links with a null end are left out; no links give no rows.
    """
    spark = links.sparkSession
    folder = scratch_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        # A table that is read again starts a new plan; a checkpoint would carry the
        # constraints of all earlier passes, and planning time would double with each.
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def once(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    ends = links.where("a is not null and b is not null")
    left = written(ends.select(once("a", "b")).distinct(), "links")
    merged = []
    while not merged or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        # Different integers have different hashes, so there are no ties.
        near = both.groupBy(F.col("a").alias("id")).agg(F.min_by("b", F.xxhash64("b")).alias("near"))
        step = near.select("id", F.when(F.xxhash64("near") < F.xxhash64("id"), F.col("near")).otherwise(F.col("id")).alias("root"))
        above = step.select(F.col("id").alias("root"), F.col("root").alias("above"))
        for _ in range(2):
            step = step.join(above, "root").select("id", F.col("above").alias("root"))
        step = written(step, f"merged-{len(merged)}")
        merged.append(step)
        left = left.join(step.toDF("a", "root_a"), "a").join(step.toDF("b", "root_b"), "b").where("root_a <> root_b")
        left = written(left.select(once("root_a", "root_b")).distinct(), f"links-{len(merged)}")

    roots = merged.pop()
    while merged:
        roots = merged.pop().join(roots.toDF("root", "top"), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    roots = written(roots, "roots")
    lowest = roots.groupBy("root").agg(F.min("id").alias("lowest"))
    return checkpointed(roots.join(lowest, "root").select("id", F.col("lowest").alias("root")))
