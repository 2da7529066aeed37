"""Rows that arrive before the rows they refer to, held back until those are there."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.model import Table
from tablewarden.operators.validate import mark_keys
from tablewarden.streaming.commit import commit_batch, read_committed, read_last

WAITING_FOR = "waiting_for"


def admit_with_parents(table: Table, rows: DataFrame, parents: Mapping[str, DataFrame], checkpoint_dir: str, out_dir: str) -> DataFrame:
    """Run the stream ``rows`` until it has caught up, and return every row that arrived with ``waiting_for``.

    ``parents`` are streams of the parent tables by name.  A row waits while one of its foreign keys names no parent row
    that has arrived; ``waiting_for`` lists those columns in alphabetical order and is empty for admitted rows.

    Each micro-batch commits the ids that are new to ``<out_dir>/parents``, the rows that can be admitted to
    ``<out_dir>/admitted``, and those that still wait to ``<out_dir>/waiting``.  Only the latter are looked at
    again, so a batch costs its own rows, the waiting ones and the known ids.  A batch that is repeated after a
    stop finds its earlier output and the state before it, so no row is lost or admitted twice.
    """
    keys = [fk for fk in sorted(table.foreign_keys, key=lambda fk: fk.column) if fk.parent in parents]
    columns = rows.columns
    nothing = F.lit(None).cast(rows.select(F.struct(*columns)).schema[0].dataType)
    events = [rows.select(F.lit(None).cast("string").alias("parent"), F.lit(None).cast("long").alias("id"), F.struct(*columns).alias("row"))]
    events += [parents[fk.parent].select(F.lit(fk.parent), F.col(fk.parent_column).cast("long"), nothing) for fk in keys]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            arrived = batch.where("id is not null").select("parent", "id").distinct()
            known = read_committed(spark, f"{out_dir}/parents")
            if known is not None:
                known = known.where(F.col("batch_id") < batch_id).select("parent", "id")
                arrived = arrived.join(known, ["parent", "id"], "left_anti")
            commit_batch(arrived, f"{out_dir}/parents", batch_id)
            arrived = spark.read.parquet(f"{out_dir}/parents/batch_id={batch_id}")
            ids = arrived if known is None else known.union(arrived)
            pool = batch.where("row is not null").select("row.*")
            before = read_last(spark, f"{out_dir}/waiting", batch_id)
            if before is not None:
                pool = pool.union(before.select(columns))
            for fk in keys:
                pool = mark_keys(pool, ids.where(F.col("parent") == fk.parent), [F.col(fk.column)], ["id"], f"__has_{fk.column}")
            missing = [F.when(F.col(fk.column).isNotNull() & ~F.col(f"__has_{fk.column}"), fk.column) for fk in keys]
            checked = pool.select(*columns, F.array_compact(F.array(*missing)).alias(WAITING_FOR))
            commit_batch(checked.where(F.size(WAITING_FOR) == 0), f"{out_dir}/admitted", batch_id)
            commit_batch(checked.where(F.size(WAITING_FOR) > 0), f"{out_dir}/waiting", batch_id)
        finally:
            batch.unpersist()

    stream = reduce(DataFrame.union, events)
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return arrived_rows(rows.sparkSession, out_dir, checked_schema(rows))


def checked_schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in [*rows.dtypes, (WAITING_FOR, "array<string>")])


def arrived_rows(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Admitted and waiting rows as of the last micro-batch."""
    admitted, waiting = read_committed(spark, f"{out_dir}/admitted"), read_last(spark, f"{out_dir}/waiting")
    if admitted is None or waiting is None:
        return spark.createDataFrame([], schema)
    return admitted.drop("batch_id").union(waiting)
