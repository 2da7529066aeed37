"""Helpers shared by the hospital jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import HOSPITAL
from tablewarden.operators.validate import prepare
from tablewarden.sources.files import data_sizes
from tablewarden.sources.tables import read_dataset, read_table

#: Stored bytes whose rows one task groups by a nearly unique key.
GROUP_BYTES = 2 << 20


def load(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Read hospital tables from ``<data_dir>/<table>.parquet`` with declared schemas."""
    return read_dataset(spark, data_dir, HOSPITAL, list(names))


def load_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/{name}.parquet", HOSPITAL[name])


def load_shared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of one of the tables that share the file ``child_rows``."""
    rows = spark.read.parquet(f"{data_dir}/child_rows.parquet").where(F.col("table_name") == name)
    return rows.select(HOSPITAL[name].column_names)


def load_child(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the tables that share the file ``child_rows``; rows without all their parents' ids are left out."""
    return load_shared(spark, data_dir, name).dropna(subset=[fk.column for fk in HOSPITAL[name].foreign_keys])


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """payment_methods converted to declared types, with ``failed_columns``."""
    return prepare(load_one(spark, data_dir, "payment_methods"), HOSPITAL["payment_methods"])


def group_partitions(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Into how many partitions to deal the rows of tables before they are grouped by a nearly unique key.

    Such groups are as many as the rows, so a task's hash table is small only if the number of tasks
    grows with the tables, whatever number the session is set to.
    """
    return 1 + sum(sum(data_sizes(spark, f"{data_dir}/{name}.parquet").values()) for name in names) // GROUP_BYTES


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
