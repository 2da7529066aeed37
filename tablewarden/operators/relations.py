"""Reads along declared relationships.

Joins keep standard SQL multiplicity: a parent key held by two rows gives two
output rows, and a NULL or unknown reference keeps the child row with NULL
parent columns.  Spark chooses the physical join; adaptive execution
broadcasts a side only when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import flag_label, norm_key


def join_parent(
    child: DataFrame,
    parent: DataFrame,
    fk: str,
    key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join adding ``columns`` (parent name -> output name) to each child row."""
    right = parent.select(F.col(key).alias("__parent_key"), *[F.col(c).alias(a) for c, a in columns.items()])
    return child.join(right, child[fk] == right["__parent_key"], "left").drop("__parent_key")


def join_bridge(
    left: DataFrame,
    bridge: DataFrame,
    right: DataFrame,
    left_on: tuple[str, str],
    right_on: tuple[str, str],
    left_columns: Mapping[str, str],
    right_columns: Mapping[str, str],
) -> DataFrame:
    """Resolve a many-to-many link: one row per (link, left match, right match).

    ``left_on`` is (bridge column, left key) and ``right_on`` (bridge column,
    right key).  Links with an unknown end give no row.
    """
    lcols = [F.col(c).alias(a) for c, a in left_columns.items()]
    rcols = [F.col(c).alias(a) for c, a in right_columns.items()]
    lside = left.select(F.col(left_on[1]).alias("__lk"), *lcols)
    rside = right.select(F.col(right_on[1]).alias("__rk"), *rcols)
    out = bridge.join(lside, bridge[left_on[0]] == lside["__lk"], "inner")
    out = out.join(rside, out[right_on[0]] == rside["__rk"], "inner")
    return out.drop("__lk", "__rk")


def join_extension(base: DataFrame, extension: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join of a table that shares the base table's key (one-to-zero-or-one by
    declaration; repeated extension rows still multiply, as in SQL)."""
    ext = extension.select(F.col(key).alias("__ext_key"), *columns)
    return base.join(ext, base[key] == ext["__ext_key"], "left").drop("__ext_key")


def collect_values(
    owner: DataFrame,
    owner_key: str,
    child: DataFrame,
    fk: str,
    col: str,
    alias: str,
    distinct_by: Column | None = None,
) -> DataFrame:
    """Each owner row with the sorted list of its children's values.

    Sorting is by Unicode code point; owners without children get an empty
    array, never NULL.  With ``distinct_by`` the child rows are first made
    distinct on (fk, that expression), keeping one stored spelling per value.
    ``collect_list`` aggregates partially on the map side, so a heavy owner is
    combined before the shuffle.
    """
    values = child.select(F.col(fk).alias("__fk"), F.col(col).alias("__v")).filter(F.col("__fk").isNotNull())
    values = values.filter(F.col("__v").isNotNull())
    if distinct_by is not None:
        values = (
            child.select(F.col(fk).alias("__fk"), F.col(col).alias("__v"), distinct_by.alias("__d"))
            .filter(F.col("__fk").isNotNull() & F.col("__v").isNotNull())
            .groupBy("__fk", "__d")
            .agg(F.min("__v").alias("__v"))
        )
    lists = values.groupBy("__fk").agg(F.sort_array(F.collect_list("__v")).alias("__list"))
    out = owner.join(lists, owner[owner_key] == lists["__fk"], "left").drop("__fk")
    return out.withColumn(alias, F.coalesce(F.col("__list"), F.array().cast("array<string>"))).drop("__list")


def decode_flags(df: DataFrame, flags: Sequence[str], alias: str) -> DataFrame:
    """Add a label column: the one true flag's name, ``none`` or ``multiple``."""
    return df.withColumn(alias, flag_label([(f, F.col(f)) for f in flags]))


def normalised(col: str) -> Column:
    return norm_key(F.col(col))
