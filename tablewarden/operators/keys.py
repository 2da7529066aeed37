"""Key rules: primary keys, unique columns and foreign keys as set-based jobs.

Plans are shaped for skewed keys.  Duplicate detection aggregates first
(map-side partial counts collapse a hot key before the shuffle) and only the
small set of offending keys travels back to the rows.  Orphan detection first
reduces the child to its distinct reference values, anti-joins those against
the parent keys, and only then matches the (usually tiny) orphan set back to
the child rows; adaptive execution broadcasts that set when its measured size
is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import norm_key

COUNT = "n_rows"


def key_exprs(df: DataFrame, keys: Sequence[str], text_keys: Sequence[str] = ()) -> list[Column]:
    """Key columns as compared: text parts normalised, other parts as stored."""
    return [norm_key(F.col(k)).alias(k) if k in text_keys else F.col(k) for k in keys]


def _non_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def key_counts(df: DataFrame, keys: Sequence[str], text_keys: Sequence[str] = ()) -> DataFrame:
    """Rows per (normalised, non-NULL) key value."""
    return (
        df.select(key_exprs(df, keys, text_keys))
        .filter(_non_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(COUNT))
    )


def duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    text_keys: Sequence[str] = (),
    existing: DataFrame | None = None,
) -> DataFrame:
    """Distinct key values held by more than one row, or already in ``existing``."""
    dups = key_counts(df, keys, text_keys).filter(F.col(COUNT) > 1).select(*keys)
    if existing is not None:
        stored = existing.select(key_exprs(existing, keys, text_keys)).filter(_non_null(keys)).distinct()
        batch = df.select(key_exprs(df, keys, text_keys)).filter(_non_null(keys)).distinct()
        dups = dups.unionByName(batch.join(stored, list(keys), "left_semi")).distinct()
    return dups


def rows_matching(df: DataFrame, keyset: DataFrame, keys: Sequence[str], text_keys: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose (normalised) key is in ``keyset``."""
    tmp = [f"__key_{i}" for i in range(len(keys))]
    probe = df.withColumns({t: e for t, e in zip(tmp, key_exprs(df, keys, text_keys))})
    ks = keyset.select([F.col(k).alias(t) for k, t in zip(keys, tmp)])
    return probe.join(ks, tmp, "left_semi").drop(*tmp)


def check_primary_key(
    df: DataFrame,
    key: str | Sequence[str],
    existing: DataFrame | None = None,
    text_keys: Sequence[str] = (),
) -> DataFrame:
    """Every row whose key is held by another row of ``df`` or already stored.

    No holder of a repeated key is kept as "first": row order carries no
    meaning, so all of them violate.  Rows with a NULL key part are left to the
    non-null rule.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return rows_matching(df, duplicate_keys(df, keys, text_keys, existing), keys, text_keys)


def check_composite_key(
    df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None, text_keys: Sequence[str] = ()
) -> DataFrame:
    """As :func:`check_primary_key` for a multi-column key; parts compare separately."""
    return check_primary_key(df, list(keys), existing, text_keys)


def unique_value(col: str, text: bool) -> Column:
    return norm_key(F.col(col)) if text else F.col(col)


def duplicate_values(df: DataFrame, col: str, text: bool = True) -> DataFrame:
    """Normalised values of a unique column held by more than one row; NULLs form one group."""
    return (
        df.select(unique_value(col, text).alias("__value"))
        .groupBy("__value")
        .agg(F.count(F.lit(1)).alias(COUNT))
        .filter(F.col(COUNT) > 1)
    )


def check_unique(df: DataFrame, col: str, existing: DataFrame | None = None, text: bool = True) -> DataFrame:
    """Rows whose value of a unique column is shared with another row or a stored row.

    NULLs are equal to each other, so two NULLs clash.
    """
    dups = duplicate_values(df, col, text).select("__value")
    if existing is not None:
        stored = existing.select(unique_value(col, text).alias("__value")).distinct()
        dups = dups.unionByName(stored).distinct()
    probe = df.withColumn("__probe", unique_value(col, text))
    return probe.join(dups, probe["__probe"].eqNullSafe(dups["__value"]), "left_semi").drop("__probe")


def orphan_values(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``child[col]`` that equal no ``parent[key]``."""
    values = child.select(F.col(col).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    keys = parent.select(F.col(key).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    return values.join(keys, "__ref", "left_anti")


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key; NULL passes."""
    orphans = orphan_values(child, col, parent, key)
    return child.join(orphans, child[col] == orphans["__ref"], "left_semi")


def check_referenced(
    keys: DataFrame,
    key: str,
    children: Sequence[tuple[str, DataFrame, str]],
) -> DataFrame:
    """Which children still reference each key, and how often.

    ``children`` lists (child table name, child DataFrame, referencing column).
    Returns (key, child_table, n_rows) for every key with at least one
    referencing row; keys absent from the result can be removed.  Each child is
    reduced to counts per referenced key before anything is combined.
    """
    ks = keys.select(F.col(key).alias("__ref")).filter(F.col("__ref").isNotNull()).distinct()
    parts = []
    for name, child, col in children:
        refs = child.groupBy(F.col(col).alias("__ref")).agg(F.count(F.lit(1)).alias(COUNT))
        parts.append(
            refs.join(ks, "__ref", "left_semi")
            .select(F.col("__ref").alias(key), F.lit(name).alias("child_table"), COUNT)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
