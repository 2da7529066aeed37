"""Erasing rows together with everything that depends on them, along the declared foreign keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.model import Schema
from tablewarden.operators.validate import mark_keys

ERASED = "erased"


def mark_erased(schema: Schema, name: str, rows: DataFrame, gone: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` of a table with ``erased``: whether a foreign key names an id in ``gone``."""
    flags = []
    for fk in schema[name].foreign_keys:
        if fk.parent in gone:
            flags.append(f"__gone_{fk.column}")
            rows = mark_keys(rows, gone[fk.parent], [F.col(fk.column)], [fk.parent_column], flags[-1])
    return rows.withColumn(ERASED, reduce(Column.__or__, map(F.col, flags), F.lit(False))).drop(*flags)


def erase_rows(
    schema: Schema, tables: Mapping[str, DataFrame], root: str, ids: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> dict[str, DataFrame]:
    """Mark what goes if all rows of ``root`` with one of ``ids`` go.

    Returns every table of ``tables`` that depends on ``root``, and ``root`` itself, with the column ``erased``,
    children before their parents: written in this order, no row is left behind without its parent.
    A row goes if it names an id of an erased parent.  An id counts as erased once no remaining row
    holds it, so a row stays as long as any parent with its id does.  Rows whose parents never existed stay.

    ``ids`` has the key column of ``root``; NULL ids name nothing.  ``keep`` stores the erased ids of a table
    that others depend on, for example as a file, so that they are found once.
    """
    key = schema[root].primary_key[0]
    gone = {root: keep(ids.select(key).dropna().distinct())}
    marked = {root: mark_keys(tables[root], gone[root], [F.col(key)], [key], ERASED)}
    for name in (name for level in schema.load_order(tables) for name in level):
        if name == root or not any(fk.parent in gone for fk in schema[name].foreign_keys):
            continue
        marked[name] = mark_erased(schema, name, tables[name], gone)
        if schema.children(name, tables):
            key = schema[name].primary_key[0]
            gone[name] = keep(marked[name].dropna(subset=[key]).groupBy(key).agg(F.bool_and(ERASED).alias(ERASED)).where(ERASED).select(key))
    return dict(reversed(marked.items()))
