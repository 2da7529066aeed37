"""Conversion to declared types, and declared defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.convert import (
    INTEGER_PATTERN,
    parse_amount,
    parse_bit,
    parse_iso_date,
    parse_time,
)
from tablewarden.model import Col, Table

FAILED_COLUMNS = "failed_columns"


def _convert(raw: Column, source: T.DataType, col: Col) -> Column:
    """Expression converting ``raw`` (of type ``source``) to the declared type."""
    if col.dtype == "time":
        return parse_time(raw.cast("string"))
    target = col.spark_type
    if source == target:
        return raw
    if not isinstance(source, T.StringType):
        return raw.try_cast(target)
    if col.dtype in ("bigint", "int"):
        text = F.trim(raw)
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(target))
    if col.dtype == "date":
        return parse_iso_date(raw)
    if col.dtype == "boolean":
        return parse_bit(raw)
    if col.dtype.startswith("decimal"):
        return parse_amount(raw, target.precision, target.scale)
    return raw.cast(target)


def coerce_types(df: DataFrame, table: Table) -> DataFrame:
    """Convert present columns to their declared types.

    A non-NULL value that fails conversion becomes NULL and its column name is
    listed in ``failed_columns`` (declared column order; empty when nothing
    failed).  NULL stays NULL and never fails.  Everything runs in a single
    projection.
    """
    types = dict(df.dtypes)
    fields = {f.name: f.dataType for f in df.schema.fields}
    converted: dict[str, Column] = {}
    failures = []
    for col in table.columns:
        if col.name not in types:
            continue
        raw = F.col(col.name)
        value = _convert(raw, fields[col.name], col)
        converted[col.name] = value
        if value is not raw:
            failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(col.name)))
    failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    keep = [c for c in df.columns if c not in converted and c != FAILED_COLUMNS]
    return df.select(
        *[converted[c.name].alias(c.name) for c in table.columns if c.name in converted],
        *keep,
        failed.alias(FAILED_COLUMNS),
    )


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add omitted columns: declared default if any, otherwise NULL.

    A default fills a column the input left out, never a NULL the input
    supplied.  The result has the declared column order.
    """
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            cols.append(F.col(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.stored_type).alias(c.name))
    extra = [F.col(c) for c in df.columns if c not in table.column_names]
    return df.select(*cols, *extra)
