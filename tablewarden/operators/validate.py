"""Validation of whole tables against every declared rule.

Two shapes of the same rules:

* :func:`violation_counts` reports (row key, rule, rows) for a whole table.
  Key and foreign-key rules are computed from pre-aggregated counts, so no
  full-size join is needed to produce an audit.
* :func:`flag_rows` marks every row with the array of rules it breaks, for
  jobs that must keep or reject individual rows (loads, appends, ingests).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.model import Schema, Table
from tablewarden.operators.keys import (
    COUNT,
    duplicate_keys,
    key_exprs,
    orphan_values,
    unique_value,
)
from tablewarden.operators.rules import row_rules, violation_names
from tablewarden.session import scratch_dir
from tablewarden.sources.conform import FAILED_COLUMNS, coerce_types

VIOLATIONS = "violations"
#: Up to how many keys a stored set is sent to every executor; as integers they take about 150 MB there.
SENT_KEYS = 2_000_000


def pk_rule(table: Table) -> str:
    return f"pk_{table.name}"


def uq_rule(table: Table, col: str) -> str:
    return f"uq_{table.name}_{col}"


def fk_rule(table: Table, col: str) -> str:
    return f"fk_{table.name}_{col}"


def row_key(table: Table) -> Column:
    """Reported identity of a row: the first key column as text, or all key
    parts as stored joined by ``|`` for a composite key."""
    parts = [F.col(k).cast("string") for k in table.primary_key]
    if len(parts) == 1:
        return parts[0]
    joined = [parts[0]]
    for p in parts[1:]:
        joined += [F.lit("|"), p]
    return F.concat(*joined)


def text_keys(table: Table) -> list[str]:
    return [k for k in table.primary_key if table.text_key(k)]


def prepare(df: DataFrame, table: Table) -> DataFrame:
    """Convert raw text columns to declared types, listing failures in ``failed_columns``."""
    if FAILED_COLUMNS in df.columns:
        return df
    return coerce_types(df, table)


def _nonnull(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def violation_counts(
    table: Table,
    df: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    as_of: str,
) -> DataFrame:
    """(table_name, row_key, rule, n_rows) for every rule a table's rows break.

    ``df`` must be converted (:func:`prepare`).  ``parent_keys`` maps a parent
    table name to a DataFrame holding its key column; a foreign key passes when
    NULL or equal to one of those keys.  ``n_rows`` counts the rows with that
    key breaking that rule, exact repeats included.
    """
    rk = row_key(table).alias("row_key")
    parts: list[DataFrame] = []

    rules = row_rules(table, df.columns, as_of)
    if rules:
        # explode() of an empty array yields no rows.  A filter on the array
        # size would be pushed below the projection and duplicate every
        # conversion expression, so none is used.
        parts.append(
            df.select(rk, F.explode(violation_names(rules)).alias("rule"))
            .groupBy("row_key", "rule")
            .agg(F.count(F.lit(1)).alias(COUNT))
        )

    pk = list(table.primary_key)
    tk = text_keys(table)
    if not tk:
        # Group on the typed key; the text row key is only built for the few repeated keys.
        per_key = df.filter(_nonnull(pk)).groupBy(*pk).agg(F.count(F.lit(1)).alias(COUNT))
        parts.append(per_key.filter(F.col(COUNT) > 1).select(rk, F.lit(pk_rule(table)).alias("rule"), COUNT))
    else:
        # Normalised keys held more than once (partial aggregation), then the
        # rows holding them, counted per stored spelling of the key.
        keyed = df.filter(_nonnull(pk)).select(rk, *key_exprs(df, pk, tk))
        dup = keyed.groupBy(*pk).agg(F.count(F.lit(1)).alias("__total")).filter(F.col("__total") > 1).select(*pk)
        parts.append(
            keyed.join(dup, pk, "left_semi")
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias(COUNT))
            .select("row_key", F.lit(pk_rule(table)).alias("rule"), COUNT)
        )

    for col in table.unique:
        if col not in df.columns:
            continue
        text = table.col(col).dtype == "string"
        valued = df.select(rk, unique_value(col, text).alias("__value"))
        # Values held by more than one row (NULLs form one group), found with
        # partial aggregation; usually a small set matched back to the rows.
        dup = (
            valued.groupBy("__value")
            .agg(F.count(F.lit(1)).alias("__total"))
            .filter(F.col("__total") > 1)
            .select(F.col("__value").alias("__dup"))
        )
        parts.append(
            valued.join(dup, valued["__value"].eqNullSafe(dup["__dup"]), "left_semi")
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias(COUNT))
            .select("row_key", F.lit(uq_rule(table, col)).alias("rule"), COUNT)
        )

    for fk in table.foreign_keys:
        if fk.parent not in parent_keys or fk.column not in df.columns:
            continue
        orphans = orphan_values(df, fk.column, parent_keys[fk.parent], fk.parent_column)
        refs = df.select(rk, F.col(fk.column).alias("__ref"))
        parts.append(
            refs.join(orphans, "__ref", "left_semi")
            .groupBy("row_key")
            .agg(F.count(F.lit(1)).alias(COUNT))
            .select("row_key", F.lit(fk_rule(table, fk.column)).alias("rule"), COUNT)
        )

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(table.name).alias("table_name"), "row_key", "rule", COUNT)


def stored_keys(keys: DataFrame) -> DataFrame:
    """``keys`` written to the shared folder, and sent to every executor if they are few.

    A join with a set of unknown size shuffles the whole table, even if the set turns out to be small.
    """
    path = scratch_dir(keys.sparkSession, "keys")
    keys.write.parquet(path)
    kept = keys.sparkSession.read.schema(keys.schema).parquet(path)
    return F.broadcast(kept) if kept.count() <= SENT_KEYS else kept


def mark_keys(df: DataFrame, keyset: DataFrame, probe: Sequence[Column], keys: Sequence[str], flag: str,
          null_equal: bool = False) -> DataFrame:
    """Add boolean ``flag``: whether the row's probe values are in ``keyset`` (distinct rows)."""
    tmp = [f"__p{i}" for i in range(len(keys))]
    left = df.withColumns({t: e for t, e in zip(tmp, probe)})
    right = keyset.select([F.col(k).alias(f"{t}_r") for k, t in zip(keys, tmp)]).withColumn(flag, F.lit(True))
    cond = None
    for t in tmp:
        c = left[t].eqNullSafe(right[f"{t}_r"]) if null_equal else left[t] == right[f"{t}_r"]
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    return joined.drop(*tmp, *[f"{t}_r" for t in tmp]).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def flag_rows(
    table: Table,
    df: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    as_of: str,
    existing: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = lambda keys: keys,
) -> DataFrame:
    """Every row of ``df`` with ``violations``: the names of the rules it breaks.

    Rules: row rules, primary key (all holders of a repeated key, and keys
    already in ``existing``), unique columns (NULLs equal, ``existing`` included), and foreign keys
    against ``parent_keys``.  Only the offending key sets are joined back to
    the rows; each is small unless the data is badly broken, and adaptive
    execution broadcasts it when its measured size allows.  ``keep`` may store each
    set first, for example :func:`stored_keys`.
    """
    rules = row_rules(table, df.columns, as_of)
    out = df.withColumn("__row_bad", violation_names(rules))
    names: list[tuple[str, str]] = []

    pk = list(table.primary_key)
    tk = text_keys(table)
    dups = duplicate_keys(df, pk, tk, existing)
    out = mark_keys(out, keep(dups), key_exprs(df, pk, tk), pk, "__pk_bad")
    names.append(("__pk_bad", pk_rule(table)))

    for i, col in enumerate(table.unique):
        if col not in df.columns:
            continue
        text = table.col(col).dtype == "string"
        dupv = df.select(unique_value(col, text).alias("__value")).groupBy("__value").count().filter(
            F.col("count") > 1
        )
        shared = dupv.select("__value")
        if existing is not None and col in existing.columns:
            stored = existing.select(unique_value(col, text).alias("__held")).distinct()
            values = df.select(unique_value(col, text).alias("__value")).distinct()
            held = values.join(stored, values["__value"].eqNullSafe(stored["__held"]), "left_semi")
            shared = shared.union(held).distinct()
        flag = f"__uq_bad_{i}"
        out = mark_keys(out, keep(shared), [unique_value(col, text)], ["__value"], flag, null_equal=True)
        names.append((flag, uq_rule(table, col)))

    for i, fk in enumerate(table.foreign_keys):
        if fk.parent not in parent_keys or fk.column not in df.columns:
            continue
        orphans = orphan_values(df, fk.column, parent_keys[fk.parent], fk.parent_column)
        flag = f"__fk_bad_{i}"
        out = mark_keys(out, keep(orphans), [F.col(fk.column)], ["__ref"], flag)
        names.append((flag, fk_rule(table, fk.column)))

    key_bad = F.array_compact(F.array(*[F.when(F.col(f), F.lit(n)) for f, n in names]))
    return out.withColumn(VIOLATIONS, F.concat(F.col("__row_bad"), key_bad)).drop(
        "__row_bad", *[f for f, _ in names]
    )


def parent_key_map(schema: Schema, tables: Mapping[str, DataFrame], child: str) -> dict[str, DataFrame]:
    """Key columns of the parents of ``child`` that are present in ``tables``."""
    out = {}
    for fk in schema[child].foreign_keys:
        if fk.parent in tables:
            out[fk.parent] = tables[fk.parent].select(fk.parent_column)
    return out


def shared_parent_keys(schema: Schema, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Distinct non-NULL key values of every table that some other table references.

    Built once and persisted, so children checked side by side reuse one key
    set per parent instead of each re-reading and re-aggregating the parent.
    Callers unpersist them when done.
    """
    out = {}
    for _, fk in schema.edges(tables):
        if fk.parent not in out:
            col = fk.parent_column
            out[fk.parent] = tables[fk.parent].select(col).filter(F.col(col).isNotNull()).distinct().persist()
    return out


def audit_rows(schema: Schema, tables: Mapping[str, DataFrame], as_of: str) -> DataFrame:
    """Violations of every declared rule across ``tables``, each checked against
    its parents as given: (table_name, row_key, rule, n_rows)."""
    parts = []
    for name, df in tables.items():
        table = schema[name]
        parts.append(violation_counts(table, prepare(df, table), parent_key_map(schema, tables, name), as_of))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_summary(rows: DataFrame) -> DataFrame:
    """Violating rows per table and rule from :func:`audit_rows`."""
    return rows.groupBy("table_name", "rule").agg(F.sum(COUNT).cast("bigint").alias("n_violations"))


def validate(
    schema: Schema,
    tables: Mapping[str, DataFrame],
    as_of: str,
    only: Sequence[str] | None = None,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply all rules to the chosen tables.

    Returns each table's rows with a ``violations`` array, and a summary
    (table_name, rule, n_violations).  Foreign keys are checked against the
    parents as given.
    """
    names = list(only) if only is not None else list(tables)
    flagged = {}
    for name in names:
        table = schema[name]
        flagged[name] = flag_rows(table, prepare(tables[name], table), parent_key_map(schema, tables, name), as_of)
    parts = [
        df.select(F.lit(n).alias("table_name"), F.explode(VIOLATIONS).alias("rule")) for n, df in flagged.items()
    ]
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    summary = summary.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations"))
    return flagged, summary
