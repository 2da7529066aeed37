"""Batch changes that keep the declared rules: append, update and delete.

Each returns ``(new_table, rejected)`` DataFrames and never changes stored files
in place; callers write the new table as a new snapshot.  ``on_violation``
chooses between ``'fail'`` (one bad row rejects the whole batch, as a single
SQL statement would) and ``'quarantine'`` (good rows go through, bad rows are
reported with the rules they break).  ``rejected`` holds keys and rule names
only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.model import Table
from tablewarden.operators.keys import COUNT, check_referenced, unique_value
from tablewarden.operators.rules import row_rules, violation_names
from tablewarden.operators.validate import VIOLATIONS, flag_rows, mark_keys, prepare, row_key
from tablewarden.sources.conform import apply_defaults


class ConstraintViolation(RuntimeError):
    """Raised in ``'fail'`` mode when any row of a batch breaks a rule."""


def _rejections(table: Table, flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.size(VIOLATIONS) > 0).select(
        F.lit(table.name).alias("table_name"), row_key(table).alias("row_key"), F.col(VIOLATIONS).alias("rules")
    )


def _fail_if_any(rejected: DataFrame, what: str) -> None:
    if not rejected.isEmpty():
        raise ConstraintViolation(f"{what}: at least one row breaks a declared rule")


def append_rows(
    table: Table,
    stored: DataFrame,
    batch: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    as_of: str,
    on_violation: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """Insert a batch under the table's rules; stored rows always win.

    A batch row is rejected when it breaks a row rule (including text that
    fails conversion), when its key repeats within the batch or is already
    stored, when it shares a unique value with another batch row or a stored
    row (NULLs are equal), or when a foreign key names no parent in
    ``parent_keys``.  Columns that the batch leaves out get their defaults.
    Accepted values are appended as supplied, and converted where the stored
    column has another type.
    """
    batch = apply_defaults(batch, table)
    original = F.struct(*[F.col(c) for c in stored.columns]).alias("__orig")
    typed = prepare(batch.select("*", original), table)
    flagged = flag_rows(table, typed, parent_keys, as_of, existing=stored)
    rejected = _rejections(table, flagged)
    if on_violation == "fail":
        _fail_if_any(rejected, f"append to {table.name}")
    supplied = dict(batch.dtypes)
    values = [F.col(f"__orig.{c}") if supplied[c] == kind else F.col(c).cast(kind).alias(c) for c, kind in stored.dtypes]
    accepted = flagged.filter(F.size(VIOLATIONS) == 0).select(*values)
    return stored.unionByName(accepted), rejected


def update_rows(
    table: Table,
    current: DataFrame,
    changes: DataFrame,
    parent_keys: Mapping[str, DataFrame],
    as_of: str,
    on_violation: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """Replace non-key values by primary key and re-check the changed rows.

    ``changes`` holds the key columns plus the columns to set (NULL is a value
    to set).  A change is rejected when its key repeats within ``changes``,
    names no current row, or leaves a changed row breaking a row rule, a
    foreign key or a unique column.  In ``'fail'`` mode uniqueness is checked on
    the final state, so two rows may swap values.  In ``'quarantine'`` mode a new
    value must also differ from what any other row held before: that row's own
    change may be rejected, and it would keep the value.  Accepted changes apply to every current row
    with that key; all other rows are unchanged.  Key columns never change.
    """
    keys = list(table.primary_key)
    set_cols = [c for c in changes.columns if c not in keys]
    per_key = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    repeated = per_key.filter(F.col("__n") > 1).select(*keys)
    present = current.select(*keys).distinct()
    unknown = changes.select(*keys).distinct().join(present, keys, "left_anti")

    candidate = changes.join(repeated, keys, "left_anti").join(unknown, keys, "left_anti")
    cand = candidate.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in set_cols]).withColumn("__chg", F.lit(True))
    joined = current.join(cand, keys, "left")
    applied = joined.select(
        *[
            F.when(F.col("__chg"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
            for c in current.columns
        ],
        F.coalesce(F.col("__chg"), F.lit(False)).alias("__chg"),
    )
    # Re-check changed rows: row rules and foreign keys on their new values.
    rules = row_rules(table, current.columns, as_of, touching=set_cols)
    checked = applied.withColumn("__bad", F.when(F.col("__chg"), violation_names(rules)))
    for fk in table.foreign_keys:
        if fk.column in set_cols and fk.parent in parent_keys:
            pkeys = parent_keys[fk.parent].select(F.col(fk.parent_column).alias("__pk")).distinct()
            pkeys = pkeys.withColumn(f"__ok_{fk.column}", F.lit(True))
            checked = checked.join(pkeys, checked[fk.column] == pkeys["__pk"], "left").drop("__pk")
            checked = checked.withColumn(
                "__bad",
                F.when(
                    F.col("__chg") & F.col(fk.column).isNotNull() & F.col(f"__ok_{fk.column}").isNull(),
                    F.concat(F.col("__bad"), F.array(F.lit(f"fk_{table.name}_{fk.column}"))),
                ).otherwise(F.col("__bad")),
            ).drop(f"__ok_{fk.column}")
    # Unique columns are checked on the final state and, if changes can be rejected
    # one by one, against the values that other rows held before.
    for i, col in enumerate(table.unique):
        if col not in set_cols:
            continue
        text = table.col(col).dtype == "string"
        shared = (
            applied.groupBy(unique_value(col, text).alias("__v"))
            .agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") > 1)
            .select("__v")
        )
        flag = f"__uq_{i}"
        checked = mark_keys(checked, shared, [unique_value(col, text)], ["__v"], flag, null_equal=True)
        checked = checked.withColumn(
            "__bad",
            F.when(F.col("__chg") & F.col(flag), F.concat(F.col("__bad"), F.array(F.lit(f"uq_{table.name}_{col}"))))
            .otherwise(F.col("__bad")),
        ).drop(flag)
        if on_violation != "fail":
            own = F.struct(*keys)
            before = current.groupBy(unique_value(col, text).alias("__v")).agg(F.min(own).alias("__low"), F.max(own).alias("__high"))
            checked = checked.join(before, F.col("__chg") & unique_value(col, text).eqNullSafe(F.col("__v")), "left")
            others = F.col("__chg") & F.coalesce((F.col("__low") != own) | (F.col("__high") != own), F.lit(False))
            name = F.array(F.lit(f"uq_{table.name}_{col}"))
            checked = checked.withColumn("__bad", F.when(others, F.array_union("__bad", name)).otherwise(F.col("__bad")))
            checked = checked.drop("__v", "__low", "__high")
    bad_keys = checked.filter(F.col("__chg") & (F.size("__bad") > 0)).select(*keys, "__bad")
    bad_key_set = bad_keys.select(*keys).distinct()

    rejected = (
        repeated.select(*keys, F.array(F.lit("repeated_change")).alias("rules"))
        .unionByName(unknown.select(*keys, F.array(F.lit("unknown_key")).alias("rules")))
        .unionByName(bad_keys.groupBy(*keys).agg(F.array_distinct(F.flatten(F.collect_list("__bad"))).alias("rules")))
        .select(F.lit(table.name).alias("table_name"), row_key(table).alias("row_key"), "rules")
    )
    if on_violation == "fail":
        _fail_if_any(rejected, f"update of {table.name}")

    # Rejected changes keep the old values: re-apply only the accepted ones.
    accepted = cand.join(bad_key_set, keys, "left_anti")
    final = current.join(accepted, keys, "left").select(
        *[
            F.when(F.col("__chg"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
            for c in current.columns
        ]
    )
    return final, rejected


def delete_rows(
    table: Table,
    current: DataFrame,
    keys: DataFrame,
    children: Sequence[tuple[str, DataFrame, str]] = (),
    on_violation: str = "quarantine",
) -> tuple[DataFrame, DataFrame]:
    """Remove rows by their whole primary key unless a child still references them; never cascades.

    ``keys`` has every column of the key; a row with a NULL part names nothing.
    Returns the new table and the blocked keys with the blocking table and the
    number of referencing rows.  In ``'fail'`` mode one blocked key raises.
    """
    key = list(table.primary_key)
    wanted = keys.select(*key).dropna().distinct()
    if not children:
        blocked = wanted.limit(0).select(*key, F.lit("").alias("child_table"), F.lit(0).cast("bigint").alias(COUNT))
        return current.join(wanted, key, "left_anti"), blocked
    blocked = check_referenced(wanted, key[0], children)
    if on_violation == "fail":
        _fail_if_any(blocked, f"delete from {table.name}")
    deletable = wanted.join(blocked.select(key[0]).distinct(), key[0], "left_anti")
    return current.join(deletable, key, "left_anti"), blocked
