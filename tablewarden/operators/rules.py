"""Row rules: conditions each row must meet on its own.

Every rule is a pass condition evaluated with three-valued logic: a row breaks
it only when the condition is FALSE, so NULL passes (see :func:`violates`).
The ``check_*`` functions return the violating rows of any DataFrame; the
:func:`row_rules` builder returns all of a declared table's rules as named
columns so that one projection evaluates them together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import norm_key, text_length, utf16_length, violates
from tablewarden.model import Check, Table
from tablewarden.sources.conform import FAILED_COLUMNS


def as_of_literal(as_of: str) -> Column:
    """The load instant as a zone-free timestamp literal (``yyyy-MM-dd HH:mm:ss``)."""
    return F.lit(as_of).cast("timestamp_ntz")


# Pass conditions -----------------------------------------------------------


def flag_sum(flags: Sequence[str]) -> Column:
    """Number of true flags; NULL when any flag is NULL."""
    total = F.col(flags[0]).cast("int")
    for f in flags[1:]:
        total = total + F.col(f).cast("int")
    return total


def passes_exactly_one(flags: Sequence[str]) -> Column:
    return flag_sum(flags) == 1


def passes_at_most_one(flags: Sequence[str]) -> Column:
    return flag_sum(flags) <= 1


def passes_contains(col: str, text: str) -> Column:
    return F.col(col).contains(text)


def passes_in_set(col: str, values: Sequence[str]) -> Column:
    return norm_key(F.col(col)).isin(*[v.lower() for v in values])


def passes_before(col: str, as_of: str) -> Column:
    """A date precedes the load instant: its starting midnight is before ``as_of``."""
    return F.col(col).cast("timestamp_ntz") < as_of_literal(as_of)


def passes_after(earlier: str, later: str) -> Column:
    return F.col(later) > F.col(earlier)


def passes_positive(col: str) -> Column:
    return F.col(col) > 0


def passes_exact_length(col: str, n: int) -> Column:
    return text_length(F.col(col)) == n


def passes_between(col: str, lo: int, hi: int) -> Column:
    return F.col(col).between(lo, hi)


def passes_max_length(col: str, n: int, utf16: bool = True) -> Column:
    length = utf16_length(F.col(col)) if utf16 else text_length(F.col(col))
    return length <= n


def check_condition(check: Check, as_of: str) -> Column:
    """Pass condition of a declared CHECK."""
    cols = check.columns
    if check.kind == "exactly_one":
        return passes_exactly_one(cols)
    if check.kind == "at_most_one":
        return passes_at_most_one(cols)
    if check.kind == "contains":
        return passes_contains(cols[0], check.arg)
    if check.kind == "in_set":
        return passes_in_set(cols[0], check.arg)
    if check.kind == "before_as_of":
        return passes_before(cols[0], as_of)
    if check.kind == "after":
        return passes_after(cols[0], cols[1])
    if check.kind == "positive":
        return passes_positive(cols[0])
    if check.kind == "exact_length":
        return passes_exact_length(cols[0], check.arg)
    if check.kind == "between":
        lo, hi = check.arg
        return passes_between(cols[0], lo, hi)
    raise ValueError(f"unknown check kind {check.kind}")


# Declared rules of a table ---------------------------------------------------


def row_rules(
    table: Table, columns: Sequence[str], as_of: str, touching: Sequence[str] | None = None
) -> list[tuple[str, Column]]:
    """(rule name, violation column) for every row rule of ``table``.

    Covers non-null (``nn_``), length (``len_``), failed type conversion
    (``type_``, read from ``failed_columns`` when present) and each declared
    CHECK.  Only columns present in ``columns`` are checked; with ``touching``
    only rules involving one of those columns are returned.
    """
    present = set(columns)
    if touching is not None:
        wanted = set(touching)
        rules = row_rules(table, columns, as_of)
        involved = {name: _rule_columns(table, name) for name, _ in rules}
        return [(n, c) for n, c in rules if involved[n] & wanted]
    rules: list[tuple[str, Column]] = []
    for name in table.not_null:
        if name in present:
            rules.append((f"nn_{table.name}_{name}", F.col(name).isNull()))
    for col in table.bounded:
        if col.name in present:
            rules.append(
                (f"len_{table.name}_{col.name}", violates(passes_max_length(col.name, col.max_len, col.utf16)))
            )
    if FAILED_COLUMNS in present:
        for col in table.columns:
            if col.raw and col.name in present:
                rules.append(
                    (f"type_{table.name}_{col.name}", F.array_contains(F.col(FAILED_COLUMNS), col.name))
                )
    for check in table.checks:
        if all(c in present for c in check.columns):
            rules.append((check.name, violates(check_condition(check, as_of))))
    return rules


def _rule_columns(table: Table, rule: str) -> set[str]:
    for check in table.checks:
        if check.name == rule:
            return set(check.columns)
    for prefix in ("nn_", "len_", "type_"):
        head = f"{prefix}{table.name}_"
        if rule.startswith(head):
            return {rule[len(head):]}
    return set()


def violation_names(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks (empty when none)."""
    if not rules:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in rules]))


# User-level row-rule operators -------------------------------------------------


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    return df.filter(bad)


def check_max_length(df: DataFrame, col: str, n: int, utf16: bool = True) -> DataFrame:
    """Rows whose text, ignoring trailing spaces, is longer than ``n``."""
    return df.filter(violates(passes_max_length(col, n, utf16)))


def check_exactly_one(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    return df.filter(violates(passes_exactly_one(flags)))


def check_at_most_one(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    return df.filter(violates(passes_at_most_one(flags)))


def check_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    return df.filter(violates(passes_contains(col, text)))


def check_in_set(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    return df.filter(violates(passes_in_set(col, values)))


def check_past_date(df: DataFrame, col: str, as_of: str) -> DataFrame:
    return df.filter(violates(passes_before(col, as_of)))


def check_column_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    return df.filter(violates(passes_after(earlier, later)))


def check_positive(df: DataFrame, col: str) -> DataFrame:
    return df.filter(violates(passes_positive(col)))


def check_exact_length(df: DataFrame, col: str, n: int) -> DataFrame:
    return df.filter(violates(passes_exact_length(col, n)))


def check_between(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    return df.filter(violates(passes_between(col, lo, hi)))
