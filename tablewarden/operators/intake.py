"""Split a table's rows into accepted and rejected ones, written apart and counted while writing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.model import Table
from tablewarden.operators.rules import row_rules
from tablewarden.operators.validate import VIOLATIONS, fk_rule, flag_rows, pk_rule, prepare, row_key, stored_keys, uq_rule

ACCEPTED = "accepted"


def rule_names(table: Table, df: DataFrame, parent_keys: Mapping[str, DataFrame], as_of: str) -> list[str]:
    """Every rule that :func:`flag_rows` may name for the rows of ``df``."""
    names = [name for name, _ in row_rules(table, df.columns, as_of)] + [pk_rule(table)]
    names += [uq_rule(table, column) for column in table.unique if column in df.columns]
    return names + [fk_rule(table, fk.column) for fk in table.foreign_keys if fk.parent in parent_keys and fk.column in df.columns]


def rejected_keys(quarantine: DataFrame, table: Table) -> DataFrame:
    """The key columns that quarantined rows had, back from their reported text."""
    parts = F.split("row_key", r"\|", len(table.primary_key))  # only the last part may hold a bar itself
    columns = [parts[k].cast(table.col(name).spark_type).alias(name) for k, name in enumerate(table.primary_key)]
    return quarantine.where("row_key is not null").select(*columns).distinct()


def sift_rows(
    table: Table, rows: DataFrame, parent_keys: Mapping[str, DataFrame], as_of: str, quarantine_dir: str, existing: DataFrame | None = None,
    write_accepted: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Check ``rows`` and write the rejected ones' keys and rules to ``quarantine_dir``.

    Returns the keys of rejected rows, and how many rows are accepted and how many break each rule.  Spark
    counts while it writes, so nothing is read again for that.  A row with a repeated or missing key is always
    rejected, so the accepted rows are those with a key that is not among the rejected: callers can find them with
    an anti join.  Once the rejected keys are many, that join shuffles the whole table.  ``write_accepted`` gets the
    accepted rows without it: the checked rows stay on the executors' disks until it returns.
    """
    typed = prepare(rows, table)
    flagged = flag_rows(table, typed, parent_keys, as_of, existing, keep=stored_keys)
    names = rule_names(table, typed, parent_keys, as_of)
    bad = F.size(VIOLATIONS) > 0
    seen = Observation()
    if write_accepted is not None:
        flagged = flagged.persist(StorageLevel.DISK_ONLY)
    try:
        counted = flagged.observe(seen, F.count_if(~bad).alias(ACCEPTED), *[F.count_if(F.array_contains(VIOLATIONS, name)).alias(name) for name in names])
        reported = counted.where(bad).select(F.lit(table.name).alias("table_name"), row_key(table).alias("row_key"), F.col(VIOLATIONS).alias("rules"))
        reported.write.parquet(quarantine_dir)
        if write_accepted is not None:
            write_accepted(flagged.where(~bad))
    finally:
        if write_accepted is not None:
            flagged.unpersist()
    counts = {name: n for name, n in seen.get.items() if n or name == ACCEPTED}
    return rejected_keys(rows.sparkSession.read.parquet(quarantine_dir), table), counts
