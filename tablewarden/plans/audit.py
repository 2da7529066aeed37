"""Audits: which declared rules do the tables break, and where."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import DEFAULT_AS_OF, EXPORT_TABLES, HOSPITAL
from tablewarden.model import Schema
from tablewarden.operators.validate import (
    audit_summary,
    mark_keys,
    parent_key_map,
    prepare,
    row_key,
    shared_parent_keys,
    violation_counts,
)
from tablewarden.plans.common import load, load_child, union_all
from tablewarden.session import scratch_dir


def appointment_batch_audit(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which rules does a batch of appointments break, and how often.

    Checks the appointments table against patients and doctors as given:
    repeated ids, the status rule, unknown patients or doctors, and invalid
    time text.  One row per rule with at least one violating row.
    """
    tables = load(spark, data_dir, ["appointments", "patients", "doctors"])
    table = HOSPITAL["appointments"]
    rows = violation_counts(
        table, prepare(tables["appointments"], table), parent_key_map(HOSPITAL, tables, "appointments"), as_of
    )
    return rows.groupBy("rule").agg(F.sum("n_rows").cast("bigint").alias("n_violations"))


def write_audit_rows(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    as_of: str,
    out_dir: str,
    parallelism: int = 4,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Audit every table and write (table_name, row_key, rule, n_rows) to ``out_dir``.

    With ``only``, the tables it names are audited and the others serve as parents.

    Each table is audited as its own Spark job, several at a time, into its own
    ``table_name=<table>`` folder: plans stay small, tables share the executors,
    and the report is never routed through the driver.  Returns the report as
    read back.
    """

    keys = shared_parent_keys(HOSPITAL, tables)

    def one(name: str) -> None:
        table = HOSPITAL[name]
        parents = {fk.parent: keys[fk.parent] for fk in table.foreign_keys if fk.parent in keys}
        rows = violation_counts(table, prepare(tables[name], table), parents, as_of)
        rows.drop("table_name").write.mode("errorifexists").parquet(f"{out_dir}/table_name={name}")

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for future in [pool.submit(one, name) for name in only or tables]:
                future.result()
    finally:
        for df in keys.values():
            df.unpersist()
    return spark.read.parquet(out_dir).select("table_name", "row_key", "rule", "n_rows")


def hospital_audit_rows(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Every (table, row key, rule) that breaks a declared rule, for data stewards.

    Each table is checked on its own against its parents as given.  The report
    carries keys and rule names only, never other cell values such as card
    numbers.  It is written as Parquet to ``out_dir`` (a fresh folder under the
    checkpoint root by default) and returned as read back.
    """
    tables = load(spark, data_dir, EXPORT_TABLES)
    return write_audit_rows(spark, tables, as_of, out_dir or scratch_dir(spark, "audit-rows"))


def _write_summary(
    spark: SparkSession, tables: dict[str, DataFrame], as_of: str, out: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Write the row-level report and its summary under ``out``; returns the summary as read back."""
    rows = write_audit_rows(spark, tables, as_of, f"{out}/rows", only=only)
    audit_summary(rows).coalesce(1).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def hospital_audit_summary(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Violating rows per table and declared rule across the whole dataset.

    Clean data gives no rows.  The row-level report and the summary are
    written under ``out_dir`` (a fresh folder under the checkpoint root by
    default); the summary is returned as read back.
    """
    tables = load(spark, data_dir, EXPORT_TABLES)
    return _write_summary(spark, tables, as_of, out_dir or scratch_dir(spark, "audit-summary"))


def _audit_with_links(
    spark: SparkSession, data_dir: str, own: Sequence[str], links: Sequence[str], parents: Sequence[str]
) -> DataFrame:
    """Summary for the tables ``own`` and ``links``; ``parents`` are only looked up."""
    tables = load(spark, data_dir, [*own, *parents]) | {name: load_child(spark, data_dir, name) for name in links}
    return _write_summary(spark, tables, DEFAULT_AS_OF, scratch_dir(spark, "audit-links"), only=[*own, *links])


def review_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per rule among reviews and their comments: ratings, keys, lengths, unknown parents."""
    return _audit_with_links(spark, data_dir, ["reviews"], ["reviews_comment"], ["patients"])


def insurer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per rule among insurers and their patient links, shared contacts included."""
    return _audit_with_links(
        spark, data_dir, ["insurance_providers"], ["insurance_providers_patient"], ["patients"]
    )


def department_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per rule among the locations and the doctors of departments."""
    return _audit_with_links(
        spark, data_dir, [], ["department_location", "department_doctor"], ["departments", "doctors"]
    )


def clinical_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating rows per rule among the doctors of medical records and the patients of prescriptions."""
    parents = ["medical_records", "doctors", "prescriptions", "patients"]
    return _audit_with_links(spark, data_dir, [], ["medic_doctors", "prescriptions_patient"], parents)


def cascade_rejections(schema: Schema, tables: dict[str, DataFrame], bad_rows: DataFrame) -> DataFrame:
    """Rows that break no rule themselves but lose every parent row.

    ``bad_rows`` is an audit (table_name, row_key, ...) naming the rows that
    break a rule of their own.  A row is cascaded when one of its non-NULL
    foreign keys points only at rejected parent rows (own-bad or cascaded),
    evaluated level by level down the foreign-key graph.  Returns
    (table_name, row_key, via): ``via`` lists, ascending, the foreign-key
    columns whose parents are all rejected.
    """
    own_bad = bad_rows.select("table_name", "row_key").distinct()
    rejected_keys: dict[str, DataFrame] = {}
    parts = []
    for level in schema.load_order(tables):
        for name in level:
            table = schema[name]
            rows = tables[name].withColumn("__rk", row_key(table))
            mine = own_bad.filter(F.col("table_name") == name).select(F.col("row_key").alias("__rk"))
            clean = rows.join(mine, "__rk", "left_anti")
            flags = []
            for i, fk in enumerate(table.foreign_keys):
                if fk.parent not in rejected_keys:
                    continue
                flag = f"__via_{i}"
                clean = mark_keys(clean, rejected_keys[fk.parent], [F.col(fk.column)], ["__key"], flag)
                flags.append((flag, fk.column))
            if flags:
                via = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f), F.lit(c)) for f, c in flags])))
                cascaded = clean.select("__rk", *[c for c in table.primary_key], via.alias("via")).filter(
                    F.size("via") > 0
                )
                parts.append(
                    cascaded.select(F.lit(name).alias("table_name"), F.col("__rk").alias("row_key"), "via").distinct()
                )
            else:
                cascaded = None
            if schema.children(name, tables) and len(table.primary_key) == 1:
                key = table.primary_key[0]
                key_type = table.col(key).spark_type
                keys = mine.select(F.col("__rk").cast(key_type).alias("__key"))
                if cascaded is not None:
                    keys = keys.unionByName(cascaded.select(F.col(key).alias("__key")))
                rejected_keys[name] = keys.distinct()
    return union_all(parts)


def rejection_cascade(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows that break no rule themselves but must be rejected because a parent,
    directly or through a chain, was rejected."""
    tables = load(spark, data_dir, EXPORT_TABLES)
    bad = write_audit_rows(spark, tables, as_of, scratch_dir(spark, "cascade-audit"))
    return cascade_rejections(HOSPITAL, tables, bad)
