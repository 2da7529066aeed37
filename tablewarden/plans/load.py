"""Loading the hospital export under its rules, and exporting it.

The load runs level by level, parents first.  Each table is validated against
the rows already *accepted* for its parents, so a rejected nurse also rejects
the patients that name her, their visits, and so on down the graph.

Every table's output (accepted rows and quarantine) is written to a fresh
attempt folder and then renamed into place in one step; the rule summary is
committed the same way once all tables are in.  A table folder
therefore either holds complete output or does not exist, and a stopped job
restarted with the same output location resumes after the last completed
table.  Accepted parents are read back from storage, which also cuts the
lineage between levels so plans stay small and lost executors only recompute
the current table.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import DEFAULT_AS_OF, EXPORT_TABLES, HOSPITAL
from tablewarden.operators.intake import sift_rows
from tablewarden.operators.validate import prepare, row_rules, violation_names
from tablewarden.plans.common import load_one, typed_payments, union_all
from tablewarden.session import checkpoint_root, scratch_dir
from tablewarden.sources.conform import FAILED_COLUMNS
from tablewarden.sources.files import file_marks, path_exists, rename
from tablewarden.sources.tables import declared_order, write_table

# Parents load first: each inner tuple is one level.
LOAD_LEVELS = (
    ("departments", "doctors", "payment_methods"),
    ("staff", "nurse"),
    ("patients",),
    ("patient_phone", "patients_doctors", "appointments", "medical_records", "prescriptions", "patient_payment"),
)


def _load_table(spark: SparkSession, data_dir: str, name: str, accepted: dict[str, DataFrame], as_of: str,
                attempt: str) -> None:
    """Validate one table against its parents' accepted keys and write its outputs to ``attempt``."""
    table = HOSPITAL[name]
    parent_keys = {fk.parent: accepted[fk.parent] for fk in table.foreign_keys if fk.parent in accepted}
    counts = _write_checked(load_one(spark, data_dir, name), name, parent_keys, as_of, attempt)
    rows = [(name, rule, n) for rule, n in counts.items()]
    spark.createDataFrame(rows, "table_name string, rule string, n_rows long").coalesce(1).write.parquet(f"{attempt}/counts")


def _write_checked(rows: DataFrame, name: str, parent_keys: dict[str, DataFrame], as_of: str, out_dir: str) -> dict[str, int]:
    """Write a table's accepted rows and its quarantine under ``out_dir``; returns the rule counts."""
    table = HOSPITAL[name]
    write = lambda accepted: write_table(accepted, f"{out_dir}/accepted", table)
    _, counts = sift_rows(table, rows, parent_keys, as_of, f"{out_dir}/quarantine", write_accepted=write)
    return counts


def run_load(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load the twelve tables into ``out_dir`` and return the rule summary.

    Output per table: ``<out_dir>/<table>/accepted`` (declared column order and
    types) and ``quarantine`` (table, row key, rule names; never other values);
    then ``<out_dir>/summary`` (rows rejected per table and rule, plus
    ``accepted``).  Completed tables are reused, so calling this again after a
    stop resumes the load.

    Each table starts as soon as its own parents are committed (nurse does not
    wait for payments), and runs as its own Spark job sharing the executors.
    """
    order = [name for level in LOAD_LEVELS for name in level]
    parent_keys: dict[str, DataFrame] = {}
    futures: dict[str, Future] = {}

    def load_and_commit(name: str) -> None:
        table = HOSPITAL[name]
        for parent in {fk.parent for fk in table.foreign_keys if fk.parent in futures}:
            futures[parent].result()
        final = f"{out_dir}/{name}"
        if not path_exists(spark, final):
            attempt = f"{out_dir}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
            _load_table(spark, data_dir, name, parent_keys, as_of, attempt)
            if not rename(spark, attempt, final) and not path_exists(spark, final):
                raise RuntimeError(f"could not commit {name} to {final}")
        if HOSPITAL.children(name, EXPORT_TABLES):
            # Children need only the accepted rows' distinct keys: build them once.
            col = table.primary_key[0]
            rows = spark.read.parquet(f"{final}/accepted")
            parent_keys[name] = rows.select(col).filter(F.col(col).isNotNull()).distinct().persist()

    try:
        # Parents are submitted before their children; one worker per table, so a
        # child waiting on its parents never holds up a table it depends on.
        with ThreadPoolExecutor(max_workers=len(order)) as pool:
            for name in order:
                futures[name] = pool.submit(load_and_commit, name)
            for name in order:
                futures[name].result()
    finally:
        for keys in parent_keys.values():
            keys.unpersist()
    # The rule summary puts together what each table counted while it was written.
    summary = f"{out_dir}/summary"
    if not path_exists(spark, summary):
        attempt = f"{out_dir}/_attempts/summary-{uuid.uuid4().hex[:12]}"
        counts = union_all([spark.read.parquet(f"{out_dir}/{name}/counts") for name in order])
        counts.coalesce(1).write.parquet(attempt)
        if not rename(spark, attempt, summary) and not path_exists(spark, summary):
            raise RuntimeError(f"could not commit the summary to {summary}")
    return spark.read.parquet(summary)


def hospital_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Load every table parents first, keeping rows that break no rule and whose
    parents were kept; returns rejections per rule and accepted counts."""
    return run_load(spark, data_dir, out_dir or scratch_dir(spark, "hospital-load"), as_of)


def restart_location(spark: SparkSession, data_dir: str, as_of: str) -> str:
    """Stable output folder for given input files and load instant, so that running
    the same load again resumes it and changed input starts a new one."""
    tag = hashlib.sha1("|".join([as_of, *file_marks(spark, [f"{data_dir}/{t}.parquet" for t in EXPORT_TABLES])]).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/hospital-load-{tag}"


def load_restart(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The hospital load at a stable location: a stop at any point followed by a
    restart gives exactly the output of one uninterrupted run."""
    return run_load(spark, data_dir, restart_location(spark, data_dir, as_of), as_of)


def export_dataset(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the twelve tables to ``<out_dir>/<table>`` in declared column order
    and types (payment text converted, failed values as NULL); no row is dropped.

    Returns rows written (read back) and column count per table.
    """
    def export(name: str) -> None:
        table = HOSPITAL[name]
        df = load_one(spark, data_dir, name)
        if any(c.raw and c.dtype != "time" for c in table.columns):
            df = prepare(df, table).drop(FAILED_COLUMNS)
        frame = declared_order(df, table) if name == "payment_methods" else df.select(*table.column_names)
        frame.write.mode("errorifexists").parquet(f"{out_dir}/{name}")

    # Tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for future in [pool.submit(export, name) for name in EXPORT_TABLES]:
            future.result()
    parts = []
    for name in EXPORT_TABLES:
        back = spark.read.parquet(f"{out_dir}/{name}")
        parts.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(back.columns)).alias("n_columns")
            )
        )
    return union_all(parts)


def dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every table to its own folder (a fresh folder under the checkpoint root by default)."""
    return export_dataset(spark, data_dir, out_dir or scratch_dir(spark, "export"))


def payment_feed_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert and validate the raw payment export and keep the passing rows as a typed payments table.

    Rejected: text that fails conversion, repeated payment ids (every holder), amounts not above zero, and
    card numbers of the wrong length or over the column bound.  Flag combinations are all valid.  The
    table is written, then returned as read back.
    """
    out = out_dir or scratch_dir(spark, "payments")
    _write_checked(load_one(spark, data_dir, "payment_methods"), "payment_methods", {}, DEFAULT_AS_OF, out)
    return spark.read.parquet(f"{out}/accepted")


def payment_settlement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current payment for each id of the raw payment export, whose rows are its successive statuses.

    Rows that break a payment rule are rejected first; a repeated id is none here.  The others of one id must
    agree in everything but status, or all are rejected.  A payment is completed if any of its rows says so,
    else failed, else pending, else ``none``.  The payments are written as a table and returned as read
    back; the quarantine counts rejected rows by id and reason and holds no card numbers.
    """
    out = out_dir or scratch_dir(spark, "settlement")
    rows = typed_payments(spark, data_dir)
    rows = rows.withColumn("reasons", violation_names(row_rules(HOSPITAL["payment_methods"], rows.columns, DEFAULT_AS_OF)))
    fixed = F.struct("credit_card", "transaction_date", "amount", "cash", "insurance")
    status = F.coalesce(*[F.when(F.bool_or(name), F.lit(name)) for name in ("completed", "failed", "pending")], F.lit("none"))
    # The lowest and the highest of equal details are the same, so no list of a payment's rows is needed.
    payments = rows.where(F.size("reasons") == 0).groupBy("payment_id").agg(
        F.min(fixed).alias("details"), F.max(fixed).alias("other"), status.alias("status"), F.count(F.lit(1)).alias("n_rows")
    )
    agree = F.col("details").eqNullSafe(F.col("other"))
    payments.where(agree).select("payment_id", "details.*", "status").write.parquet(f"{out}/accepted")
    broken = rows.select("payment_id", F.explode("reasons").alias("reason")).groupBy("payment_id", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    broken.union(payments.where(~agree).select("payment_id", F.lit("details_differ"), "n_rows")).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/accepted")
