"""Rows that arrive after the first load: new staff, doctors, patients and their appointments."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import DEFAULT_AS_OF, HOSPITAL
from tablewarden.operators.intake import ACCEPTED, sift_rows
from tablewarden.plans.changes import swap_staff_phones
from tablewarden.plans.common import load, load_child
from tablewarden.plans.removals import remove_insurers
from tablewarden.session import scratch_dir
from tablewarden.sources.conform import apply_defaults
from tablewarden.sources.snapshots import SnapshotStore

#: Columns whose name in the shared delivery differs from their own.
DELIVERED_AS = {("doctors", "phone_number"): "doctor_phone_number"}
ARRIVING = ("staff", "doctors", "patients", "appointments")


def arriving_rows(changes: DataFrame, name: str) -> DataFrame:
    """The rows of ``changes`` that arrive for a table: those with its name and a filled key."""
    table = HOSPITAL[name]
    delivered = {column: DELIVERED_AS.get((name, column), column) for column in table.column_names}
    rows = changes.where(F.col("table_name") == name).select(*[F.col(own).alias(column) for column, own in delivered.items() if own in changes.columns])
    return apply_defaults(rows.dropna(subset=list(table.primary_key)), table)


def add_arrivals(
    spark: SparkSession, stored: dict[str, DataFrame], changes: DataFrame, store: SnapshotStore, quarantine_dir: str, as_of: str = DEFAULT_AS_OF
) -> tuple[dict[str, str], dict[str, dict[str, int]]]:
    """Stage every table of :data:`ARRIVING` with its accepted arrivals added; stored rows never change.

    ``stored`` also has the other parents: departments and nurse.  A table waits only for its parents, and an
    arriving row may name a parent that arrived with it, if that one was accepted.  Returns the staged folders and,
    for each table, the number of accepted rows and of rejected ones by rule.
    """
    done: dict[str, tuple[str, dict[str, int]]] = {}

    def add(name: str) -> None:
        table, rows = HOSPITAL[name], arriving_rows(changes, name)
        parents = {}
        for fk in table.foreign_keys:
            grown = spark.read.parquet(f"{store.root}/{done[fk.parent][0]}") if fk.parent in done else stored[fk.parent]
            parents[fk.parent] = grown.select(fk.parent_column)
        rejected, counts = sift_rows(table, rows, parents, as_of, f"{quarantine_dir}/{name}", existing=stored[name])
        accepted = rows.join(rejected, list(table.primary_key), "left_anti")
        done[name] = store.stage(name, stored[name].unionByName(accepted)), counts

    *parents_first, appointments = ARRIVING
    with ThreadPoolExecutor(max_workers=len(parents_first)) as pool:
        list(pool.map(add, parents_first))
    add(appointments)
    return {name: folder for name, (folder, _) in done.items()}, {name: counts for name, (_, counts) in done.items()}


def arrivals_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load newly arrived staff, doctors, patients and appointments under all declared rules.

    Stored rows always win: an arriving row that repeats a stored key or unique value is rejected.  The tables, stored
    rows plus accepted ones, become one new version of the store in ``out_dir``; rejected rows leave their key and rules in
    ``<out_dir>/quarantine/<table>``.  Returns the rejected rows per table and rule, and the accepted ones.
    """
    out = out_dir or scratch_dir(spark, "arrivals")
    store = SnapshotStore(spark, out)
    before = store.current()
    stored = load(spark, data_dir, [*ARRIVING, "departments", "nurse"])
    folders, counts = add_arrivals(spark, stored, spark.read.parquet(f"{data_dir}/changes.parquet"), store, f"{out}/quarantine")
    store.publish(folders, after=before)
    rows = [(name, rule, n) for name in ARRIVING for rule, n in counts[name].items()]
    return spark.createDataFrame(rows, "table_name string, rule string, n_rows long")


def nightly_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a night's staff phone changes, insurer removals and arrivals, one after the other.

    All five changed tables become one new version of the store in ``out_dir``: readers see the night's work whole
    or not at all, and a run that was stopped leaves the version before current and can be started again.
    Refused batches, refused requests and rejected rows are reported under ``<out_dir>/reports/<run>``.
    Returns each table's rows before and after, and how many were inserted, updated and deleted.
    """
    out = out_dir or scratch_dir(spark, "nightly")
    store, reports = SnapshotStore(spark, out), f"{out}/reports/{uuid.uuid4().hex}"
    before = store.current()
    stored = load(spark, data_dir, [*ARRIVING, "insurance_providers", "departments", "nurse"])
    changes = spark.read.parquet(f"{data_dir}/changes.parquet")
    n_before = {name: stored[name].count() for name in (*ARRIVING, "insurance_providers")}

    seen = Observation()
    staff = swap_staff_phones(stored["staff"], changes, f"{reports}/refused_phone_batches")
    moved = store.stage("staff", staff.observe(seen, F.count_if("changed").alias("n")).drop("changed"))
    links = load_child(spark, data_dir, "insurance_providers_patient")
    insurers = store.stage("insurance_providers", remove_insurers(stored["insurance_providers"], links, changes, f"{reports}/refused_removals"))
    after_phones = stored | {"staff": spark.read.parquet(f"{store.root}/{moved}")}
    folders, counts = add_arrivals(spark, after_phones, changes, store, f"{reports}/rejected")
    store.publish(folders | {"insurance_providers": insurers}, after=before)

    removed = n_before["insurance_providers"] - spark.read.parquet(f"{store.root}/{insurers}").count()
    rows = []
    for name, n in n_before.items():
        inserted, deleted = counts.get(name, {}).get(ACCEPTED, 0), removed if name == "insurance_providers" else 0
        rows.append((name, n, inserted, seen.get["n"] if name == "staff" else 0, deleted, n + inserted - deleted))
    return spark.createDataFrame(rows, "table_name string, n_before long, n_inserted long, n_updated long, n_deleted long, n_after long")
