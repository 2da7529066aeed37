"""Maintenance jobs: appends, updates and deletes under the declared rules.

Each writes the changed table as a new snapshot (never over its input) and
returns it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import norm_key, violates
from tablewarden.hospital import DEFAULT_AS_OF, EXPORT_TABLES, HOSPITAL
from tablewarden.operators.changes import append_rows, delete_rows, update_rows
from tablewarden.operators.rules import passes_max_length
from tablewarden.plans.checks import RETENTION_BORN_BEFORE
from tablewarden.plans.common import load, load_one, union_all
from tablewarden.session import scratch_dir

# Appointments dated before this day that are still only confirmed get completed.
COMPLETE_BEFORE = "2025-06-30"


def keys_against_store(stored: DataFrame, batch: DataFrame, key: str = "appointment_id") -> DataFrame:
    """Batch ids already stored or repeated within the batch.

    One row per such id: ``in_store`` and ``n_batch_rows`` (rows of the batch
    with that id, repeats included).  Both sides are reduced to one row per id
    before they meet.
    """
    per_id = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_batch_rows"))
    stored_ids = stored.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("__stored", F.lit(True))
    out = per_id.join(stored_ids, key, "left").withColumn("in_store", F.coalesce("__stored", F.lit(False)))
    return out.filter(F.col("in_store") | (F.col("n_batch_rows") > 1)).select(key, "in_store", "n_batch_rows")


def append_appointments(
    stored: DataFrame, batch: DataFrame, patients: DataFrame, doctors: DataFrame, as_of: str = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Append an appointments batch under the declared rules; stored rows win.

    Returns (stored plus accepted batch rows with values unchanged, quarantine
    of rejected batch rows with rule names).
    """
    parents = {"patients": patients.select("patient_id"), "doctors": doctors.select("doctor_id")}
    return append_rows(HOSPITAL["appointments"], stored, batch, parents, as_of, on_violation="quarantine")


def append_appointment_batch(
    spark: SparkSession,
    stored: DataFrame,
    batch: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Append a batch to stored appointments and write the result as a new snapshot.

    Rejected batch rows go to ``<out_dir>/quarantine`` with their keys and rule
    names; the new table (stored rows unchanged plus accepted batch rows) goes
    to ``<out_dir>/table`` and is returned as read back.
    """
    new_table, rejected = append_appointments(stored, batch, patients, doctors)
    table, out = _snapshot(spark, new_table, "appointments-append", out_dir)
    rejected.write.parquet(f"{out}/quarantine")
    return table


def _snapshot(spark: SparkSession, df: DataFrame, purpose: str, out_dir: str | None) -> tuple[DataFrame, str]:
    out = out_dir or scratch_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table"), out


def complete_past_appointments(appointments: DataFrame, before: str = COMPLETE_BEFORE) -> tuple[DataFrame, DataFrame]:
    """Mark confirmed appointments dated before ``before`` completed, by key.

    One change per qualifying row; a key changed by more than one row is
    ambiguous and rejected.  Changed rows are re-checked against the status
    rule.  Returns (updated table, rejected changes).
    """
    day = F.lit(before).cast("date")
    changes = appointments.filter((F.col("date") < day) & F.coalesce(F.col("confirmed"), F.lit(False))).select(
        "appointment_id",
        F.lit(False).alias("confirmed"),
        F.lit(True).alias("completed"),
        F.lit(False).alias("canceled"),
    )
    return update_rows(HOSPITAL["appointments"], appointments, changes, {}, DEFAULT_AS_OF)


def appointment_status_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete past confirmed appointments and write the table as a new snapshot."""
    updated, rejected = complete_past_appointments(load_one(spark, data_dir, "appointments"))
    table, out = _snapshot(spark, updated, "appointments-update", out_dir)
    rejected.write.parquet(f"{out}/rejected")
    return table


def clear_unknown_nurses(patients: DataFrame, nurses: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set nurse_id to NULL for every patient naming a nurse that does not exist.

    Returns (updated patients, rejected changes, number of changed rows).
    """
    unknown = (
        patients.filter(F.col("nurse_id").isNotNull())
        .select("nurse_id")
        .distinct()
        .join(nurses.select(F.col("id_nurse").alias("nurse_id")).distinct(), "nurse_id", "left_anti")
    )
    changes = (
        patients.join(unknown, "nurse_id", "left_semi")
        .select("patient_id")
        .distinct()
        .withColumn("nurse_id", F.lit(None).cast("bigint"))
    )
    parents = {"nurse": nurses.select("id_nurse")}
    updated, rejected = update_rows(HOSPITAL["patients"], patients, changes, parents, DEFAULT_AS_OF)
    changed_rows = patients.join(changes.select("patient_id"), "patient_id", "left_semi").agg(
        F.count(F.lit(1)).alias("changed_rows")
    )
    return updated, rejected, changed_rows


def patient_update_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clear dangling nurse references by patient key; writes the new snapshot
    and the number of changed rows."""
    t = load(spark, data_dir, ["patients", "nurse"])
    updated, rejected, changed = clear_unknown_nurses(t["patients"], t["nurse"])
    table, out = _snapshot(spark, updated, "patients-update", out_dir)
    rejected.write.parquet(f"{out}/rejected")
    changed.write.parquet(f"{out}/changed_rows")
    return table


def purge_patients(tables: dict[str, DataFrame], born_before: str = RETENTION_BORN_BEFORE) -> tuple[DataFrame, DataFrame]:
    """Delete patients born before ``born_before`` unless a child table still
    references them; returns (new patients table, blocked keys with the blocking
    table and row count)."""
    patients = tables["patients"]
    keys = patients.filter(F.col("dob") < F.lit(born_before).cast("date")).select("patient_id")
    children = [(c, tables[c], fk.column) for c, fk in HOSPITAL.children("patients", EXPORT_TABLES) if c in tables]
    return delete_rows(HOSPITAL["patients"], patients, keys, children)


def patient_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retention purge of old, unreferenced patients; never cascades.  Writes the
    new patients snapshot and the blocked-key report."""
    names = ["patients"] + [c for c, _ in HOSPITAL.children("patients", EXPORT_TABLES)]
    new_patients, blocked = purge_patients(load(spark, data_dir, names))
    table, out = _snapshot(spark, new_patients, "patients-delete", out_dir)
    blocked.write.parquet(f"{out}/blocked")
    return table


def swap_staff_phones(staff: DataFrame, changes: DataFrame, refused_dir: str) -> DataFrame:
    """``staff`` after all phone changes that can be applied, with the column ``changed``.

    ``changes`` has the rows of all batches.  Each batch is applied whole or not at all, so that staff can trade
    phones; refused batches go to ``refused_dir`` with the reasons.
    """
    # NULL phones count as equal, and no text has the key that stands for them.
    phone = F.coalesce(F.concat(F.lit("="), norm_key(F.col("phone_number"))), F.lit("")).alias("phone")
    changes = changes.where("table_name = 'staff_phone_changes'")
    changes = changes.select("batch_id", "staff_id", "phone_number", phone).where("batch_id is not null and staff_id is not null")
    several = lambda column: F.min(column) < F.max(column)
    # A phone is held by others if it has more holders than the batch itself moves to another phone.
    holders = staff.select("staff_id", phone).distinct()
    held = holders.groupBy("phone").agg(F.count("*").alias("held"))
    freed = changes.select("batch_id", "staff_id").distinct().join(holders, "staff_id").groupBy("batch_id", "phone").agg(F.count("*").alias("freed"))
    taken = changes.select("batch_id", "phone").distinct().join(held, "phone").join(freed, ["batch_id", "phone"], "left")
    reasons = {
        "unknown staff": changes.join(staff, "staff_id", "left_anti"),
        "staff named twice": changes.join(changes.groupBy("staff_id").count().where("count > 1"), "staff_id", "left_semi"),
        "phone given by two batches": changes.join(changes.groupBy("phone").agg(several("batch_id").alias("shared")).where("shared"), "phone", "left_semi"),
        "phone given twice": changes.groupBy("batch_id", "phone").agg(several("staff_id").alias("shared")).where("shared"),
        "phone too long": changes.where(violates(passes_max_length("phone_number", 20))),
        "phone held by others": taken.where(F.col("held") > F.coalesce("freed", F.lit(0))),
    }
    union_all([rows.select("batch_id", F.lit(reason).alias("reason")).distinct() for reason, rows in reasons.items()]).write.parquet(refused_dir)
    applied = changes.join(staff.sparkSession.read.parquet(refused_dir), "batch_id", "left_anti")
    applied = applied.select("staff_id", F.struct("phone_number").alias("new"))
    given = F.when(F.col("new").isNotNull(), F.col("new.phone_number")).otherwise(F.col("phone_number"))
    changed = ~given.eqNullSafe(F.col("phone_number"))
    return staff.join(applied, "staff_id", "left").select(*[given.alias(c) if c == "phone_number" else F.col(c) for c in staff.columns], changed.alias("changed"))


def staff_phone_swap_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply batches of staff phone changes, each whole or not at all, so that staff can trade phones.

    Writes refused batches with the reasons to ``<out_dir>/refused`` and the staff table after all
    other batches to ``<out_dir>/staff``, which is returned.
    """
    out = out_dir or scratch_dir(spark, "staff-phones")
    changes = spark.read.parquet(f"{data_dir}/changes.parquet")
    swap_staff_phones(load_one(spark, data_dir, "staff"), changes, f"{out}/refused").drop("changed").write.parquet(f"{out}/staff")
    return spark.read.parquet(f"{out}/staff")
