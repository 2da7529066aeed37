"""Rule-by-rule checks over the hospital export.

Each job answers one question about one kind of declared rule and returns the
offending rows or per-column counts.  Counting jobs aggregate in a single pass
per table; key jobs pre-aggregate before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import norm_key, text_length
from tablewarden.hospital import DEFAULT_AS_OF, EXPORT_TABLES, HOSPITAL
from tablewarden.operators import rules as R
from tablewarden.operators.keys import COUNT, check_referenced, key_counts
from tablewarden.plans.common import group_partitions, load, load_one, typed_payments, union_all

# Date before which patients are proposed for deletion by the retention job.
RETENTION_BORN_BEFORE = "1935-01-01"


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, for every one-column primary key."""
    parts = []
    for name in EXPORT_TABLES:
        table = HOSPITAL[name]
        if len(table.primary_key) != 1:
            continue
        key = table.primary_key[0]
        rows = load_one(spark, data_dir, name).select(key).repartition(group_partitions(spark, data_dir, name), key)
        counts = key_counts(rows, [key]).filter(F.col(COUNT) > 1)
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), COUNT)
        )
    return union_all(parts)


def check_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-column keys held by more than one row; text parts compare case- and
    trailing-space-insensitively, and the parts are never joined into one string."""
    parts = []
    for name in ("patient_phone", "patients_doctors"):
        table = HOSPITAL[name]
        first, second = table.primary_key
        text = [second] if table.text_key(second) else []
        counts = key_counts(load_one(spark, data_dir, name), [first, second], text).filter(F.col(COUNT) > 1)
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col(first).alias("patient_id"),
                F.col(second).cast("string").alias("second_part"),
                COUNT,
            )
        )
    return union_all(parts)


def check_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones and emails shared by more than one row where declared unique.

    Text compares lower-cased without trailing spaces; NULLs equal each other.
    ``n_ids`` counts the distinct primary keys sharing the value.
    """
    parts = []
    for name in ("staff", "doctors", "nurse"):
        table = HOSPITAL[name]
        df = load_one(spark, data_dir, name)
        pk = table.primary_key[0]
        for col in table.unique:
            is_text = table.col(col).dtype == "string"
            value = norm_key(F.col(col)) if is_text else F.col(col).cast("string")
            parts.append(
                df.select(value.alias("value_norm"), F.col(pk).alias("__id"))
                .groupBy("value_norm")
                .agg(F.count(F.lit(1)).alias(COUNT), F.countDistinct("__id").alias("n_ids"))
                .filter(F.col(COUNT) > 1)
                .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value_norm", COUNT, "n_ids")
            )
    return union_all(parts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan and NULL references on every foreign key among the export tables.

    Each child is first reduced to row counts per referenced value (map-side
    partial aggregation absorbs hot values), so the join with the parent keys
    only sees one row per distinct value.
    """
    tables = load(spark, data_dir, EXPORT_TABLES)
    parts = []
    for child, fk in HOSPITAL.edges(EXPORT_TABLES):
        per_value = tables[child].groupBy(F.col(fk.column).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
        parent_keys = tables[fk.parent].select(F.col(fk.parent_column).alias("__ref")).distinct()
        marked = per_value.join(parent_keys.withColumn("__found", F.lit(True)), "__ref", "left")
        parts.append(
            marked.agg(
                F.coalesce(
                    F.sum(F.when(F.col("__ref").isNotNull() & F.col("__found").isNull(), F.col("__n"))), F.lit(0)
                ).cast("bigint").alias("n_orphans"),
                F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("n_null"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(fk.column).alias("child_column"),
                F.lit(fk.parent).alias("parent_table"),
                "n_orphans",
                "n_null",
            )
        )
    return union_all(parts)


def referenced_patients(spark: SparkSession, data_dir: str, born_before: str = RETENTION_BORN_BEFORE) -> DataFrame:
    """Patients proposed for deletion (born before ``born_before``) that child
    tables still reference: (patient_id, child_table, n_rows)."""
    tables = load(spark, data_dir, EXPORT_TABLES)
    keys = tables["patients"].filter(F.col("dob") < F.lit(born_before).cast("date")).select("patient_id")
    children = [(child, tables[child], fk.column) for child, fk in HOSPITAL.children("patients", EXPORT_TABLES)]
    return check_referenced(keys, "patient_id", children)


def check_referenced_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which child tables still reference each patient proposed for deletion, and how often."""
    return referenced_patients(spark, data_dir)


def _null_counts(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, n_null)").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_null").cast("bigint")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in every declared non-null column, primary-key columns included."""
    tables = load(spark, data_dir, EXPORT_TABLES)
    return union_all([_null_counts(tables[n], n, HOSPITAL[n].not_null) for n in EXPORT_TABLES])


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the declared bound, per bounded text column.

    Length ignores trailing spaces; national columns count UTF-16 code units.
    """
    tables = load(spark, data_dir, EXPORT_TABLES)
    parts = []
    for name in EXPORT_TABLES:
        bounded = HOSPITAL[name].bounded
        if not bounded:
            continue
        counts = tables[name].agg(
            *[F.count(F.when(~R.passes_max_length(c.name, c.max_len, c.utf16), 1)).alias(c.name) for c in bounded]
        )
        stacked = ", ".join(f"'{c.name}', {c.max_len}, `{c.name}`" for c in bounded)
        parts.append(
            counts.selectExpr(f"stack({len(bounded)}, {stacked}) as (column_name, bound, n_violations)").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("bound").cast("int"),
                F.col("n_violations").cast("bigint"),
            )
        )
    return union_all(parts)


def check_staff_one_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows that are not exactly one of accountant, admin and receptionist."""
    flags = ["accountant", "admin", "receptionist"]
    return R.check_exactly_one(load_one(spark, data_dir, "staff"), flags).select("staff_id", *flags)


def check_appointment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments marked with more than one of confirmed, completed and canceled."""
    flags = ["confirmed", "completed", "canceled"]
    return R.check_at_most_one(load_one(spark, data_dir, "appointments"), flags).select("appointment_id", *flags)


def check_email_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors whose email has no at sign."""
    return R.check_contains(load_one(spark, data_dir, "doctors"), "email", "@").select("doctor_id")


def check_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and nurses whose gender is not Male or Female (case and trailing
    spaces ignored)."""
    parts = []
    for name, pk in (("patients", "patient_id"), ("nurse", "id_nurse")):
        bad = R.check_in_set(load_one(spark, data_dir, name), "gender", ("Male", "Female"))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col(pk).alias("row_id"), "gender"))
    return union_all(parts)


def check_birth_dates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Patients and nurses born at or after the load instant."""
    parts = []
    for name, pk in (("patients", "patient_id"), ("nurse", "id_nurse")):
        bad = R.check_past_date(load_one(spark, data_dir, name), "dob", as_of)
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col(pk).alias("row_id"), "dob"))
    return union_all(parts)


def check_prescription_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions that do not expire strictly after they were written."""
    bad = R.check_column_order(load_one(spark, data_dir, "prescriptions"), "date_prescribed", "expiry_date")
    return bad.select("prescription_id", "date_prescribed", "expiry_date")


def check_payment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose amount, rounded to cents, is not above zero."""
    return R.check_positive(typed_payments(spark, data_dir), "amount").select("payment_id", "amount")


def check_card_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers present but not 16 characters long (trailing spaces ignored).

    Only the length is reported, never the card number.
    """
    bad = R.check_exact_length(load_one(spark, data_dir, "payment_methods"), "credit_card", 16)
    return bad.select("payment_id", text_length(F.col("credit_card")).cast("int").alias("card_length"))
