"""Operational reports over the hospital export.

Counts of distinct ids are computed in two steps (first per (group, id), then
per group) so that a heavy group, such as a doctor holding a tenth of all
appointments, is combined map-side instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.convert import parse_time
from tablewarden.functions.text import flag_label, norm_label
from tablewarden.plans.common import group_partitions, load, load_child, load_one, typed_payments
from tablewarden.plans.relations import APPOINTMENT_STATUS, PAYMENT_STATUS

# Day the active-prescription report looks at.
ACTIVE_ON = "2025-06-30"


def _true(col: str):
    return F.coalesce(F.col(col), F.lit(False))


def doctor_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors booked for two or more different appointments in the same slot.

    Slots compare in the canonical time form, so ``09:30:00`` and
    ``09:30:00.0000000`` are one slot; canceled bookings and invalid times are
    left out.  Double bookings are valid data: this is a report.
    """
    appts = load_one(spark, data_dir, "appointments")
    slots = (
        appts.filter(F.col("doctor_id").isNotNull() & F.col("date").isNotNull() & ~_true("canceled"))
        .select("doctor_id", "date", parse_time(F.col("time")).alias("time"), "appointment_id")
        .filter(F.col("time").isNotNull())
    )
    # collect_set drops repeated rows of one id and merges map-side, in one shuffle.
    booked = slots.groupBy("doctor_id", "date", "time").agg(
        F.sort_array(F.collect_set("appointment_id")).alias("appointment_ids")
    )
    return booked.filter(F.size("appointment_ids") >= 2).select(
        "doctor_id", "date", "time", F.size("appointment_ids").cast("bigint").alias("n_appointments"), "appointment_ids"
    )


def doctor_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's appointments per day, with completed and canceled counts
    (distinct ids; repeated rows count once)."""
    appts = load_one(spark, data_dir, "appointments").filter(F.col("doctor_id").isNotNull())
    # A doctor's day is small even if the doctor is not, so both steps find their rows in one place.
    appts = appts.repartition(group_partitions(spark, data_dir, "appointments"), "doctor_id", "date")
    per_id = appts.groupBy("doctor_id", "date", "appointment_id").agg(
        F.max(_true("completed").cast("int")).alias("c"), F.max(_true("canceled").cast("int")).alias("x")
    )
    return per_id.groupBy("doctor_id", "date").agg(
        F.count(F.lit(1)).alias("n_appointments"),
        F.sum("c").cast("bigint").alias("n_completed"),
        F.sum("x").cast("bigint").alias("n_canceled"),
    )


def appointment_monthly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment rows per month and status label, with a month total ``all``."""
    appts = load_one(spark, data_dir, "appointments")
    labelled = appts.select(
        F.trunc("date", "month").alias("month"),
        flag_label([(f, F.col(f)) for f in APPOINTMENT_STATUS]).alias("status"),
    )
    per_status = labelled.groupBy("month", "status").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_status.groupBy("month").agg(F.sum("n_rows").cast("bigint").alias("n_rows")).select(
        "month", F.lit("all").alias("status"), "n_rows"
    )
    return per_status.unionByName(totals)


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's appointment, visit and prescription counts with first and
    last visit dates; rows naming unknown patients are ignored."""
    t = load(spark, data_dir, ["patients", "appointments", "medical_records", "prescriptions"])
    patients = t["patients"].select("patient_id").distinct()
    appts = t["appointments"].groupBy("patient_id").agg(F.countDistinct("appointment_id").alias("n_appointments"))
    visits = t["medical_records"].groupBy("patient_id").agg(
        F.countDistinct("medical_record_id").alias("n_visits"),
        F.min("visit_date").alias("first_visit"),
        F.max("visit_date").alias("last_visit"),
    )
    rx = t["prescriptions"].groupBy("patient_id").agg(F.countDistinct("prescription_id").alias("n_prescriptions"))
    out = patients.join(appts, "patient_id", "left").join(visits, "patient_id", "left").join(rx, "patient_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "patient_id",
        F.coalesce("n_appointments", zero).alias("n_appointments"),
        F.coalesce("n_visits", zero).alias("n_visits"),
        F.coalesce("n_prescriptions", zero).alias("n_prescriptions"),
        "first_visit",
        "last_visit",
    )


def active_prescriptions(prescriptions: DataFrame, on: str) -> DataFrame:
    """Prescriptions in force on day ``on``: written on or before it and expiring
    after it.  Exact repeated rows are listed once."""
    day = F.lit(on).cast("date")
    active = prescriptions.filter(
        F.col("date_prescribed").isNotNull()
        & F.col("expiry_date").isNotNull()
        & (F.col("date_prescribed") <= day)
        & (day < F.col("expiry_date"))
    )
    return active.distinct().select(
        "prescription_id", "patient_id", "doctor_id", "medication_name", "date_prescribed", "expiry_date"
    )


def active_prescriptions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions in force on the report day."""
    return active_prescriptions(load_one(spark, data_dir, "prescriptions"), ACTIVE_ON)


def patient_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying patient's counted payments and completed total.

    Only payment ids held by exactly one payment row count; a payment with two
    payers counts for both.
    """
    payments = typed_payments(spark, data_dir)
    single = (
        payments.groupBy("payment_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.first("amount").alias("amount"), F.first("completed").alias("completed"))
        .filter(F.col("__n") == 1)
        .drop("__n")
    )
    payers = (
        load_one(spark, data_dir, "patient_payment")
        .filter(F.col("patient_id").isNotNull())
        .select("payment_id", "patient_id")
        .distinct()
    )
    joined = payers.join(single, "payment_id", "inner")
    return joined.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(
            F.sum(F.when(_true("completed") & F.col("amount").isNotNull(), F.col("amount"))),
            F.lit(0).cast("decimal(20,2)"),
        ).cast("decimal(20,2)").alias("total_completed"),
    )


def payment_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows and amount totals per transaction date and status label."""
    payments = typed_payments(spark, data_dir)
    labelled = payments.select(
        "transaction_date", flag_label([(f, F.col(f)) for f in PAYMENT_STATUS]).alias("status"), "amount"
    )
    return labelled.groupBy("transaction_date", "status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )


def nurse_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients assigned to each nurse (0 if none)."""
    t = load(spark, data_dir, ["nurse", "patients"])
    per_nurse = (
        t["patients"].filter(F.col("nurse_id").isNotNull())
        .groupBy("nurse_id")
        .agg(F.countDistinct("patient_id").alias("n_patients"))
    )
    nurses = t["nurse"].select("id_nurse").distinct()
    out = nurses.join(per_nurse, nurses["id_nurse"] == per_nurse["nurse_id"], "left")
    return out.select("id_nurse", F.coalesce("n_patients", F.lit(0)).cast("bigint").alias("n_patients"))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff members and nurses per department (0 when none)."""
    t = load(spark, data_dir, ["departments", "staff", "nurse"])
    staff = t["staff"].groupBy("dept_id").agg(F.countDistinct("staff_id").alias("n_staff"))
    nurses = t["nurse"].groupBy(F.col("department_id").alias("dept_id")).agg(F.countDistinct("id_nurse").alias("n_nurses"))
    out = t["departments"].select("dept_id", "department_name").join(staff, "dept_id", "left").join(nurses, "dept_id", "left")
    return out.select(
        "dept_id",
        "department_name",
        F.coalesce("n_staff", F.lit(0)).cast("bigint").alias("n_staff"),
        F.coalesce("n_nurses", F.lit(0)).cast("bigint").alias("n_nurses"),
    )


def doctor_patient_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's linked patients against the patients they actually saw."""
    t = load(spark, data_dir, ["doctors", "patients_doctors", "appointments"])
    linked = (
        t["patients_doctors"].filter(F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull())
        .select("doctor_id", "patient_id")
        .distinct()
    )
    seen = (
        t["appointments"].filter(_true("completed") & F.col("patient_id").isNotNull() & F.col("doctor_id").isNotNull())
        .select("doctor_id", "patient_id")
        .distinct()
    )
    unlinked = seen.join(linked, ["doctor_id", "patient_id"], "left_anti")
    n_linked = linked.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n_linked"))
    n_seen = seen.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n_seen"))
    n_unl = unlinked.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n_seen_unlinked"))
    doctors = t["doctors"].select("doctor_id").distinct()
    out = doctors.join(n_linked, "doctor_id", "left").join(n_seen, "doctor_id", "left").join(n_unl, "doctor_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "doctor_id",
        F.coalesce("n_linked", zero).alias("n_linked"),
        F.coalesce("n_seen", zero).alias("n_seen"),
        F.coalesce("n_seen_unlinked", zero).alias("n_seen_unlinked"),
    )


def unlinked_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient-doctor pairs with appointments but no link row, with their number
    of distinct appointments."""
    t = load(spark, data_dir, ["appointments", "patients_doctors"])
    pairs = (
        t["appointments"].filter(F.col("patient_id").isNotNull() & F.col("doctor_id").isNotNull())
        .groupBy("patient_id", "doctor_id")
        .agg(F.countDistinct("appointment_id").alias("n_appointments"))
    )
    links = t["patients_doctors"].select("patient_id", "doctor_id").distinct()
    return pairs.join(links, ["patient_id", "doctor_id"], "left_anti")


def medication_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescriptions and patients per medication; names compare case- and
    surrounding-space-insensitively, NULL names form one group."""
    rx = load_one(spark, data_dir, "prescriptions")
    return rx.groupBy(norm_label(F.col("medication_name")).alias("medication")).agg(
        F.countDistinct("prescription_id").alias("n_prescriptions"),
        F.countDistinct("patient_id").alias("n_patients"),
    )


def cancellation_rate_by_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each doctor's share of canceled appointments among those with a known
    canceled flag (distinct ids)."""
    appts = load_one(spark, data_dir, "appointments").filter(F.col("doctor_id").isNotNull())
    per_id = appts.groupBy("doctor_id", "appointment_id").agg(
        F.max(F.col("canceled").isNotNull().cast("int")).alias("known"),
        F.max(_true("canceled").cast("int")).alias("canceled"),
    )
    out = per_id.groupBy("doctor_id").agg(
        F.sum("known").cast("bigint").alias("n_appointments"), F.sum("canceled").cast("bigint").alias("n_canceled")
    )
    return out.withColumn(
        "cancel_rate",
        F.when(F.col("n_appointments") > 0, F.col("n_canceled").cast("double") / F.col("n_appointments")),
    )


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the same patient's previous visit, per medical record.

    Exact repeated rows count once.  The previous visit is the latest one
    strictly earlier in (visit_date, medical_record_id) order.  Within one
    patient and day every record after the lowest id has a same-day
    predecessor (0 days); the first record of a day looks back to the
    patient's previous visit day.  The only window runs over one row per
    (patient, day), bounded by the calendar span rather than by the number of
    records, so a patient with a very large share of the records is never
    sorted in one task.
    """
    records = (
        load_one(spark, data_dir, "medical_records")
        .distinct()
        .filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("medical_record_id", "patient_id", "visit_date")
    )
    days = records.groupBy("patient_id", "visit_date").agg(F.min("medical_record_id").alias("__first_id"))
    w = Window.partitionBy("patient_id").orderBy("visit_date")
    days = days.withColumn("__previous_day", F.lag("visit_date").over(w))
    out = records.join(days, ["patient_id", "visit_date"], "inner")
    gap = F.when(
        F.col("medical_record_id") == F.col("__first_id"), F.datediff("visit_date", "__previous_day")
    ).otherwise(F.lit(0))
    return out.select("medical_record_id", "patient_id", "visit_date", gap.cast("int").alias("days_since_previous"))


def completed_without_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed appointments with no medical record for the same patient on the same day."""
    t = load(spark, data_dir, ["appointments", "medical_records"])
    done = (
        t["appointments"].filter(_true("completed") & F.col("patient_id").isNotNull())
        .select("appointment_id", "patient_id", "date")
        .distinct()
    )
    visits = (
        t["medical_records"].filter(F.col("patient_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("patient_id", F.col("visit_date").alias("date"))
        .distinct()
    )
    return done.join(visits, ["patient_id", "date"], "left_anti").select("appointment_id", "patient_id", "date")


def doctors_by_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Doctors per specialization, names compared case- and surrounding-space-insensitively."""
    doctors = load_one(spark, data_dir, "doctors")
    return doctors.groupBy(norm_label(F.col("specialization")).alias("specialization")).agg(
        F.countDistinct("doctor_id").alias("n_doctors")
    )


def department_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointments, visits and patients per department and month, with totals over each and over both.

    A null ``month`` or ``dept_id`` marks a total.  What belongs to doctors of two departments counts in
    each, but once in totals.  Rows without a date, or whose doctors have no known department, do not count.
    """
    t = load(spark, data_dir, ["departments", "appointments", "medical_records"])
    works = load_child(spark, data_dir, "department_doctor").join(t["departments"], "dept_id", "left_semi").select("dept_id", "doctor_id").distinct()
    visits = load_child(spark, data_dir, "medic_doctors").withColumnRenamed("medic_record_id", "medical_record_id").join(t["medical_records"], "medical_record_id")

    def counted(rows: DataFrame, what: str, key: str, day: str) -> DataFrame:
        """A line for the appointment or visit itself and one for its patient."""
        lines = F.array(F.struct(F.lit(what).alias("what"), F.col(key).alias("id")), F.struct(F.lit("patient").alias("what"), F.col("patient_id").alias("id")))
        return rows.where(F.col(day).isNotNull()).join(works, "doctor_id").select("dept_id", F.trunc(day, "month").alias("month"), F.inline(lines))

    lines = counted(t["appointments"], "appointment", "appointment_id", "date").union(counted(visits, "visit", "medical_record_id", "visit_date"))
    # All rows of an id meet in one task, which finds what the id adds to each line of the report.
    lines = lines.repartition(group_partitions(spark, data_dir, "appointments", "medical_records"), "what", "id")
    null = F.lit(None)
    cells = [F.struct(dept.alias("dept_id"), month.cast("date").alias("month")) for dept in (F.col("dept_id"), null.cast("int")) for month in (F.col("month"), null)]
    each = lines.select("what", "id", F.inline(F.array(*cells))).distinct()
    n = lambda what: F.count_if((F.col("what") == what) & F.col("id").isNotNull())
    return each.groupBy("dept_id", "month").agg(n("appointment").alias("n_appointments"), n("visit").alias("n_visits"), n("patient").alias("n_patients"))
