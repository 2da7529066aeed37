"""Relationship reads and flag labels over the hospital export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.text import norm_key
from tablewarden.operators.relations import (
    collect_values,
    decode_flags,
    join_bridge,
    join_extension,
    join_parent,
)
from tablewarden.plans.common import load, load_child, load_one, typed_payments

APPOINTMENT_STATUS = ("confirmed", "completed", "canceled")
PAYMENT_STATUS = ("pending", "failed", "completed")
PAYMENT_CHANNEL = ("cash", "insurance")
STAFF_ROLES = ("accountant", "admin", "receptionist")


def appointments_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each appointment with its patient's and doctor's details, keeping
    appointments whose patient or doctor is missing."""
    t = load(spark, data_dir, ["appointments", "patients", "doctors"])
    out = t["appointments"].select("appointment_id", "date", "time", "patient_id", "doctor_id")
    out = join_parent(
        out, t["patients"], "patient_id", "patient_id",
        {"first_name": "patient_first_name", "last_name": "patient_last_name"},
    )
    out = join_parent(
        out, t["doctors"], "doctor_id", "doctor_id",
        {"first_name": "doctor_first_name", "last_name": "doctor_last_name", "specialization": "doctor_specialization"},
    )
    return out


def patients_with_nurse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient with their nurse, keeping patients with no or an unknown nurse."""
    t = load(spark, data_dir, ["patients", "nurse"])
    out = t["patients"].select("patient_id", "last_name", "nurse_id")
    return join_parent(
        out, t["nurse"], "nurse_id", "id_nurse", {"name_nurse": "nurse_name", "department_id": "nurse_department_id"}
    )


def staff_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staff member with their department name, keeping staff without one."""
    t = load(spark, data_dir, ["staff", "departments"])
    out = t["staff"].select("staff_id", "staff_name", "dept_id")
    return join_parent(out, t["departments"], "dept_id", "dept_id", {"department_name": "department_name"})


def nurses_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each nurse with their department name."""
    t = load(spark, data_dir, ["nurse", "departments"])
    out = t["nurse"].select("id_nurse", "name_nurse", "department_id")
    return join_parent(out, t["departments"], "department_id", "dept_id", {"department_name": "department_name"})


def prescriptions_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prescription with prescriber and patient names, keeping missing references."""
    t = load(spark, data_dir, ["prescriptions", "doctors", "patients"])
    out = t["prescriptions"].select("prescription_id", "doctor_id", "patient_id", "medication_name", "date_prescribed")
    out = join_parent(out, t["doctors"], "doctor_id", "doctor_id", {"last_name": "doctor_last_name"})
    return join_parent(out, t["patients"], "patient_id", "patient_id", {"last_name": "patient_last_name"})


def medical_records_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each medical record with the patient's name and birth date, keeping
    records of unknown patients."""
    t = load(spark, data_dir, ["medical_records", "patients"])
    out = t["medical_records"].select("medical_record_id", "patient_id", "visit_date", "diagnosis")
    return join_parent(
        out, t["patients"], "patient_id", "patient_id", {"last_name": "patient_last_name", "dob": "patient_dob"}
    )


def patient_doctor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient-doctor many-to-many link resolved into named pairs."""
    t = load(spark, data_dir, ["patients_doctors", "patients", "doctors"])
    return join_bridge(
        t["patients"],
        t["patients_doctors"].select("patient_id", "doctor_id"),
        t["doctors"],
        ("patient_id", "patient_id"),
        ("doctor_id", "doctor_id"),
        {"last_name": "patient_last_name"},
        {"last_name": "doctor_last_name", "specialization": "doctor_specialization"},
    ).select("patient_id", "doctor_id", "patient_last_name", "doctor_last_name", "doctor_specialization")


def payments_with_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its paying patient, keeping payments without a payer."""
    payments = typed_payments(spark, data_dir).select("payment_id", "transaction_date", "amount", "completed")
    payers = load_one(spark, data_dir, "patient_payment")
    return join_extension(payments, payers, "payment_id", ["patient_id"])


def patient_phone_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient with their phone numbers as stored, sorted, repeats kept."""
    t = load(spark, data_dir, ["patients", "patient_phone"])
    owners = t["patients"].select("patient_id").distinct()
    return collect_values(owners, "patient_id", t["patient_phone"], "patient_id", "phone_number", "phones")


def appointment_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status label per appointment row from its three status flags."""
    df = load_one(spark, data_dir, "appointments")
    return decode_flags(df, APPOINTMENT_STATUS, "status").select("appointment_id", "status")


def payment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A status label and a channel label per payment row; card payments have
    channel ``none`` because they carry no flag of their own."""
    df = decode_flags(typed_payments(spark, data_dir), PAYMENT_STATUS, "status")
    return decode_flags(df, PAYMENT_CHANNEL, "channel").select("payment_id", "status", "channel")


def staff_role_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One role label per staff row from its three role flags."""
    df = load_one(spark, data_dir, "staff")
    return decode_flags(df, STAFF_ROLES, "role").select("staff_id", "role")


def location_lists(departments: DataFrame, locations: DataFrame) -> DataFrame:
    """Each department with its distinct locations (compared case- and
    trailing-space-insensitively), sorted by code point."""
    owners = departments.select("dept_id", "department_name")
    return collect_values(
        owners, "dept_id", locations, "dept_id", "location", "locations", distinct_by=norm_key(F.col("location"))
    )


def comment_lists(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Each review with its distinct comments, sorted by code point."""
    owners = reviews.select("review_id").distinct()
    distinct_comments = comments.select("review_id", "comment").distinct()
    return collect_values(owners, "review_id", distinct_comments, "review_id", "comment", "comments")


def insurer_links(patients: DataFrame, links: DataFrame, insurers: DataFrame) -> DataFrame:
    """The patient-insurer link resolved into named pairs (distinct links)."""
    return join_bridge(
        patients,
        links.select("patient_id", "provider_id").distinct(),
        insurers,
        ("patient_id", "patient_id"),
        ("provider_id", "provider_id"),
        {"last_name": "patient_last_name"},
        {"provider_name": "provider_name"},
    ).select("patient_id", "provider_id", "provider_name", "patient_last_name")


def record_doctor_pairs(records: DataFrame, links: DataFrame, doctors: DataFrame) -> DataFrame:
    """The medical-record-to-doctor link resolved, one row per distinct link
    whose record and doctor both exist."""
    return join_bridge(
        records,
        links.select("medic_record_id", "doctor_id").distinct(),
        doctors,
        ("medic_record_id", "medical_record_id"),
        ("doctor_id", "doctor_id"),
        {"visit_date": "visit_date"},
        {"last_name": "doctor_last_name"},
    ).select(F.col("medic_record_id").alias("medical_record_id"), "doctor_id", "visit_date", "doctor_last_name")


def doctor_roster(departments: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct doctors linked to each department (0 if none)."""
    counts = (
        links.filter(F.col("dept_id").isNotNull() & F.col("doctor_id").isNotNull())
        .groupBy("dept_id")
        .agg(F.countDistinct("doctor_id").alias("n_doctors"))
    )
    out = join_parent(departments.select("dept_id", "department_name"), counts, "dept_id", "dept_id",
                      {"n_doctors": "n_doctors"})
    return out.withColumn("n_doctors", F.coalesce(F.col("n_doctors"), F.lit(0)).cast("bigint"))


def prescription_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prescription-patient link resolved into named pairs, and whether the prescription names that patient itself."""
    t = load(spark, data_dir, ["prescriptions", "patients"])
    links = load_child(spark, data_dir, "prescriptions_patient")
    prescriptions = t["prescriptions"].select("prescription_id", "medication_name", F.col("patient_id").alias("named_patient"))
    patients = t["patients"].select("patient_id", F.col("last_name").alias("patient_last_name"))
    return links.join(prescriptions, "prescription_id").join(patients, "patient_id").select(
        "prescription_id", "patient_id", "medication_name", "patient_last_name", (F.col("named_patient") == F.col("patient_id")).alias("same_patient")
    )
