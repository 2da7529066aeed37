"""Jobs that follow a patient across tables: history, double registration, double doses, insurance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions.convert import parse_bit, parse_iso_date
from tablewarden.functions.text import norm_label
from tablewarden.plans.common import load, load_child, load_one, union_all

#: Dated events of a patient: table, id column, date column.
PATIENT_EVENTS = {
    "appointment": ("appointments", "appointment_id", "date"),
    "visit": ("medical_records", "medical_record_id", "visit_date"),
    "prescription": ("prescriptions", "prescription_id", "date_prescribed"),
    "review": ("reviews", "review_id", "date_submitted"),
}


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's appointments, visits, prescriptions, payments and reviews as one numbered history.

    Undated events come last.  Repeated rows count once; a payment belongs to every payer it has.
    """
    parts = []
    for kind, (table, key, date) in PATIENT_EVENTS.items():
        rows = load_one(spark, data_dir, table)
        parts.append(rows.select("patient_id", F.col(date).alias("event_date"), F.lit(kind).alias("kind"), F.col(key).alias("event_id")))
    t = load(spark, data_dir, ["payment_methods", "patient_payment"])
    paid = t["payment_methods"].select("payment_id", parse_iso_date(F.col("transaction_date")).alias("event_date")).distinct()
    payers = t["patient_payment"].select("payment_id", "patient_id").distinct()
    parts.append(payers.join(paid, "payment_id").select("patient_id", "event_date", F.lit("payment").alias("kind"), F.col("payment_id").alias("event_id")))
    events = union_all(parts).where(F.col("patient_id").isNotNull()).distinct()
    order = Window.partitionBy("patient_id").orderBy(F.col("event_date").asc_nulls_last(), "kind", "event_id")
    return events.select("patient_id", F.row_number().over(order).alias("position"), "event_date", "kind", "event_id")


def reregistered_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly registered patients who are on file under another id: same names and birth date."""
    person = [norm_label(F.col("first_name")).alias("first"), norm_label(F.col("last_name")).alias("last"), "dob"]
    changes = spark.read.parquet(f"{data_dir}/changes.parquet")
    new = changes.where((F.col("table_name") == "patients") & F.col("patient_id").isNotNull())
    new = new.select(F.col("patient_id").alias("new_patient_id"), *person).distinct()
    stored = load_one(spark, data_dir, "patients").select("patient_id", *person).distinct()
    return new.join(stored, ["first", "last", "dob"]).where("new_patient_id <> patient_id").select("new_patient_id", "patient_id").distinct()


def overlapping_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of prescriptions that give a patient the same medication on the same days.

    Prescriptions meet only in the month in which the later one of a pair starts, so those that lie
    apart in time are never compared.
    """
    rows = load_one(spark, data_dir, "prescriptions").select(
        "patient_id", norm_label(F.col("medication_name")).alias("medication"), F.col("prescription_id").alias("id"),
        F.col("date_prescribed").alias("start"), F.date_sub("expiry_date", 1).alias("last"),
    )
    rows = rows.where("patient_id is not null and medication is not null and start <= last").distinct()
    # No pair starts after the latest start, which keeps open-ended expiry dates from giving endless months.
    latest = rows.agg(F.max("start")).first()[0]
    month = lambda day: F.trunc(day, "month")
    months = F.sequence(month(F.col("start")), month(F.least("last", F.lit(latest).cast("date"))), F.expr("interval 1 month"))
    rows = rows.withColumn("month", F.explode(months))
    keys = ["patient_id", "medication", "month"]
    one, two = (rows.select(*keys, F.struct("id", "start", "last").alias(side)) for side in ("a", "b"))
    begins, ends = F.greatest("a.start", "b.start"), F.least("a.last", "b.last")
    met = one.join(two, keys).where((F.col("a.id") < F.col("b.id")) & (begins <= ends) & (F.col("month") == month(begins)))
    days = F.datediff(ends, begins) + 1
    return met.groupBy("patient_id", "medication", F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id")).agg(F.max(days).alias("overlap_days"))


def uninsured_insurance_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments marked as paid by insurance whose payer has no known insurer."""
    t = load(spark, data_dir, ["payment_methods", "patient_payment", "insurance_providers"])
    claimed = t["payment_methods"].where(parse_bit(F.col("insurance"))).select("payment_id")
    insured = load_child(spark, data_dir, "insurance_providers_patient").join(t["insurance_providers"], "provider_id", "left_semi")
    payers = t["patient_payment"].where("patient_id is not null").select("payment_id", "patient_id").distinct()
    uninsured = payers.join(claimed, "payment_id", "left_semi").join(insured, "patient_id", "left_anti")
    return uninsured.select("payment_id", "patient_id")
