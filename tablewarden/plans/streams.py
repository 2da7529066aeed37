"""Streaming jobs over a dataset folder: each table's file(s) are the stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.hospital import HOSPITAL
from tablewarden.plans.common import load
from tablewarden.session import scratch_dir
from tablewarden.streaming import jobs
from tablewarden.streaming.late_parents import admit_with_parents


def appointment_stream_audit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the appointments files through the audit; final counts equal the batch audit."""
    work = work_dir or scratch_dir(spark, "appointment-stream")
    parents = load(spark, data_dir, ["patients", "doctors"])
    return jobs.appointment_stream_audit(
        spark, f"{data_dir}/appointments.parquet", parents["patients"], parents["doctors"], f"{work}/checkpoint",
        f"{work}/out",
    )


def payment_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the raw payment export into the typed, validated payments table."""
    work = work_dir or scratch_dir(spark, "payment-stream")
    return jobs.payment_stream_ingest(
        spark, f"{data_dir}/payment_methods.parquet", f"{work}/checkpoint", f"{work}/out"
    )


def visit_counts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream medical records into visit counts per month and diagnosis, late rows included."""
    work = work_dir or scratch_dir(spark, "visit-stream")
    return jobs.visit_counts_stream(spark, f"{data_dir}/medical_records.parquet", f"{work}/checkpoint", f"{work}/out")


def late_parent_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Admit streamed appointments once their patient and doctor have arrived; the others wait and say for whom."""
    work = work_dir or scratch_dir(spark, "late-parents")
    source = lambda name: jobs.table_stream(spark, f"{data_dir}/{name}.parquet", name)
    rows = source("appointments").select("appointment_id", "patient_id", "doctor_id")
    parents = {name: source(name) for name in ("patients", "doctors")}
    return admit_with_parents(HOSPITAL["appointments"], rows, parents, f"{work}/checkpoint", f"{work}/out")
