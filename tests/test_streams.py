"""Streams on hand-built rows: several files at once, a stop between micro-batches, and what they turn away."""

import datetime

import pytest

from tablewarden.hospital import HOSPITAL
from tablewarden.session import scratch_dir
from tablewarden.streaming import jobs
from tablewarden.streaming.change_feed import contradictions, current_rows, follow_changes
from tablewarden.streaming.late_parents import admit_with_parents

DAY = datetime.date(2025, 1, 2)


def appointment(key, patient=1, doctor=1, time="09:30:00", flags=(True, False, False)):
    return (key, time, DAY, patient, doctor, *flags)


def arrive(spark, folder, name, rows):
    """Each row in a file of its own."""
    frame = spark.createDataFrame(rows, HOSPITAL[name].struct(stored=True))
    frame.repartition(len(rows)).write.mode("append").parquet(folder)


def test_audit_stopped_between_batches_counts_and_lists_every_violation(spark):
    work = scratch_dir(spark, "audit-stream")
    patients, doctors = spark.createDataFrame([(1,)], "patient_id bigint"), spark.createDataFrame([(1,)], "doctor_id bigint")

    def run():
        out = jobs.appointment_stream_audit(spark, f"{work}/in", patients, doctors, f"{work}/checkpoint", f"{work}/out")
        return {r.rule: r.n_violations for r in out.collect()}

    arrive(spark, f"{work}/in", "appointments", [appointment(1), appointment(2, patient=9), appointment(3, flags=(True, True, False))])
    assert run() == {"fk_appointments_patient_id": 1, "chk_status": 1}
    assert run() == {"fk_appointments_patient_id": 1, "chk_status": 1}
    arrive(spark, f"{work}/in", "appointments", [appointment(1), appointment(4, time="noon"), appointment(5, patient=9, doctor=9)])
    assert run() == {"fk_appointments_patient_id": 2, "fk_appointments_doctor_id": 1, "chk_status": 1, "type_appointments_time": 1, "pk_appointments": 2}
    assert {tuple(r) for r in jobs.audit_quarantine(spark, f"{work}/out").collect()} == {
        (1, "pk_appointments"), (2, "fk_appointments_patient_id"), (3, "chk_status"), (4, "type_appointments_time"),
        (5, "fk_appointments_patient_id"), (5, "fk_appointments_doctor_id"),
    }


def payment(key, amount="10.00", card="1234567812345678"):
    """A payment with a card number that is made up for the test."""
    return (key, card, "2025-01-02", amount, "0", "0", "1", "0", "0")


def test_payments_keep_single_clean_rows_and_no_rejected_card(spark):
    work = scratch_dir(spark, "payment-stream")

    def run():
        out = jobs.payment_stream_ingest(spark, f"{work}/in", f"{work}/checkpoint", f"{work}/out")
        return sorted(r.payment_id for r in out.collect())

    arrive(spark, f"{work}/in", "payment_methods", [payment(1), payment(2), payment(3, amount="0")])
    assert run() == [1, 2]
    arrive(spark, f"{work}/in", "payment_methods", [payment(2), payment(4)])
    assert run() == [1, 4]
    turned_away = jobs.payment_quarantine(spark, f"{work}/out")
    assert turned_away.columns == ["payment_id", "rule"]
    found = {r.payment_id: r.rule for r in turned_away.collect()}
    assert set(found) == {2, 3} and found[2] == "pk_payment_methods"
    assert "credit_card" not in spark.read.parquet(f"{work}/out/rejected").columns


@pytest.mark.parametrize("order", [("appointments", "patients", "doctors"), ("doctors", "appointments", "patients"), ("patients", "doctors", "appointments")])
def test_appointments_wait_for_parents_in_any_order(spark, order):
    work = scratch_dir(spark, "late-parents")
    patient = lambda k: (k, "A", "B", DAY, "Male", None, None)
    doctor = lambda k: (k, "A", "B", "x", k, "a@x")
    arrivals = {
        "appointments": [appointment(1), appointment(1), appointment(2, patient=2), appointment(3, patient=None, doctor=9), appointment(4, 8, 9), appointment(5, None, None)],
        "patients": [patient(1), patient(2), patient(2)],
        "doctors": [doctor(1), doctor(1)],
    }
    for name in arrivals:
        spark.createDataFrame([], HOSPITAL[name].struct(stored=True)).write.parquet(f"{work}/{name}")

    def run():
        source = lambda name: jobs.table_stream(spark, f"{work}/{name}", name)
        rows = source("appointments").select("appointment_id", "patient_id", "doctor_id")
        found = admit_with_parents(HOSPITAL["appointments"], rows, {n: source(n) for n in ("patients", "doctors")}, f"{work}/checkpoint", f"{work}/out")
        return sorted((r.appointment_id, r.waiting_for) for r in found.collect())

    for name in order:
        arrive(spark, f"{work}/{name}", name, arrivals[name])
        found = run()
        if order[0] == "appointments" and name == "appointments":
            assert found[:2] == [(1, ["doctor_id", "patient_id"])] * 2 and found[-1] == (5, [])
    assert found == [(1, []), (1, []), (2, []), (3, ["doctor_id"]), (4, ["doctor_id", "patient_id"]), (5, [])]
    assert run() == found


def test_highest_number_decides_whatever_arrives_last(spark):
    work = scratch_dir(spark, "feed")
    schema = "k long, n long, removed boolean, a string, b int"
    spark.createDataFrame([], schema).write.parquet(f"{work}/in")

    def run(*rows):
        spark.createDataFrame(rows, schema).repartition(len(rows)).write.mode("append").parquet(f"{work}/in")
        stream = jobs.file_stream(spark, f"{work}/in", spark.read.parquet(f"{work}/in").schema)
        follow_changes(stream, "k", "n", ["a", "b"], f"{work}/checkpoint", f"{work}/out")
        return sorted(tuple(r) for r in current_rows(spark, f"{work}/out", "k", "k long, a string, b int").collect())

    assert run((1, 5, False, "new", 1), (2, 1, False, "x", None), (3, 4, True, None, None)) == [(1, "new", 1), (2, "x", None)]
    late = [(1, 2, False, "old", 2), (1, 5, False, "new", 1), (2, 2, True, "y", 3), (3, 3, False, "z", 3)]
    assert run(*late) == [(1, "new", 1)]  # older changes and repeats have no effect, also on a removed row
    assert run((2, 3, False, None, 7), (1, 5, False, None, 1), (4, 1, True, "a", 1), (4, 1, True, "b", 2)) == [(2, None, 7)]
    assert [r.k for r in contradictions(spark, f"{work}/out", "k").collect()] == [1]
    assert run((1, 6, False, "newest", 0)) == [(1, "newest", 0), (2, None, 7)]
