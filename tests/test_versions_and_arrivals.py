"""Versions that switch together, erasure along foreign keys, and arrivals, on rows written by hand."""

import datetime
import shutil

import pytest

from tablewarden.hospital import HOSPITAL
from tablewarden.operators.erasure import erase_rows
from tablewarden.plans.arrivals import add_arrivals, nightly_changes
from tablewarden.plans.changes import staff_phone_swap_update
from tablewarden.plans.removals import insurer_removal, patient_erasure
from tablewarden.session import scratch_dir
from tablewarden.sources.files import create_text
from tablewarden.sources.snapshots import ConflictingVersion, IncompleteSnapshot, SnapshotStore

DAY = datetime.date(1980, 5, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, HOSPITAL[name].struct(stored=True))


@pytest.fixture
def store(spark):
    return SnapshotStore(spark, scratch_dir(spark, "versions").replace("file:", ""))


def values(df):
    return sorted(tuple(r) for r in df.collect())


def test_readers_see_only_whole_versions(spark, store):
    numbers = lambda *n: spark.createDataFrame([(k,) for k in n], "n int")
    assert store.current() is None
    first = store.publish({"a": store.stage("a", numbers(1)), "b": store.stage("b", numbers(2))})
    next_a = store.stage("a", numbers(3))
    assert values(store.read("a")) == [(1,)]  # staged, not published
    second = store.publish({"a": next_a}, after=first)
    assert (values(store.read("a")), values(store.read("b"))) == ([(3,)], [(2,)])
    assert values(store.read("a", first)) == [(1,)]
    with pytest.raises(ConflictingVersion):
        store.publish({"b": store.stage("b", numbers(9))}, after=first)
    # A version file that was cut off while it was written was never published.
    create_text(spark, f"{store.root}/versions/{second.number + 1:010d}.json", '{"a": {"fol')
    assert store.current() == second
    third = store.publish({"b": store.stage("b", numbers(4))}, after=second)
    assert (third.number, values(store.read("a")), values(store.read("b"))) == (second.number + 2, [(3,)], [(4,)])
    with pytest.raises(KeyError):
        store.read("c")


def test_a_half_copied_folder_is_never_read(spark, store):
    store.publish({"a": store.stage("a", spark.range(100).repartition(4))})
    copy = f"{store.root}-copy"
    shutil.copytree(store.root, copy, ignore=lambda folder, names: [n for n in names if n.startswith("part-00002")])
    with pytest.raises(IncompleteSnapshot):
        SnapshotStore(spark, copy).read("a")


def test_erasure_keeps_children_whose_parent_id_remains(spark):
    tables = {
        "patients": table(spark, "patients", [(k, "A", "B", DAY, "Male", None, None) for k in (1, 1, 2)]),
        "medical_records": table(spark, "medical_records", [(10, 1, DAY, None, None), (11, 1, DAY, None, None), (11, 2, DAY, None, None), (12, 2, DAY, None, None), (None, 1, DAY, None, None)]),
        "medic_doctors": table(spark, "medic_doctors", [(10, 7), (11, 7), (12, 7), (99, 7), (None, 7)]),
        "prescriptions": table(spark, "prescriptions", [(20, 7, 2, DAY, "x", DAY, None, None), (21, 7, None, DAY, "x", DAY, None, None)]),
        "prescriptions_patient": table(spark, "prescriptions_patient", [(20, 1), (20, 2), (21, 2)]),
        "departments": spark.createDataFrame([(1, "x")], HOSPITAL["departments"].struct()),
    }
    marked = erase_rows(HOSPITAL, tables, "patients", spark.createDataFrame([(1,), (1,), (None,), (5,)], "patient_id long"))
    assert list(marked)[-1] == "patients" and "departments" not in marked
    assert list(marked).index("medic_doctors") < list(marked).index("medical_records")
    left = {name: sorted((tuple(r)[:2] for r in df.where("not erased").collect()), key=str) for name, df in marked.items()}
    assert left["medical_records"] == [(11, 2), (12, 2)]
    assert left["medic_doctors"] == [(11, 7), (12, 7), (99, 7), (None, 7)]
    assert left["prescriptions_patient"] == [(20, 2), (21, 2)]
    assert [r[0] for r in left["patients"]] == [2]


def test_no_table_names_an_erased_patient(spark, small_dir):
    out = scratch_dir(spark, "erasure-test").replace("file:", "")
    report = {r.table_name: r for r in patient_erasure(spark, small_dir, out).collect()}
    old = spark.read.parquet(f"{small_dir}/patients.parquet").where("dob < date '1935-01-01'").select("patient_id")
    store = SnapshotStore(spark, out)
    assert len(report) == 12 and report["patients"].n_deleted > 0
    for name in report:
        rows = store.read(name)
        assert rows.count() == report[name].n_kept
        if "patient_id" in rows.columns:
            assert rows.join(old, "patient_id", "left_semi").isEmpty()


def test_arrivals_may_name_parents_that_arrive_with_them(spark, store, tmp_path):
    doctor = lambda k, phone, mail: (k, "A", "B", "x", phone, mail)
    patient = lambda k, name="A": (k, name, "B", DAY, "Male", None, None)
    stored = {
        "staff": table(spark, "staff", [(1, "S", False, True, False, "55", None)]),
        "doctors": table(spark, "doctors", [doctor(1, 100, "a@x")]),
        "patients": table(spark, "patients", [patient(1)]),
        "appointments": table(spark, "appointments", [(1, "10:00", DAY, 1, 1, True, False, False)]),
        "departments": spark.createDataFrame([(1, "x")], HOSPITAL["departments"].struct()),
        "nurse": table(spark, "nurse", []),
    }
    columns = "table_name string, staff_id long, staff_name string, admin boolean, phone_number string, dept_id int, doctor_id long, first_name string, last_name string, specialization string, doctor_phone_number long, email string, patient_id long, dob date, gender string, address string, nurse_id long, appointment_id long, time string, date date, confirmed boolean, completed boolean, canceled boolean"
    names = [c.split()[0] for c in columns.split(", ")]
    row = lambda **v: tuple(v.get(n) for n in names)
    new_doctor = {"table_name": "doctors", "first_name": "A", "last_name": "B", "specialization": "x"}
    new_patient = {"table_name": "patients", "last_name": "B", "dob": DAY, "gender": "male"}
    new_visit = {"table_name": "appointments", "time": "9:30", "date": DAY}
    changes = spark.createDataFrame([
        row(table_name="staff", staff_id=2, staff_name="T", admin=True, phone_number="55 "),  # a stored phone
        row(table_name="staff", staff_id=3, staff_name="U", admin=True, phone_number="56", dept_id=1),
        row(**new_doctor, doctor_id=2, doctor_phone_number=200, email="b@x"),
        row(**new_doctor, doctor_id=3, doctor_phone_number=300, email="A@X"),  # a stored email
        row(**new_patient, patient_id=2, first_name="N"),
        row(**new_patient, patient_id=3),  # no first name
        row(**new_visit, appointment_id=2, patient_id=2, doctor_id=2),
        row(**new_visit, appointment_id=3, patient_id=3, doctor_id=3),
        row(**new_visit, appointment_id=1),
        row(**new_visit),  # no key: ignored
    ], columns)
    folders, counts = add_arrivals(spark, stored, changes, store, f"{tmp_path}/quarantine")
    assert counts == {
        "staff": {"accepted": 1, "uq_staff_phone_number": 1},
        "doctors": {"accepted": 1, "uq_doctors_email": 1},
        "patients": {"accepted": 1, "nn_patients_first_name": 1},
        "appointments": {"accepted": 1, "pk_appointments": 1, "fk_appointments_patient_id": 1, "fk_appointments_doctor_id": 1},
    }
    store.publish(folders)
    assert sorted(tuple(r)[:2] for r in store.read("appointments").collect()) == [(1, "10:00"), (2, "9:30")]
    assert [tuple(r)[2:5] for r in store.read("staff").where("staff_id = 3").collect()] == [(False, True, False)]
    assert spark.read.parquet(f"{tmp_path}/quarantine/doctors").columns == ["table_name", "row_key", "rules"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_night_changes_all_tables_together(spark, data_root, folder, store):
    """The night's counts equal a comparison of the tables before and after it."""
    data_dir = f"{data_root}/{folder}"
    report = {r.table_name: r for r in nightly_changes(spark, data_dir, store.root).collect()}
    night = store.current()
    assert set(night.tables) == set(report) == {"staff", "doctors", "patients", "appointments", "insurance_providers"}
    for name, row in report.items():
        key = HOSPITAL[name].primary_key[0]
        old, new = spark.read.parquet(f"{data_dir}/{name}.parquet"), store.read(name)
        lost, gained = old.exceptAll(new), new.exceptAll(old)
        updated = lost.join(new, key, "left_semi").count()
        assert (row.n_before, row.n_after) == (old.count(), new.count())
        assert (row.n_updated, row.n_deleted, row.n_inserted) == (updated, lost.count() - updated, gained.count() - updated)
    phones = staff_phone_swap_update(spark, data_dir)
    assert phones.exceptAll(store.read("staff")).isEmpty()
    assert insurer_removal(spark, data_dir).exceptAll(store.read("insurance_providers")).isEmpty()
    again = nightly_changes(spark, data_dir, store.root)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in report.values()} and store.current().number == night.number + 1
