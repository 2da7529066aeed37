"""What keeps a task's memory and the shuffled data in bounds as tables grow."""

import contextlib
import io

import pytest

from tablewarden.hospital import DEFAULT_AS_OF, HOSPITAL
from tablewarden.operators import validate
from tablewarden.operators.validate import flag_rows, stored_keys
from tablewarden.plans import checks, common, load, profile, reports


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("job", [checks.check_primary_keys, reports.doctor_daily_load, reports.department_activity_report])
def test_nearly_unique_groups_get_more_tasks_with_more_data(spark, small_dir, monkeypatch, job):
    once = sorted(map(str, job(spark, small_dir).collect()))
    monkeypatch.setattr(common, "GROUP_BYTES", 500)
    n = common.group_partitions(spark, small_dir, *["appointments", "medical_records"][: 2 if job is reports.department_activity_report else 1])
    assert n > 20
    found = job(spark, small_dir)
    assert f", {n}), REPARTITION_BY_NUM" in plan(found)
    assert sorted(map(str, found.collect())) == once


def test_distinct_patients_need_no_full_sketch_for_each_doctor(spark, tmp_path):
    rows = [(k, None, None, p, d, None, None, None) for k, (d, p) in enumerate([(1, 5), (1, 5), (1, 6), (2, None), (None, 7)])]
    spark.createDataFrame(rows, HOSPITAL["appointments"].struct(stored=True)).write.parquet(f"{tmp_path}/appointments.parquet")
    found = profile.approx_distinct_patients_per_doctor(spark, str(tmp_path))
    assert "approx_count_distinct" not in plan(found)
    assert sorted((r.doctor_id, r.n_rows, round(r.approx_patients)) for r in found.collect()) == [(1, 3, 2), (2, 1, 0)]


@pytest.mark.parametrize("limit, joins", [(10, True), (0, False)])
def test_rows_stay_in_place_while_broken_keys_are_few(spark, monkeypatch, limit, joins):
    monkeypatch.setattr(validate, "SENT_KEYS", limit)
    links = spark.createDataFrame([(1, 1), (1, 1), (2, 9), (3, 1)], "patient_id long, doctor_id long")
    parents = {"patients": spark.createDataFrame([(1,), (2,)], "patient_id long"), "doctors": spark.createDataFrame([(1,)], "doctor_id long")}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = flag_rows(HOSPITAL["patients_doctors"], links, parents, DEFAULT_AS_OF, keep=stored_keys)
        assert ("Exchange hashpartitioning" not in plan(found)) == joins
        broken = sorted((r.patient_id, r.doctor_id, *r.violations) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    twice = (1, 1, "pk_patients_doctors")
    assert broken == [twice, twice, (2, 9, "fk_patients_doctors_doctor_id"), (3, 1, "fk_patients_doctors_patient_id")]


def test_accepted_rows_stay_in_place_however_many_keys_are_rejected(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(load, "write_table", lambda df, path, table: seen.append((plan(df), sorted((r.patient_id, r.doctor_id) for r in df.collect()))))
    links = spark.createDataFrame([(1, 1), (1, 1), (2, 9), (3, 1), (2, 1), (None, 1)], "patient_id long, doctor_id long")
    parents = {"patients": spark.createDataFrame([(1,), (2,)], "patient_id long"), "doctors": spark.createDataFrame([(1,)], "doctor_id long")}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = load._write_checked(links, "patients_doctors", parents, DEFAULT_AS_OF, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    (how, accepted), = seen
    assert accepted == [(2, 1)] and counts["accepted"] == 1
    assert "Exchange hashpartitioning" not in how
