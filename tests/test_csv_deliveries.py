"""CSV folders whose files list their columns in different orders.  All values are made up for the tests."""

import pytest

from tablewarden.hospital import HOSPITAL
from tablewarden.session import scratch_dir
from tablewarden.sources.tables import WHOLE_CSV, WHOLE_CSV_OUTPUT, SchemaMismatch, read_table


def write(rows, out, **options):
    rows.coalesce(1).write.mode("append").option("header", True).options(**options).csv(out)


def test_columns_follow_each_files_header(spark):
    out = scratch_dir(spark, "csv-orders")
    write(spark.createDataFrame([("1", "555")], "patient_id string, phone_number string"), out)
    write(spark.createDataFrame([("777", "2")], "PHONE_NUMBER string, Patient_id string"), out)
    found = read_table(spark, out, HOSPITAL["patient_phone"], fmt="csv")
    assert sorted(tuple(r) for r in found.collect()) == [("1", "555"), ("2", "777")]


def test_files_with_different_columns_are_refused(spark):
    out = scratch_dir(spark, "csv-columns")
    write(spark.createDataFrame([("1", "555")], "patient_id string, phone_number string"), out)
    write(spark.createDataFrame([("2",)], "patient_id string"), out)
    with pytest.raises(SchemaMismatch):
        read_table(spark, out, HOSPITAL["patient_phone"], fmt="csv")


def test_whole_texts_survive(spark):
    texts = [None, "", " a ", "a,b", 'a"b', "a\\", 'a\\"b', "a\nb", "a\r\nb", "\r", "é😀", '"', ",", "\\N", " ", "﻿x"]
    rows = spark.createDataFrame([(str(k), None, None, text, text) for k, text in enumerate(texts)], "medical_record_id string, patient_id string, visit_date string, symptoms string, diagnosis string")
    out = scratch_dir(spark, "csv-texts")
    write(rows.where("medical_record_id < 8"), out, **WHOLE_CSV_OUTPUT)
    write(rows.where("medical_record_id >= 8").select("diagnosis", "patient_id", "visit_date", "symptoms", "medical_record_id"), out, **WHOLE_CSV_OUTPUT)
    found = {int(r.medical_record_id): (r.symptoms, r.diagnosis) for r in read_table(spark, out, HOSPITAL["medical_records"], fmt="csv", options=WHOLE_CSV).collect()}
    assert found == {k: (text, text) for k, text in enumerate(texts)}


def test_one_job_checks_many_files(spark):
    out = scratch_dir(spark, "many-files")
    spark.range(300).selectExpr("cast(id as int) dept_id", "'x' department_name").repartition(150).write.parquet(out)
    spark.sparkContext.setJobGroup("check", "")
    try:
        assert read_table(spark, out, HOSPITAL["departments"]).count() == 300
        tracker = spark.sparkContext.statusTracker()
        assert len(tracker.getJobIdsForGroup("check")) <= 6  # the check, and the count; adaptive execution splits both
    finally:
        spark.sparkContext._jsc.sc().clearJobGroup()
