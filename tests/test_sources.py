"""CSV, JSON and Parquet round trips through the declared-schema readers and writers."""

import pytest
from pyspark.sql import functions as F

from tablewarden.hospital import HOSPITAL
from tablewarden.operators.validate import validate
from tablewarden.session import scratch_dir
from tablewarden.sources import apply_defaults, coerce_types, read_table, write_table
from tablewarden.sources.tables import SchemaMismatch


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip_keeps_values_and_types(spark, small_dir, fmt):
    table = HOSPITAL["appointments"]
    original = spark.read.parquet(f"{small_dir}/appointments.parquet")
    out = scratch_dir(spark, f"roundtrip-{fmt}")
    if fmt == "csv":
        original.write.option("header", True).csv(out)
    elif fmt == "json":
        original.write.json(out)
    else:
        write_table(original, out, table)
    back = coerce_types(read_table(spark, out, table, fmt=fmt), table)
    typed = back.select(*[F.col(c.name).cast(c.stored_type) for c in table.columns if c.name != "time"],
                        F.col("failed_columns"))
    expected = original.select(*[c.name for c in table.columns if c.name != "time"])
    assert typed.drop("failed_columns").exceptAll(expected).count() == 0
    assert expected.exceptAll(typed.drop("failed_columns")).count() == 0
    # Time text is normalised; only invalid text may fail, never a typed column.
    failed = back.select(F.explode("failed_columns").alias("c")).distinct().collect()
    assert {r.c for r in failed} <= {"time"}


def test_csv_with_omitted_columns_gets_defaults(spark):
    out = scratch_dir(spark, "omitted")
    rows = spark.createDataFrame([("1", "Ann", "1", "555", "3")], "staff_id string, staff_name string, "
                                 "admin string, phone_number string, dept_id string")
    rows.write.option("header", True).csv(out)
    table = HOSPITAL["staff"]
    staff = coerce_types(apply_defaults(read_table(spark, out, table, fmt="csv"), table), table)
    row = staff.collect()[0]
    assert (row.accountant, row.admin, row.receptionist, row.dept_id) == (False, True, False, 3)
    assert row.failed_columns == []


def test_strict_csv_rejects_undeclared_columns(spark):
    out = scratch_dir(spark, "undeclared")
    spark.createDataFrame([("1", "x")], "dept_id string, colour string").write.option("header", True).csv(out)
    with pytest.raises(SchemaMismatch):
        read_table(spark, out, HOSPITAL["departments"], fmt="csv")


def test_validate_returns_flagged_rows_and_summary(spark, small_dir):
    names = ["appointments", "patients", "doctors"]
    tables = {n: spark.read.parquet(f"{small_dir}/{n}.parquet") for n in names}
    flagged, summary = validate(HOSPITAL, tables, "2025-06-30 12:00:00", only=["appointments"])
    assert set(flagged) == {"appointments"}
    assert flagged["appointments"].count() == tables["appointments"].count()
    per_rule = {r.rule: r.n_violations for r in summary.collect()}
    exploded = flagged["appointments"].select(F.explode("violations").alias("rule")).groupBy("rule").count()
    assert per_rule == {r.rule: r["count"] for r in exploded.collect()}


@pytest.mark.parametrize("columns", ["dept_id int", "department_name string, dept_id int", "dept_id bigint, department_name string"])
def test_one_deviating_file_fails_the_read(spark, columns):
    out = scratch_dir(spark, "deviating")
    for kind in ("dept_id int, department_name string", columns):
        spark.createDataFrame([], kind).coalesce(1).write.mode("append").parquet(out)
    with pytest.raises(SchemaMismatch):
        read_table(spark, out, HOSPITAL["departments"])
