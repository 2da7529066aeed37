"""Approximate profiles against exact answers computed here."""

import math

import pytest
from pyspark.sql import functions as F

from tablewarden.hospital import EXPORT_TABLES, HOSPITAL
from tablewarden.plans import profile


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_key_profile_within_five_percent(spark, folder):
    got = {r.table_name: r for r in profile.approx_key_profile(spark, folder).collect()}
    assert set(got) == set(EXPORT_TABLES)
    for name in EXPORT_TABLES:
        first = HOSPITAL[name].columns[0].name
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        exact = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(first).alias("d")).first()
        assert got[name].column_name == first
        assert got[name].n_rows == exact.n
        assert abs(got[name].approx_distinct - exact.d) <= 0.05 * exact.d


def test_doctor_load_quantiles_within_one_percent_of_rank(spark, folder):
    counts = sorted(
        r.n for r in spark.read.parquet(f"{folder}/appointments.parquet").filter("doctor_id is not null")
        .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    got = profile.approx_doctor_load_quantiles(spark, folder).first()
    assert got.max_n == counts[-1]
    tolerance = 0.01 * len(counts)
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = math.ceil(q * len(counts))
        ranks = [i + 1 for i, v in enumerate(counts) if v == value]
        assert ranks, f"{value} is not a per-doctor count"
        assert min(abs(r - exact_rank) for r in ranks) <= max(tolerance, 1)


def test_distinct_patients_per_doctor_within_five_percent(spark, folder):
    exact = {
        r.doctor_id: (r.n, r.d)
        for r in spark.read.parquet(f"{folder}/appointments.parquet").filter("doctor_id is not null")
        .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("patient_id").alias("d")).collect()
    }
    got = {r.doctor_id: r for r in profile.approx_distinct_patients_per_doctor(spark, folder).collect()}
    assert set(got) == set(exact)
    for doctor, (n, d) in exact.items():
        assert got[doctor].n_rows == n
        assert abs(got[doctor].approx_patients - d) <= 0.05 * d
