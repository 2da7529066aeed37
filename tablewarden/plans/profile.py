"""Approximate profiles, used to size key checks before running them.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so their memory is fixed whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import EXPORT_TABLES, HOSPITAL
from tablewarden.plans.common import load, load_one, union_all

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# The same accuracy for sketches that grow with what they count: 2 ** 14 registers at most.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct non-NULL values of each table's first column."""
    tables = load(spark, data_dir, EXPORT_TABLES)
    parts = []
    for name in EXPORT_TABLES:
        first = HOSPITAL[name].columns[0].name
        parts.append(
            tables[name].agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.approx_count_distinct(first, DISTINCT_RSD).cast("double").alias("approx_distinct"),
            ).select(F.lit(name).alias("table_name"), F.lit(first).alias("column_name"), "n_rows", "approx_distinct")
        )
    return union_all(parts)


def approx_doctor_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and upper quantiles of appointments per doctor, with the exact maximum."""
    per_doctor = (
        load_one(spark, data_dir, "appointments")
        .filter(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_doctor.agg(q.alias("q"), F.max("n").alias("max_n")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        F.col("max_n").cast("bigint"),
    )


def approx_distinct_patients_per_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact appointment rows and estimated distinct patients per doctor.

    A sketch of few patients is a short list, so many doctors need little memory.
    """
    appts = load_one(spark, data_dir, "appointments").filter(F.col("doctor_id").isNotNull())
    return appts.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", SKETCH_BITS)).cast("double").alias("approx_patients"),
    )
