"""Reading with declared schemas and converting raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.convert import parse_time
from tablewarden.hospital import EXPORT_TABLES, HOSPITAL
from tablewarden.plans.common import load, load_one, typed_payments, union_all
from tablewarden.sources.conform import FAILED_COLUMNS, apply_defaults, coerce_types
from tablewarden.sources.tables import WHOLE_CSV, read_table, simple_type_name


def read_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every table with its explicit declared schema and profile it.

    A file whose columns or types differ from the declaration fails the job.
    One row per table and column: ordinal, declared type name and NULL count
    (one aggregation pass per table).
    """
    tables = load(spark, data_dir, EXPORT_TABLES)
    parts = []
    for name in EXPORT_TABLES:
        df = tables[name]
        fields = df.schema.fields
        counts = df.agg(*[F.count(F.when(F.col(f.name).isNull(), 1)).alias(f.name) for f in fields])
        stacked = ", ".join(
            f"'{f.name}', {i}, '{simple_type_name(f.dataType)}', `{f.name}`" for i, f in enumerate(fields, 1)
        )
        parts.append(
            counts.selectExpr(f"stack({len(fields)}, {stacked}) as (column_name, ordinal, data_type, n_nulls)").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("ordinal").cast("int"),
                "data_type",
                F.col("n_nulls").cast("bigint"),
            )
        )
    return union_all(parts)


def coerce_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payment export converted to declared types, with the names of
    the columns whose non-NULL text failed to convert."""
    cols = HOSPITAL["payment_methods"].column_names
    return typed_payments(spark, data_dir).select(*cols, FAILED_COLUMNS)


def coerce_appointment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appointment time text in the fixed-width form ``HH:mm:ss.fffffff``, with
    invalid non-NULL text flagged."""
    appts = load_one(spark, data_dir, "appointments")
    canonical = parse_time(F.col("time"))
    return appts.select(
        "appointment_id",
        F.col("time").alias("raw_time"),
        canonical.alias("time"),
        (F.col("time").isNotNull() & canonical.isNull()).alias("time_failed"),
    )


def fill_staff_defaults(staff: DataFrame) -> DataFrame:
    """Staff rows with omitted role columns filled by their declared default
    (false); supplied NULLs stay NULL.  Declared column order."""
    return apply_defaults(staff, HOSPITAL["staff"])


def load_csv_delivery(spark: SparkSession, folder: str, name: str, report_dir: str) -> DataFrame:
    """A table delivered as CSV files, by the column names in each file's header, with declared types.

    Rows with text that does not convert leave their key and the names of those columns in ``report_dir``.
    """
    table = HOSPITAL[name]
    typed = coerce_types(read_table(spark, folder, table, fmt="csv", options=WHOLE_CSV), table)
    typed.where(F.size(FAILED_COLUMNS) > 0).select(*table.primary_key, FAILED_COLUMNS).write.parquet(report_dir)
    return typed.select(table.column_names)
