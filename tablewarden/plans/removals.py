"""Jobs that remove rows and keep what remains as a new snapshot, with a report of what they did."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewarden.hospital import HOSPITAL
from tablewarden.operators.erasure import ERASED, erase_rows
from tablewarden.operators.validate import stored_keys
from tablewarden.plans.checks import RETENTION_BORN_BEFORE
from tablewarden.plans.common import load, load_child, load_one, load_shared, union_all
from tablewarden.session import scratch_dir
from tablewarden.sources.snapshots import SnapshotStore

LINK_TABLES = ("patients_doctors", "department_doctor", "medic_doctors", "insurance_providers_patient", "prescriptions_patient")


def _links(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if name == "patients_doctors":
        return load_one(spark, data_dir, name)
    return spark.read.parquet(f"{data_dir}/child_rows.parquet").where(F.col("table_name") == name)


def orphan_link_removal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete links whose patient, doctor, department, record, insurer or prescription is missing.

    Writes each link table's remaining rows to ``<out_dir>/<table>`` and the deleted links with their
    row counts to ``<out_dir>/deleted``.  Returns the distinct remaining links of all tables.
    """
    out = out_dir or scratch_dir(spark, "link-removal")
    parts = []
    for name in LINK_TABLES:
        ends = [next(fk for fk in HOSPITAL[name].foreign_keys if fk.column == column) for column in HOSPITAL[name].primary_key]
        # Equal links are counted first, so a link or an end with many rows is joined once.
        links = _links(spark, data_dir, name).groupBy(*[F.col(fk.column).cast("long").alias(side) for fk, side in zip(ends, ("left_id", "right_id"), strict=True)])
        links = links.agg(F.count("*").alias("n_rows"))
        for fk, side in zip(ends, ("left_id", "right_id"), strict=True):
            known = load_one(spark, data_dir, fk.parent).select(F.col(fk.parent_column).cast("long").alias(side), F.lit(True).alias(f"{side}_known")).distinct()
            links = links.join(known, side, "left")
        kept = F.col("left_id_known").isNotNull() & F.col("right_id_known").isNotNull()
        parts.append(links.select(F.lit(name).alias("table_name"), "left_id", "right_id", "n_rows", kept.alias("kept")))
    union_all(parts).write.parquet(f"{out}/links")
    links = spark.read.parquet(f"{out}/links")
    links.where("not kept").drop("kept").write.parquet(f"{out}/deleted")
    remaining = links.where("kept").drop("kept")
    for name in LINK_TABLES:
        table = HOSPITAL[name]
        columns = [F.col(side).cast(table.col(key).spark_type).alias(key) for side, key in zip(("left_id", "right_id"), table.primary_key, strict=True)]
        rows = remaining.where(F.col("table_name") == name).withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
        rows.select(*columns).write.parquet(f"{out}/{name}")
    return remaining


def remove_insurers(insurers: DataFrame, links: DataFrame, changes: DataFrame, refused_dir: str) -> DataFrame:
    """The insurers that remain after all removal requests of ``changes`` that can be carried out.

    A request that names an insurer with patients is refused as a whole; each blocking insurer goes to
    ``refused_dir`` with its number of ``links``.
    """
    requests = changes.where("table_name = 'insurer_removals'").select("batch_id", "provider_id").dropna().distinct()
    links = links.groupBy("provider_id").agg(F.count("*").alias("n_links"))
    requests.join(links, "provider_id").join(insurers, "provider_id", "left_semi").select("batch_id", "provider_id", "n_links").write.parquet(refused_dir)
    removed = requests.join(insurers.sparkSession.read.parquet(refused_dir), "batch_id", "left_anti")
    return insurers.join(removed, "provider_id", "left_anti").select(insurers.columns)


def insurer_removal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove insurers by request; a request that names an insurer with patients is refused as a whole.

    Writes the remaining insurers to ``<out_dir>/insurance_providers`` and, for refused requests, each
    blocking insurer with its number of links to ``<out_dir>/refused``.  Returns the remaining insurers.
    """
    out = out_dir or scratch_dir(spark, "insurer-removal")
    insurers, links = load_one(spark, data_dir, "insurance_providers"), load_child(spark, data_dir, "insurance_providers_patient")
    remaining = remove_insurers(insurers, links, spark.read.parquet(f"{data_dir}/changes.parquet"), f"{out}/refused")
    remaining.write.parquet(f"{out}/insurance_providers")
    return spark.read.parquet(f"{out}/insurance_providers")


#: Tables that name a patient, in files of their own and in the shared one.
PATIENT_TABLES = ("patients", "patient_phone", "patients_doctors", "appointments", "medical_records", "prescriptions", "reviews", "patient_payment")
PATIENT_SHARED_TABLES = ("insurance_providers_patient", "medic_doctors", "prescriptions_patient", "reviews_comment")


def patient_erasure(spark: SparkSession, data_dir: str, out_dir: str | None = None, born_before: str = RETENTION_BORN_BEFORE) -> DataFrame:
    """Erase patients born before ``born_before`` together with every row that depends on them.

    The remaining rows of all tables become one new version of the store in ``out_dir``
    (:class:`SnapshotStore`), so no reader meets a child without its parent.  Erased rows are not
    kept anywhere.  Returns how many rows of each table went and how many stayed.
    """
    store = SnapshotStore(spark, out_dir or scratch_dir(spark, "erasure"))
    tables = load(spark, data_dir, PATIENT_TABLES) | {name: load_shared(spark, data_dir, name) for name in PATIENT_SHARED_TABLES}
    old = tables["patients"].where(F.col("dob") < F.lit(born_before).cast("date"))
    marked = erase_rows(HOSPITAL, tables, "patients", old, keep=stored_keys)

    def write(name: str) -> tuple[str, str, int, int]:
        seen = Observation()
        rows = marked[name].observe(seen, F.count_if(ERASED).alias("deleted"), F.count_if(~F.col(ERASED)).alias("kept"))
        folder = store.stage(name, rows.where(~F.col(ERASED)).drop(ERASED))
        return name, folder, seen.get["deleted"], seen.get["kept"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(write, marked))  # children come before their parents
    store.publish({name: folder for name, folder, _, _ in written}, after=store.current())
    return spark.createDataFrame([(name, deleted, kept) for name, _, deleted, kept in written], "table_name string, n_deleted long, n_kept long")
