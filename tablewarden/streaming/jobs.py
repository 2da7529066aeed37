"""Streaming jobs: files arrive over time, results stay current.

Each job reads a folder of files as a stream with the table's declared schema,
keeps its state in Spark's state store under ``checkpoint_dir`` (so a restart
after a stop neither loses nor double-counts rows), and commits every
micro-batch's output exactly once (:mod:`tablewarden.streaming.commit`).  The
functions run the stream until all files present are processed
(``availableNow``) and return the current result; a long-running deployment
uses the same query with a processing-time trigger.

Per-key state is kept by Spark's own streaming aggregations (state store,
partial aggregation per micro-batch), so no Python runs per key and a key
holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.functions.text import norm_label
from tablewarden.hospital import DEFAULT_AS_OF, HOSPITAL
from tablewarden.operators.rules import row_rules
from tablewarden.operators.validate import prepare
from tablewarden.sources.files import is_directory
from tablewarden.streaming.commit import commit_batch, committed, latest_per_key, read_committed, read_last

AUDIT_RULES = (
    "pk_appointments",
    "chk_status",
    "fk_appointments_patient_id",
    "fk_appointments_doctor_id",
    "type_appointments_time",
)


def file_stream(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Parquet files under ``source`` (a folder, or a single file) as a stream."""
    if not is_directory(spark, source):
        # A file stream source lists a folder or a glob; a one-file glob keeps
        # the file's own folder as the base.
        source = f"{source[:-1]}[{source[-1]}]"
    return spark.readStream.schema(schema).parquet(source)


def table_stream(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """A declared table's files under ``source`` as a stream with its stored schema."""
    return file_stream(spark, source, HOSPITAL[table_name].struct(stored=True))


def _run(query_writer, checkpoint_dir: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Appointment audit ------------------------------------------------------------


def appointment_stream_audit(
    spark: SparkSession,
    source: str,
    patients: DataFrame,
    doctors: DataFrame,
    checkpoint_dir: str,
    out_dir: str,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Audit appointments arriving as files, keeping per-rule counts current.

    Two streaming queries read the same files:

    * a stateless one evaluates the row rules and foreign keys (against the
      given patients and doctors) as rows arrive, commits running per-rule
      totals under ``<out_dir>/totals`` and the keys of violating rows under
      ``<out_dir>/quarantine``;
    * a stateful one keeps a count per id in Spark's state store and logs every
      id whose count reaches two or more under ``<out_dir>/repeated``, so a
      repeated id counts every holder, including one that arrived earlier and
      passed at first.

    Returns (rule, n_violations) for rules with violations, equal to the batch
    audit of the same rows whatever the arrival order.  Each query keeps its
    own checkpoint under ``checkpoint_dir``; after both have processed the same
    files their totals describe the same rows.
    """
    table = HOSPITAL["appointments"]
    stream = table_stream(spark, source, "appointments")
    typed = prepare(stream, table)
    rules = dict(row_rules(table, typed.columns, as_of))
    patient_keys = patients.select(F.col("patient_id").alias("__pk")).distinct().withColumn("__p_ok", F.lit(True))
    doctor_keys = doctors.select(F.col("doctor_id").alias("__dk")).distinct().withColumn("__d_ok", F.lit(True))
    rows = typed.join(patient_keys, typed["patient_id"] == patient_keys["__pk"], "left")
    rows = rows.join(doctor_keys, rows["doctor_id"] == doctor_keys["__dk"], "left")
    flags = {
        "chk_status": rules["chk_status"],
        "fk_appointments_patient_id": F.col("patient_id").isNotNull() & F.col("__p_ok").isNull(),
        "fk_appointments_doctor_id": F.col("doctor_id").isNotNull() & F.col("__d_ok").isNull(),
        "type_appointments_time": rules["type_appointments_time"],
    }
    checked = rows.select(
        "appointment_id",
        F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()])).alias("rules"),
    )
    row_rule_names = list(flags)
    totals_dir = f"{out_dir}/totals"

    def row_sink(batch: DataFrame, batch_id: int) -> None:
        if committed(batch.sparkSession, totals_dir, batch_id):
            return
        commit_batch(batch.filter(F.size("rules") > 0), f"{out_dir}/quarantine", batch_id)
        delta = batch.agg(
            *[F.count(F.when(F.array_contains("rules", r), 1)).cast("long").alias(r) for r in row_rule_names]
        )
        previous = read_last(batch.sparkSession, totals_dir, batch_id)
        if previous is not None:
            delta = delta.unionByName(previous.select(*row_rule_names)).agg(
                *[F.sum(r).cast("long").alias(r) for r in row_rule_names]
            )
        commit_batch(delta, totals_dir, batch_id)

    _run(checked.writeStream.foreachBatch(row_sink), f"{checkpoint_dir}/rows")

    counts = stream.groupBy("appointment_id").agg(F.count(F.lit(1)).alias("n"))
    repeated_dir = f"{out_dir}/repeated"

    def key_sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.filter(F.col("n") > 1), repeated_dir, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(key_sink), f"{checkpoint_dir}/keys")
    return audit_totals(spark, out_dir)


def audit_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-rule totals as (rule, n_violations), non-zero only."""
    parts = []
    last = read_last(spark, f"{out_dir}/totals")
    if last is not None:
        names = [r for r in AUDIT_RULES if r in last.columns]
        stacked = ", ".join(f"'{r}', `{r}`" for r in names)
        parts.append(last.selectExpr(f"stack({len(names)}, {stacked}) as (rule, n_violations)"))
    repeated = read_committed(spark, f"{out_dir}/repeated")
    if repeated is not None:
        latest = latest_per_key(repeated, ["appointment_id"])
        parts.append(latest.agg(F.sum("n").cast("long").alias("n_violations")).select(
            F.lit("pk_appointments").alias("rule"), "n_violations"))
    if not parts:
        return spark.createDataFrame([], "rule string, n_violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_violations") > 0)


def audit_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every appointment id that breaks a rule so far, with each rule: (appointment_id, rule)."""
    found = spark.createDataFrame([], "appointment_id bigint, rule string")
    rows = read_committed(spark, f"{out_dir}/quarantine")
    if rows is not None:
        found = found.union(rows.select("appointment_id", F.explode("rules")))
    repeated = read_committed(spark, f"{out_dir}/repeated")
    if repeated is not None:
        found = found.union(repeated.select("appointment_id", F.lit("pk_appointments")))
    return found.distinct()


# Payment ingest ---------------------------------------------------------------

_PAYMENT_COLS = HOSPITAL["payment_methods"].column_names


def payment_stream_ingest(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str) -> DataFrame:
    """Ingest the raw payment export as a stream into a typed, validated table.

    Two streaming queries read the same files:

    * a stateless one converts and checks each arriving row on its own.  Rows
      that break no rule go to ``<out_dir>/rows``; of all others only the id and
      the rule names are kept, under ``<out_dir>/rejected``;
    * a stateful one keeps only a row count per payment id in Spark's state
      store and logs ids that repeat to ``<out_dir>/repeated``.

    The table is the rows whose id does not repeat, so a row accepted earlier is
    withdrawn as soon as a later row has its id.  It equals the batch ingest of
    all rows received.  :func:`payment_quarantine` lists what was turned away.
    """
    table = HOSPITAL["payment_methods"]
    stream = table_stream(spark, source, "payment_methods")
    typed = prepare(stream, table)
    rules = row_rules(table, typed.columns, DEFAULT_AS_OF)
    checked = typed.select(
        *_PAYMENT_COLS, F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in rules])).alias("rules")
    )

    def row_sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.filter(F.size("rules") == 0).drop("rules"), f"{out_dir}/rows", batch_id)
        commit_batch(batch.filter(F.size("rules") > 0).select("payment_id", "rules"), f"{out_dir}/rejected", batch_id)

    _run(checked.writeStream.foreachBatch(row_sink), f"{checkpoint_dir}/rows")

    counts = stream.groupBy("payment_id").agg(F.count(F.lit(1)).alias("n"))

    def count_sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch.filter(F.col("n") > 1).select("payment_id"), f"{out_dir}/repeated", batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(count_sink), f"{checkpoint_dir}/counts")
    return ingested_payments(spark, out_dir)


def _payment_log(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame:
    log = read_committed(spark, f"{out_dir}/{name}")
    return spark.createDataFrame([], schema) if log is None else log.drop("batch_id")


def ingested_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current accepted payments: rows breaking no rule whose id occurs once."""
    rows = _payment_log(spark, out_dir, "rows", HOSPITAL["payment_methods"].struct())
    repeated = _payment_log(spark, out_dir, "repeated", "payment_id bigint")
    return rows.join(repeated, "payment_id", "left_anti").select(*_PAYMENT_COLS)


def payment_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ids of rejected or withdrawn payments with each rule they break: (payment_id, rule)."""
    rejected = _payment_log(spark, out_dir, "rejected", "payment_id bigint, rules array<string>")
    repeated = _payment_log(spark, out_dir, "repeated", "payment_id bigint")
    broken = rejected.select("payment_id", F.explode("rules").alias("rule"))
    return broken.union(repeated.select("payment_id", F.lit("pk_payment_methods"))).distinct()


# Visit counts -------------------------------------------------------------------


def visit_counts_stream(spark: SparkSession, source: str, checkpoint_dir: str, out_dir: str) -> DataFrame:
    """Visits per month and normalised diagnosis from medical records arriving
    as files.

    No watermark is set: a record arriving months after later-dated ones still
    updates its month.  Every micro-batch commits all counts, one row per month
    and diagnosis, under ``<out_dir>/counts``; the last one is current.
    """
    records = table_stream(spark, source, "medical_records")
    counts = records.groupBy(
        F.trunc("visit_date", "month").alias("month"), norm_label(F.col("diagnosis")).alias("diagnosis")
    ).agg(F.count(F.lit(1)).alias("n_visits"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        commit_batch(batch, f"{out_dir}/counts", batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint_dir)
    return current_visit_counts(spark, out_dir)


def current_visit_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = read_last(spark, f"{out_dir}/counts")
    return spark.createDataFrame([], "month date, diagnosis string, n_visits bigint") if counts is None else counts
