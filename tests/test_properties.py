"""Property tests: results match a brute-force evaluation and ignore row order and partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.hospital import HOSPITAL
from tablewarden.operators.validate import flag_rows, prepare, violation_counts

AS_OF = "2025-06-30 12:00:00"
SCHEMA = ("appointment_id long, time string, date date, patient_id long, doctor_id long, confirmed boolean, "
          "completed boolean, canceled boolean")
PATIENTS = [1, 2, 3]
DOCTORS = [7, 8]

flag = st.one_of(st.none(), st.booleans())
# Small made-up appointment rows: ids collide on purpose, times include invalid text.
appointment = st.tuples(
    st.integers(1, 6),
    st.sampled_from([None, "09:30", "9:30:00.5", "25:00", "noon", "", "23:59:59.9999999"]),
    st.none(),
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(6, 9)),
    flag, flag, flag,
)


def valid_time(t):
    import re
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?", t.strip(" "))
    return bool(m) and int(m.group(1)) <= 23 and int(m.group(2)) <= 59 and int(m.group(3) or 0) <= 59


def brute_force(rows):
    ids = Counter(r[0] for r in rows)
    out = Counter()
    for r in rows:
        aid, time, _, pid, did, a, b, c = r
        if ids[aid] > 1:
            out[(str(aid), "pk_appointments")] += 1
        if None not in (a, b, c) and a + b + c >= 2:
            out[(str(aid), "chk_status")] += 1
        if pid is not None and pid not in PATIENTS:
            out[(str(aid), "fk_appointments_patient_id")] += 1
        if did is not None and did not in DOCTORS:
            out[(str(aid), "fk_appointments_doctor_id")] += 1
        if time is not None and not valid_time(time):
            out[(str(aid), "type_appointments_time")] += 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(appointment, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_audit_matches_brute_force_under_any_partitioning(spark, rows, parts):
    table = HOSPITAL["appointments"]
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    parents = {
        "patients": spark.createDataFrame([(p,) for p in PATIENTS], "patient_id long"),
        "doctors": spark.createDataFrame([(d,) for d in DOCTORS], "doctor_id long"),
    }
    counts = violation_counts(table, prepare(df, table), parents, AS_OF)
    got = Counter({(r.row_key, r.rule): r.n_rows for r in counts.collect()})
    assert got == brute_force(rows)

    flagged = flag_rows(table, prepare(df, table), parents, AS_OF)
    accepted = flagged.filter(F.size("violations") == 0).count()
    rejected = flagged.filter(F.size("violations") > 0).count()
    assert accepted + rejected == len(rows)
    per_rule = Counter()
    for r in flagged.select("appointment_id", "violations").collect():
        for rule in r.violations:
            per_rule[(str(r.appointment_id), rule)] += 1
    assert per_rule == got


def test_hot_doctor_holding_a_third_of_rows(spark):
    """One doctor and one patient each hold a third of the rows; results stay exact
    with few shuffle partitions, so the hot key shares its partition with others."""
    n = 3000
    # Made-up appointment rows: ids repeat every 1000, so each id is held three times.
    rows = [
        (i % 1000, "09:00", None, 1 if i % 3 == 0 else 2 + i % 50, 7 if i % 3 == 0 else 8 + i % 40,
         i % 2 == 0, i % 5 == 0, None)
        for i in range(n)
    ]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    table = HOSPITAL["appointments"]
    parents = {
        "patients": spark.createDataFrame([(p,) for p in range(1, 60)], "patient_id long"),
        "doctors": spark.createDataFrame([(d,) for d in range(7, 40)], "doctor_id long"),
    }
    expected = Counter()
    for aid, _, _, pid, did, *_ in rows:
        expected[(str(aid), "pk_appointments")] += 1
        if did >= 40:
            expected[(str(aid), "fk_appointments_doctor_id")] += 1
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        counts = violation_counts(table, prepare(df, table), parents, AS_OF)
        got = Counter({(r.row_key, r.rule): r.n_rows for r in counts.collect()})
        flagged = flag_rows(table, prepare(df, table), parents, AS_OF)
        n_flagged = flagged.count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected
    assert n_flagged == n
