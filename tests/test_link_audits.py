"""Audits of reviews, insurers and link tables against counts taken with plain SQL."""

import duckdb
import pytest

from tablewarden.plans import audit

CHILD = "(SELECT * FROM child_rows WHERE table_name = '{}' AND {} IS NOT NULL AND {} IS NOT NULL)"
TEXT = "rtrim(lower({}), ' ')"


def repeated(rows, *keys):
    return f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM {rows} GROUP BY {', '.join(keys)} HAVING count(*) > 1)"


def orphans(rows, column, parent, key):
    return f"SELECT count(*) FROM {rows} c WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})"


def link(name, one, two):
    (a, parent_a, key_a), (b, parent_b, key_b) = one, two
    rows = CHILD.format(name, a, b)
    return {
        f"pk_{name}": repeated(rows, a, b),
        f"fk_{name}_{a}": orphans(rows, a, parent_a, key_a),
        f"fk_{name}_{b}": orphans(rows, b, parent_b, key_b),
    }


def texts(name, key, column, parent, parent_key, bound):
    rows = CHILD.format(name, key, key)
    filled = f"(SELECT * FROM {rows} WHERE {column} IS NOT NULL)"
    return {
        f"nn_{name}_{column}": f"SELECT count(*) FROM {rows} WHERE {column} IS NULL",
        f"len_{name}_{column}": f"SELECT count(*) FROM {rows} WHERE length(rtrim({column}, ' ')) > {bound}",
        f"pk_{name}": repeated(filled, key, TEXT.format(column)),
        f"fk_{name}_{key}": orphans(rows, key, parent, parent_key),
    }


def insurers():
    rows, bounds = "insurance_providers", {"provider_name": 100, "email": 100, "insurance_type": 50, "phone_number": 20}
    out = {f"pk_{rows}": repeated(rows, "provider_id"), f"ck_{rows}_email": f"SELECT count(*) FROM {rows} WHERE email NOT LIKE '%@%'"}
    for column, bound in bounds.items():
        out[f"nn_{rows}_{column}"] = f"SELECT count(*) FROM {rows} WHERE {column} IS NULL"
        out[f"len_{rows}_{column}"] = f"SELECT count(*) FROM {rows} WHERE length(rtrim({column}, ' ')) > {bound}"
    return out | {f"uq_{rows}_{c}": repeated(rows, TEXT.format(c)) for c in ("email", "phone_number")}


PATIENT = ("patient_id", "patients", "patient_id")
DOCTOR = ("doctor_id", "doctors", "doctor_id")
EXPECTED = {
    audit.review_audit: {
        "pk_reviews": repeated("reviews", "review_id"),
        "ck_reviews_rating": "SELECT count(*) FROM reviews WHERE rating NOT BETWEEN 1 AND 5",
        "fk_reviews_patient_id": orphans("reviews", *PATIENT),
    } | texts("reviews_comment", "review_id", "comment", "reviews", "review_id", 1000),
    audit.insurer_audit: insurers() | link("insurance_providers_patient", PATIENT, ("provider_id", "insurance_providers", "provider_id")),
    audit.department_link_audit: texts("department_location", "dept_id", "location", "departments", "dept_id", 100)
    | link("department_doctor", ("dept_id", "departments", "dept_id"), DOCTOR),
    audit.clinical_link_audit: link("medic_doctors", ("medic_record_id", "medical_records", "medical_record_id"), DOCTOR)
    | link("prescriptions_patient", ("prescription_id", "prescriptions", "prescription_id"), PATIENT),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_counts_equal_sql(spark, small_dir, job):
    con = duckdb.connect()
    for name in ("child_rows", "reviews", "insurance_providers", "patients", "doctors", "departments", "medical_records", "prescriptions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    want = {rule: n for rule, sql in EXPECTED[job].items() if (n := con.execute(sql).fetchone()[0])}
    got = {r.rule: r.n_violations for r in job(spark, small_dir).collect()}
    assert want
    assert got == want
