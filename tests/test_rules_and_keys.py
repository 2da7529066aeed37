"""Row rules, key rules and changes on small tables built here, odd rows included."""

import pytest
from pyspark.sql import functions as F

from tablewarden.hospital import HOSPITAL
from tablewarden.operators import rules as R
from tablewarden.operators.changes import ConstraintViolation, append_rows, delete_rows, update_rows
from tablewarden.operators.keys import check_foreign_key, check_primary_key, check_referenced, check_unique
from tablewarden.operators.validate import flag_rows, prepare, violation_counts
from tablewarden.sources.conform import apply_defaults, coerce_types

AS_OF = "2025-01-01 12:00:00"


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_one_role_and_status_checks_pass_on_null(spark):
    staff = spark.createDataFrame(
        [(1, True, False, False), (2, None, True, True), (3, False, False, False), (4, True, True, False)],
        "staff_id long, accountant boolean, admin boolean, receptionist boolean",
    )
    assert ids(R.check_exactly_one(staff, ["accountant", "admin", "receptionist"]), "staff_id") == [3, 4]
    appts = spark.createDataFrame(
        [(1, False, False, False), (2, False, True, False), (3, True, True, None), (4, True, True, False)],
        "appointment_id long, confirmed boolean, completed boolean, canceled boolean",
    )
    assert ids(R.check_at_most_one(appts, ["confirmed", "completed", "canceled"]), "appointment_id") == [4]


def test_value_checks(spark):
    df = spark.createDataFrame(
        [(1, "@", "Male", "2025-01-01", 1, "x" * 16), (2, "a", "FEMALE", "2025-01-02", 6, "0" * 15 + " "),
         (3, None, " Male", None, None, None), (4, "b@c", "male ", "2024-12-31", 0, "")],
        "id long, email string, gender string, dob string, rating int, card string",
    ).withColumn("dob", F.col("dob").cast("date"))
    assert ids(R.check_contains(df, "email", "@"), "id") == [2]
    assert ids(R.check_in_set(df, "gender", ["Male", "Female"]), "id") == [3]
    assert ids(R.check_past_date(df, "dob", AS_OF), "id") == [2]
    assert ids(R.check_between(df, "rating", 1, 5), "id") == [2, 4]
    assert ids(R.check_exact_length(df, "card", 16), "id") == [2, 4]


def test_max_length_counts_utf16_units(spark):
    df = spark.createDataFrame(
        [(1, "a" * 100), (2, "a" * 100 + " "), (3, "\U0001F600" * 50), (4, "a" * 101), (5, "\U0001F600" * 51)],
        "id long, name string",
    )
    assert ids(R.check_max_length(df, "name", 100), "id") == [4, 5]
    assert ids(R.check_max_length(df, "name", 100, utf16=False), "id") == [4]


def test_primary_key_flags_every_holder_and_stored_keys(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k long")
    stored = spark.createDataFrame([(3,)], "k long")
    assert ids(check_primary_key(df, "k"), "k") == [2, 2]
    assert ids(check_primary_key(df, "k", existing=stored), "k") == [2, 2, 3]


def test_composite_key_compares_text_parts_separately(spark):
    df = spark.createDataFrame([(1, "1a"), (11, "a"), (1, "East"), (1, "EAST "), (1, " east")], "d long, loc string")
    bad = check_primary_key(df, ["d", "loc"], text_keys=["loc"])
    assert sorted(r.loc for r in bad.collect()) == ["EAST ", "East"]


def test_unique_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a@x"), (4, "A@X "), (5, "b")], "id long, email string")
    assert ids(check_unique(df, "email"), "id") == [1, 2, 3, 4]
    one_null = spark.createDataFrame([(1, None), (2, "x")], "id long, email string")
    assert check_unique(one_null, "email").count() == 0


def test_foreign_key_null_passes(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 99)], "id long, nurse_id long")
    parent = spark.createDataFrame([(10,)], "id_nurse long")
    assert ids(check_foreign_key(child, "nurse_id", parent, "id_nurse"), "id") == [3, 4]


def test_referenced_keys_and_delete_never_cascades(spark):
    patients = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "patient_id long, last_name string")
    phones = spark.createDataFrame([(2, "555"), (2, "556")], "patient_id long, phone_number string")
    keys = spark.createDataFrame([(1,), (2,)], "patient_id long")
    blocked = check_referenced(keys, "patient_id", [("patient_phone", phones, "patient_id")])
    assert [tuple(r) for r in blocked.collect()] == [(2, "patient_phone", 2)]
    new, _ = delete_rows(HOSPITAL["patients"], patients, keys, [("patient_phone", phones, "patient_id")])
    assert ids(new, "patient_id") == [2, 3]


def test_defaults_fill_omitted_columns_only(spark):
    staff = spark.createDataFrame([(1, "a", None, "1", 3), (2, "b", True, None, None)],
                                  "staff_id long, staff_name string, admin boolean, phone_number string, dept_id int")
    out = apply_defaults(staff, HOSPITAL["staff"])
    assert out.columns == HOSPITAL["staff"].column_names
    rows = out.orderBy("staff_id").collect()
    assert (rows[0].accountant, rows[0].admin, rows[0].receptionist) == (False, None, False)
    assert (rows[1].accountant, rows[1].admin, rows[1].receptionist) == (False, True, False)


def test_coerce_lists_failed_columns(spark):
    # Raw export rows made up for the test.
    raw = spark.createDataFrame(
        [(1, None, "2024-02-29", "0.005", "1", "0", "TRUE", "false", "2"),
         (2, "x" * 16, "2024-02-30", "12,50", "yes", "", None, "0", "1")],
        "payment_id long, credit_card string, transaction_date string, amount string, pending string, failed string, "
        "completed string, cash string, insurance string",
    )
    rows = coerce_types(raw, HOSPITAL["payment_methods"]).orderBy("payment_id").collect()
    assert rows[0].failed_columns == [] and str(rows[0].amount) == "0.01" and rows[0].insurance is True
    assert rows[1].failed_columns == ["transaction_date", "amount", "pending", "failed"]


def test_violation_counts_match_flag_rows(spark):
    appts = spark.createDataFrame(
        [(1, "09:30", 10, 7, True, True, False), (1, "09:30", 10, 7, True, True, False),
         (2, "noon", None, 7, None, True, True), (3, "10:00:00", 99, 8, False, False, False)],
        "appointment_id long, time string, patient_id long, doctor_id long, confirmed boolean, completed boolean, "
        "canceled boolean",
    )
    parents = {"patients": spark.createDataFrame([(10,)], "patient_id long"),
               "doctors": spark.createDataFrame([(7,)], "doctor_id long")}
    table = HOSPITAL["appointments"]
    counts = violation_counts(table, prepare(appts, table), parents, AS_OF)
    got = {(r.row_key, r.rule): r.n_rows for r in counts.collect()}
    assert got == {
        ("1", "chk_status"): 2, ("1", "pk_appointments"): 2, ("2", "type_appointments_time"): 1,
        ("3", "fk_appointments_patient_id"): 1, ("3", "fk_appointments_doctor_id"): 1,
    }
    flagged = flag_rows(table, prepare(appts, table), parents, AS_OF)
    exploded = flagged.select("appointment_id", F.explode("violations").alias("rule")).groupBy(
        "appointment_id", "rule").count()
    assert {(str(r.appointment_id), r.rule): r["count"] for r in exploded.collect()} == got


def test_append_keeps_stored_rows_and_quarantines_batch(spark):
    schema = "appointment_id long, time string, date date, patient_id long, doctor_id long, confirmed boolean, " \
             "completed boolean, canceled boolean"
    stored = spark.createDataFrame([(1, "09:00", None, None, None, None, None, None)], schema)
    batch = spark.createDataFrame(
        [(1, "10:00", None, None, None, None, None, None), (2, "9:30", None, None, None, True, True, None),
         (3, "25:00", None, None, None, None, None, None), (4, None, None, 5, None, True, True, False)],
        schema,
    )
    parents = {"patients": spark.createDataFrame([(10,)], "patient_id long"),
               "doctors": spark.createDataFrame([(7,)], "doctor_id long")}
    table = HOSPITAL["appointments"]
    new, rejected = append_rows(table, stored, batch, parents, AS_OF)
    assert sorted((r.appointment_id, r.time) for r in new.collect()) == [(1, "09:00"), (2, "9:30")]
    assert {r.row_key for r in rejected.collect()} == {"1", "3", "4"}
    with pytest.raises(ConstraintViolation):
        append_rows(table, stored, batch, parents, AS_OF, on_violation="fail")


def test_update_rejects_repeated_changes_and_rechecks(spark):
    schema = "appointment_id long, confirmed boolean, completed boolean, canceled boolean"
    current = spark.createDataFrame([(1, True, False, False), (2, True, False, False), (3, True, False, False)], schema)
    changes = spark.createDataFrame(
        [(1, False, True, False), (2, False, True, False), (2, False, True, False), (3, True, True, False)], schema
    )
    new, rejected = update_rows(HOSPITAL["appointments"], current, changes, {}, AS_OF)
    assert sorted(tuple(r) for r in new.collect()) == [(1, False, True, False), (2, True, False, False),
                                                       (3, True, False, False)]
    assert {r.row_key: r.rules for r in rejected.collect()} == {"2": ["repeated_change"], "3": ["chk_status"]}


def test_update_checks_unique_values_on_the_final_state(spark):
    schema = "staff_id long, staff_name string, accountant boolean, admin boolean, receptionist boolean, " \
             "phone_number string, dept_id int"
    # Made-up staff rows.
    current = spark.createDataFrame(
        [(1, "a", True, False, False, "100", None), (2, "b", True, False, False, "200", None),
         (3, "c", True, False, False, "300", None)], schema)
    swap = spark.createDataFrame([(1, "200"), (2, "100")], "staff_id long, phone_number string")
    new, rejected = update_rows(HOSPITAL["staff"], current, swap, {}, AS_OF, on_violation="fail")
    assert rejected.count() == 0
    assert sorted((r.staff_id, r.phone_number) for r in new.collect()) == [(1, "200"), (2, "100"), (3, "300")]
    clash = spark.createDataFrame([(1, "300 ")], "staff_id long, phone_number string")
    new, rejected = update_rows(HOSPITAL["staff"], current, clash, {}, AS_OF)
    assert {r.row_key: r.rules for r in rejected.collect()} == {"1": ["uq_staff_phone_number"]}
    assert sorted(r.phone_number for r in new.collect()) == ["100", "200", "300"]


def test_quarantined_update_never_leaves_a_shared_unique_value(spark):
    schema = "staff_id long, staff_name string, accountant boolean, admin boolean, receptionist boolean, " \
             "phone_number string, dept_id int"
    # Made-up staff rows.
    current = spark.createDataFrame(
        [(1, "a", True, False, False, "1", None), (2, "b", True, False, False, "2", None)], schema)
    changes = spark.createDataFrame([(1, "2"), (2, "9" * 30)], "staff_id long, phone_number string")
    new, rejected = update_rows(HOSPITAL["staff"], current, changes, {}, AS_OF)
    assert {r.row_key for r in rejected.collect()} == {"1", "2"}
    assert sorted((r.staff_id, r.phone_number) for r in new.collect()) == [(1, "1"), (2, "2")]


def test_append_refuses_stored_unique_values_and_fills_defaults(spark):
    schema = "staff_id long, staff_name string, accountant boolean, admin boolean, receptionist boolean, " \
             "phone_number string, dept_id int"
    # Made-up staff rows.
    stored = spark.createDataFrame([(1, "a", True, False, False, "100", None)], schema)
    batch = spark.createDataFrame(
        [(2, "b", True, "100 "), (3, "c", True, "300")], "staff_id long, staff_name string, admin boolean, phone_number string")
    new, rejected = append_rows(HOSPITAL["staff"], stored, batch, {}, AS_OF)
    assert {r.row_key: r.rules for r in rejected.collect()} == {"2": ["uq_staff_phone_number"]}
    assert [tuple(r) for r in new.where("staff_id = 3").collect()] == [(3, "c", False, True, False, "300", None)]


def test_append_stores_converted_payments(spark):
    table = HOSPITAL["payment_methods"]
    names = [c.name for c in table.columns]
    # Made-up payment.
    values = {"payment_id": 2, "credit_card": None, "transaction_date": "2024-05-01", "amount": "0.005", "pending": "0",
              "failed": "0", "completed": "1", "cash": "1", "insurance": "0"}
    batch = spark.createDataFrame([tuple(values[n] for n in names)],
                                  ", ".join(f"{n} {'long' if n == 'payment_id' else 'string'}" for n in names))
    stored = coerce_types(batch, table).select(*names).limit(0)
    new, rejected = append_rows(table, stored, batch, {}, AS_OF)
    assert rejected.count() == 0
    assert dict(new.dtypes)["amount"] == "decimal(10,2)"
    assert str(new.first().amount) == "0.01"


def test_delete_uses_the_whole_key_and_needs_no_children(spark):
    links = spark.createDataFrame([(1, 7), (1, 8), (2, 7)], "patient_id long, doctor_id long")
    gone = spark.createDataFrame([(1, 7)], "patient_id long, doctor_id long")
    new, blocked = delete_rows(HOSPITAL["patients_doctors"], links, gone)
    assert sorted(tuple(r) for r in new.collect()) == [(1, 8), (2, 7)]
    assert blocked.count() == 0


def test_delete_can_fail_as_a_whole(spark):
    patients = spark.createDataFrame([(1,), (2,)], "patient_id long")
    phones = spark.createDataFrame([(1, "5")], "patient_id long, phone_number string")
    with pytest.raises(ConstraintViolation):
        delete_rows(HOSPITAL["patients"], patients, patients, [("patient_phone", phones, "patient_id")], on_violation="fail")


@pytest.mark.parametrize("column, text", [("amount", "12.50\n"), ("transaction_date", "2024-05-01\n"), ("pending", "1\n")])
def test_text_with_a_final_line_feed_fails_to_convert(spark, column, text):
    df = spark.createDataFrame([(1, text)], f"payment_id long, {column} string")
    assert coerce_types(df, HOSPITAL["payment_methods"]).first().failed_columns == [column]
