"""The shipped configuration: a 20-table hospital database.

Every table, column, type, bound, default, CHECK, key and foreign key below is
the declared schema of the hospital model.  Identifier columns are 64-bit
integers except the department ids, which are 32-bit.  ``payment_methods``
arrives as a raw text export and is converted on load, and the appointment
``time`` arrives as text and is normalised to the fixed-width time form.
"""

from __future__ import annotations

from tablewarden.model import Check, Col, ForeignKey, Schema, Table

# Instant the past-date checks compare against in the shipped jobs (UTC).
DEFAULT_AS_OF = "2025-06-30 12:00:00"

# Gender values allowed by the patient and nurse checks, compared case-insensitively.
GENDER_VALUES = ("male", "female")


def _fk(column: str, parent: str, parent_column: str | None = None) -> ForeignKey:
    return ForeignKey(column, parent, parent_column or column)


STAFF = Table(
    "staff",
    (
        Col("staff_id", "bigint"),
        Col("staff_name", "string", nullable=False, max_len=100),
        Col("accountant", "boolean", default=False),
        Col("admin", "boolean", default=False),
        Col("receptionist", "boolean", default=False),
        Col("phone_number", "string", max_len=20),
        Col("dept_id", "int"),
    ),
    primary_key=("staff_id",),
    unique=("phone_number",),
    checks=(Check("ck_staff_one_role", "exactly_one", ("accountant", "admin", "receptionist")),),
    foreign_keys=(_fk("dept_id", "departments"),),
)

DEPARTMENTS = Table(
    "departments",
    (Col("dept_id", "int"), Col("department_name", "string", max_len=100)),
    primary_key=("dept_id",),
)

DEPARTMENT_DOCTOR = Table(
    "department_doctor",
    (Col("dept_id", "int"), Col("doctor_id", "bigint")),
    primary_key=("dept_id", "doctor_id"),
    foreign_keys=(_fk("dept_id", "departments"), _fk("doctor_id", "doctors")),
)

DEPARTMENT_LOCATION = Table(
    "department_location",
    (Col("dept_id", "int"), Col("location", "string", max_len=100)),
    primary_key=("dept_id", "location"),
    foreign_keys=(_fk("dept_id", "departments"),),
)

DOCTORS = Table(
    "doctors",
    (
        Col("doctor_id", "bigint"),
        Col("first_name", "string", nullable=False, max_len=100),
        Col("last_name", "string", nullable=False, max_len=100),
        Col("specialization", "string", nullable=False, max_len=100),
        Col("phone_number", "bigint", nullable=False),
        Col("email", "string", nullable=False, max_len=100),
    ),
    primary_key=("doctor_id",),
    unique=("phone_number", "email"),
    checks=(Check("ck_doctors_email", "contains", ("email",), "@"),),
)

PATIENTS = Table(
    "patients",
    (
        Col("patient_id", "bigint"),
        Col("first_name", "string", nullable=False, max_len=100),
        Col("last_name", "string", nullable=False, max_len=100),
        Col("dob", "date", nullable=False),
        Col("gender", "string", nullable=False, max_len=10),
        Col("address", "string", max_len=200),
        Col("nurse_id", "bigint"),
    ),
    primary_key=("patient_id",),
    checks=(
        Check("ck_patients_gender", "in_set", ("gender",), GENDER_VALUES),
        Check("ck_patients_dob", "before_as_of", ("dob",)),
    ),
    foreign_keys=(_fk("nurse_id", "nurse", "id_nurse"),),
)

PATIENTS_DOCTORS = Table(
    "patients_doctors",
    (Col("patient_id", "bigint"), Col("doctor_id", "bigint")),
    primary_key=("patient_id", "doctor_id"),
    foreign_keys=(_fk("patient_id", "patients"), _fk("doctor_id", "doctors")),
)

NURSE = Table(
    "nurse",
    (
        Col("id_nurse", "bigint"),
        Col("name_nurse", "string", nullable=False, max_len=100),
        Col("email", "string", nullable=False, max_len=100),
        Col("phone_number", "string", nullable=False, max_len=20),
        Col("gender", "string", nullable=False, max_len=10),
        Col("dob", "date", nullable=False),
        Col("department_id", "int", nullable=False),
    ),
    primary_key=("id_nurse",),
    unique=("email", "phone_number"),
    checks=(
        Check("ck_nurse_gender", "in_set", ("gender",), GENDER_VALUES),
        Check("ck_nurse_dob", "before_as_of", ("dob",)),
    ),
    foreign_keys=(_fk("department_id", "departments", "dept_id"),),
)

PATIENT_PHONE = Table(
    "patient_phone",
    (Col("patient_id", "bigint"), Col("phone_number", "string", max_len=20)),
    primary_key=("patient_id", "phone_number"),
    foreign_keys=(_fk("patient_id", "patients"),),
)

MEDICAL_RECORDS = Table(
    "medical_records",
    (
        Col("medical_record_id", "bigint"),
        Col("patient_id", "bigint", nullable=False),
        Col("visit_date", "date", nullable=False),
        Col("symptoms", "string"),
        Col("diagnosis", "string", max_len=255, utf16=False),
    ),
    primary_key=("medical_record_id",),
    foreign_keys=(_fk("patient_id", "patients"),),
)

MEDIC_DOCTORS = Table(
    "medic_doctors",
    (Col("medic_record_id", "bigint"), Col("doctor_id", "bigint")),
    primary_key=("medic_record_id", "doctor_id"),
    foreign_keys=(
        _fk("medic_record_id", "medical_records", "medical_record_id"),
        _fk("doctor_id", "doctors"),
    ),
)

INSURANCE_PROVIDERS = Table(
    "insurance_providers",
    (
        Col("provider_id", "bigint"),
        Col("provider_name", "string", nullable=False, max_len=100, utf16=False),
        Col("email", "string", nullable=False, max_len=100, utf16=False),
        Col("insurance_type", "string", nullable=False, max_len=50, utf16=False),
        Col("phone_number", "string", nullable=False, max_len=20, utf16=False),
    ),
    primary_key=("provider_id",),
    unique=("email", "phone_number"),
    checks=(Check("ck_insurance_providers_email", "contains", ("email",), "@"),),
)

INSURANCE_PROVIDERS_PATIENT = Table(
    "insurance_providers_patient",
    (Col("patient_id", "bigint"), Col("provider_id", "bigint")),
    primary_key=("patient_id", "provider_id"),
    foreign_keys=(_fk("patient_id", "patients"), _fk("provider_id", "insurance_providers")),
)

APPOINTMENTS = Table(
    "appointments",
    (
        Col("appointment_id", "bigint"),
        Col("time", "time", raw=True),
        Col("date", "date"),
        Col("patient_id", "bigint"),
        Col("doctor_id", "bigint"),
        Col("confirmed", "boolean"),
        Col("completed", "boolean"),
        Col("canceled", "boolean"),
    ),
    primary_key=("appointment_id",),
    checks=(Check("chk_status", "at_most_one", ("confirmed", "completed", "canceled")),),
    foreign_keys=(_fk("patient_id", "patients"), _fk("doctor_id", "doctors")),
)

PRESCRIPTIONS = Table(
    "prescriptions",
    (
        Col("prescription_id", "bigint"),
        Col("doctor_id", "bigint"),
        Col("patient_id", "bigint"),
        Col("date_prescribed", "date"),
        Col("medication_name", "string", max_len=255, utf16=False),
        Col("expiry_date", "date"),
        Col("dosage", "string", max_len=100, utf16=False),
        Col("instructions", "string"),
    ),
    primary_key=("prescription_id",),
    checks=(Check("chk_expiry_date", "after", ("date_prescribed", "expiry_date")),),
    foreign_keys=(_fk("doctor_id", "doctors"), _fk("patient_id", "patients")),
)

PRESCRIPTIONS_PATIENT = Table(
    "prescriptions_patient",
    (Col("prescription_id", "bigint"), Col("patient_id", "bigint")),
    primary_key=("prescription_id", "patient_id"),
    foreign_keys=(_fk("prescription_id", "prescriptions"), _fk("patient_id", "patients")),
)

PAYMENT_METHODS = Table(
    "payment_methods",
    (
        Col("payment_id", "bigint"),
        Col("credit_card", "string", max_len=20, utf16=False),
        Col("transaction_date", "date", raw=True),
        Col("amount", "decimal(10,2)", raw=True),
        Col("pending", "boolean", raw=True),
        Col("failed", "boolean", raw=True),
        Col("completed", "boolean", raw=True),
        Col("cash", "boolean", raw=True),
        Col("insurance", "boolean", raw=True),
    ),
    primary_key=("payment_id",),
    checks=(
        Check("chk_amount", "positive", ("amount",)),
        Check("chk_credit_card_length", "exact_length", ("credit_card",), 16),
    ),
)

REVIEWS = Table(
    "reviews",
    (
        Col("review_id", "bigint"),
        Col("date_submitted", "date"),
        Col("rating", "int"),
        Col("patient_id", "bigint"),
    ),
    primary_key=("review_id",),
    checks=(Check("ck_reviews_rating", "between", ("rating",), (1, 5)),),
    foreign_keys=(_fk("patient_id", "patients"),),
)

REVIEWS_COMMENT = Table(
    "reviews_comment",
    (Col("review_id", "bigint"), Col("comment", "string", max_len=1000, utf16=False)),
    primary_key=("review_id", "comment"),
    foreign_keys=(_fk("review_id", "reviews"),),
)

PATIENT_PAYMENT = Table(
    "patient_payment",
    (Col("payment_id", "bigint"), Col("patient_id", "bigint")),
    primary_key=("payment_id",),
    foreign_keys=(_fk("payment_id", "payment_methods"), _fk("patient_id", "patients")),
)

HOSPITAL = Schema(
    "hospital",
    (
        STAFF,
        DEPARTMENTS,
        DEPARTMENT_DOCTOR,
        DEPARTMENT_LOCATION,
        DOCTORS,
        PATIENTS,
        PATIENTS_DOCTORS,
        NURSE,
        PATIENT_PHONE,
        MEDICAL_RECORDS,
        MEDIC_DOCTORS,
        INSURANCE_PROVIDERS,
        INSURANCE_PROVIDERS_PATIENT,
        APPOINTMENTS,
        PRESCRIPTIONS,
        PRESCRIPTIONS_PATIENT,
        PAYMENT_METHODS,
        REVIEWS,
        REVIEWS_COMMENT,
        PATIENT_PAYMENT,
    ),
)

# The twelve tables a hospital export delivers, in load order (parents first).
EXPORT_TABLES = (
    "departments",
    "doctors",
    "payment_methods",
    "staff",
    "nurse",
    "patients",
    "patient_phone",
    "patients_doctors",
    "appointments",
    "medical_records",
    "prescriptions",
    "patient_payment",
)
