-- hospital_load: DuckDB statement over the tables registered as views.
WITH departments_f AS (SELECT dept_id, dept_id::VARCHAR AS row_key, dept_id IS NULL AS "nn_departments_dept_id", coalesce((length(rtrim(department_name, ' ')) + length(regexp_replace(rtrim(department_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_departments_department_name", EXISTS (SELECT 1 FROM (SELECT dept_id AS k0 FROM departments s WHERE (dept_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (dept_id)) AS "pk_departments" FROM departments x),
doctors_f AS (SELECT doctor_id, doctor_id::VARCHAR AS row_key, doctor_id IS NULL AS "nn_doctors_doctor_id", first_name IS NULL AS "nn_doctors_first_name", last_name IS NULL AS "nn_doctors_last_name", specialization IS NULL AS "nn_doctors_specialization", phone_number IS NULL AS "nn_doctors_phone_number", email IS NULL AS "nn_doctors_email", coalesce((length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_doctors_first_name", coalesce((length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_doctors_last_name", coalesce((length(rtrim(specialization, ' ')) + length(regexp_replace(rtrim(specialization, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_doctors_specialization", coalesce((length(rtrim(email, ' ')) + length(regexp_replace(rtrim(email, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_doctors_email", coalesce(strpos(email, '@') = 0, false) AS "ck_doctors_email", EXISTS (SELECT 1 FROM (SELECT doctor_id AS k0 FROM doctors s WHERE (doctor_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (doctor_id)) AS "pk_doctors", EXISTS (SELECT 1 FROM (SELECT phone_number AS v FROM doctors s GROUP BY 1 HAVING count(*) > 1) d WHERE d.v IS NOT DISTINCT FROM (phone_number)) AS "uq_doctors_phone_number", EXISTS (SELECT 1 FROM (SELECT lower(rtrim(email, ' ')) AS v FROM doctors s GROUP BY 1 HAVING count(*) > 1) d WHERE d.v IS NOT DISTINCT FROM (lower(rtrim(email, ' ')))) AS "uq_doctors_email" FROM doctors x),
payment_methods_f AS (SELECT payment_id, payment_id::VARCHAR AS row_key, payment_id IS NULL AS "nn_payment_methods_payment_id", coalesce(length(rtrim(credit_card, ' ')) > 20, false) AS "len_payment_methods_credit_card", (raw_transaction_date IS NOT NULL AND transaction_date IS NULL) AS "type_payment_methods_transaction_date", (raw_amount IS NOT NULL AND amount IS NULL) AS "type_payment_methods_amount", (raw_pending IS NOT NULL AND pending IS NULL) AS "type_payment_methods_pending", (raw_failed IS NOT NULL AND failed IS NULL) AS "type_payment_methods_failed", (raw_completed IS NOT NULL AND completed IS NULL) AS "type_payment_methods_completed", (raw_cash IS NOT NULL AND cash IS NULL) AS "type_payment_methods_cash", (raw_insurance IS NOT NULL AND insurance IS NULL) AS "type_payment_methods_insurance", coalesce(NOT (amount > 0), false) AS "chk_amount", coalesce(NOT (length(rtrim(credit_card, ' ')) = 16), false) AS "chk_credit_card_length", EXISTS (SELECT 1 FROM (SELECT payment_id AS k0 FROM (SELECT payment_id, credit_card, CASE WHEN regexp_matches(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND NOT starts_with(trim(transaction_date, ' '), '0000') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date, CASE WHEN regexp_matches(trim(amount, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10,2)) END AS amount, CASE WHEN lower(trim(pending, ' ')) = 'true' THEN true WHEN lower(trim(pending, ' ')) = 'false' THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?[0-9]+$') THEN true END AS pending, CASE WHEN lower(trim(failed, ' ')) = 'true' THEN true WHEN lower(trim(failed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?[0-9]+$') THEN true END AS failed, CASE WHEN lower(trim(completed, ' ')) = 'true' THEN true WHEN lower(trim(completed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?[0-9]+$') THEN true END AS completed, CASE WHEN lower(trim(cash, ' ')) = 'true' THEN true WHEN lower(trim(cash, ' ')) = 'false' THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?[0-9]+$') THEN true END AS cash, CASE WHEN lower(trim(insurance, ' ')) = 'true' THEN true WHEN lower(trim(insurance, ' ')) = 'false' THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?[0-9]+$') THEN true END AS insurance, transaction_date AS raw_transaction_date, amount AS raw_amount, pending AS raw_pending, failed AS raw_failed, completed AS raw_completed, cash AS raw_cash, insurance AS raw_insurance FROM payment_methods) s WHERE (payment_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (payment_id)) AS "pk_payment_methods" FROM (SELECT payment_id, credit_card, CASE WHEN regexp_matches(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND NOT starts_with(trim(transaction_date, ' '), '0000') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS transaction_date, CASE WHEN regexp_matches(trim(amount, ' '), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(10,2)) END AS amount, CASE WHEN lower(trim(pending, ' ')) = 'true' THEN true WHEN lower(trim(pending, ' ')) = 'false' THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(pending, ' '), '^[+-]?[0-9]+$') THEN true END AS pending, CASE WHEN lower(trim(failed, ' ')) = 'true' THEN true WHEN lower(trim(failed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(failed, ' '), '^[+-]?[0-9]+$') THEN true END AS failed, CASE WHEN lower(trim(completed, ' ')) = 'true' THEN true WHEN lower(trim(completed, ' ')) = 'false' THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(completed, ' '), '^[+-]?[0-9]+$') THEN true END AS completed, CASE WHEN lower(trim(cash, ' ')) = 'true' THEN true WHEN lower(trim(cash, ' ')) = 'false' THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(cash, ' '), '^[+-]?[0-9]+$') THEN true END AS cash, CASE WHEN lower(trim(insurance, ' ')) = 'true' THEN true WHEN lower(trim(insurance, ' ')) = 'false' THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?0+$') THEN false WHEN regexp_matches(trim(insurance, ' '), '^[+-]?[0-9]+$') THEN true END AS insurance, transaction_date AS raw_transaction_date, amount AS raw_amount, pending AS raw_pending, failed AS raw_failed, completed AS raw_completed, cash AS raw_cash, insurance AS raw_insurance FROM payment_methods) x),
staff_f AS (SELECT staff_id, staff_id::VARCHAR AS row_key, staff_id IS NULL AS "nn_staff_staff_id", staff_name IS NULL AS "nn_staff_staff_name", coalesce((length(rtrim(staff_name, ' ')) + length(regexp_replace(rtrim(staff_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_staff_staff_name", coalesce((length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) AS "len_staff_phone_number", coalesce(NOT (accountant::INTEGER + admin::INTEGER + receptionist::INTEGER = 1), false) AS "ck_staff_one_role", EXISTS (SELECT 1 FROM (SELECT staff_id AS k0 FROM staff s WHERE (staff_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (staff_id)) AS "pk_staff", EXISTS (SELECT 1 FROM (SELECT lower(rtrim(phone_number, ' ')) AS v FROM staff s GROUP BY 1 HAVING count(*) > 1) d WHERE d.v IS NOT DISTINCT FROM (lower(rtrim(phone_number, ' ')))) AS "uq_staff_phone_number", (dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT dept_id AS k FROM departments_f WHERE NOT ("nn_departments_dept_id" OR "len_departments_department_name" OR "pk_departments")) pk WHERE pk.k = dept_id)) AS "fk_staff_dept_id" FROM staff x),
nurse_f AS (SELECT id_nurse, id_nurse::VARCHAR AS row_key, id_nurse IS NULL AS "nn_nurse_id_nurse", name_nurse IS NULL AS "nn_nurse_name_nurse", email IS NULL AS "nn_nurse_email", phone_number IS NULL AS "nn_nurse_phone_number", gender IS NULL AS "nn_nurse_gender", dob IS NULL AS "nn_nurse_dob", department_id IS NULL AS "nn_nurse_department_id", coalesce((length(rtrim(name_nurse, ' ')) + length(regexp_replace(rtrim(name_nurse, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_nurse_name_nurse", coalesce((length(rtrim(email, ' ')) + length(regexp_replace(rtrim(email, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_nurse_email", coalesce((length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) AS "len_nurse_phone_number", coalesce((length(rtrim(gender, ' ')) + length(regexp_replace(rtrim(gender, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10, false) AS "len_nurse_gender", coalesce(lower(rtrim(gender, ' ')) NOT IN ('male', 'female'), false) AS "ck_nurse_gender", coalesce(NOT (dob::TIMESTAMP < TIMESTAMP '2025-06-30 12:00:00'), false) AS "ck_nurse_dob", EXISTS (SELECT 1 FROM (SELECT id_nurse AS k0 FROM nurse s WHERE (id_nurse) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (id_nurse)) AS "pk_nurse", EXISTS (SELECT 1 FROM (SELECT lower(rtrim(email, ' ')) AS v FROM nurse s GROUP BY 1 HAVING count(*) > 1) d WHERE d.v IS NOT DISTINCT FROM (lower(rtrim(email, ' ')))) AS "uq_nurse_email", EXISTS (SELECT 1 FROM (SELECT lower(rtrim(phone_number, ' ')) AS v FROM nurse s GROUP BY 1 HAVING count(*) > 1) d WHERE d.v IS NOT DISTINCT FROM (lower(rtrim(phone_number, ' ')))) AS "uq_nurse_phone_number", (department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT dept_id AS k FROM departments_f WHERE NOT ("nn_departments_dept_id" OR "len_departments_department_name" OR "pk_departments")) pk WHERE pk.k = department_id)) AS "fk_nurse_department_id" FROM nurse x),
patients_f AS (SELECT patient_id, patient_id::VARCHAR AS row_key, patient_id IS NULL AS "nn_patients_patient_id", first_name IS NULL AS "nn_patients_first_name", last_name IS NULL AS "nn_patients_last_name", dob IS NULL AS "nn_patients_dob", gender IS NULL AS "nn_patients_gender", coalesce((length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_patients_first_name", coalesce((length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100, false) AS "len_patients_last_name", coalesce((length(rtrim(gender, ' ')) + length(regexp_replace(rtrim(gender, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10, false) AS "len_patients_gender", coalesce((length(rtrim(address, ' ')) + length(regexp_replace(rtrim(address, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 200, false) AS "len_patients_address", coalesce(lower(rtrim(gender, ' ')) NOT IN ('male', 'female'), false) AS "ck_patients_gender", coalesce(NOT (dob::TIMESTAMP < TIMESTAMP '2025-06-30 12:00:00'), false) AS "ck_patients_dob", EXISTS (SELECT 1 FROM (SELECT patient_id AS k0 FROM patients s WHERE (patient_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (patient_id)) AS "pk_patients", (nurse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id_nurse AS k FROM nurse_f WHERE NOT ("nn_nurse_id_nurse" OR "nn_nurse_name_nurse" OR "nn_nurse_email" OR "nn_nurse_phone_number" OR "nn_nurse_gender" OR "nn_nurse_dob" OR "nn_nurse_department_id" OR "len_nurse_name_nurse" OR "len_nurse_email" OR "len_nurse_phone_number" OR "len_nurse_gender" OR "ck_nurse_gender" OR "ck_nurse_dob" OR "pk_nurse" OR "uq_nurse_email" OR "uq_nurse_phone_number" OR "fk_nurse_department_id")) pk WHERE pk.k = nurse_id)) AS "fk_patients_nurse_id" FROM patients x),
patient_phone_f AS (SELECT patient_id, patient_id::VARCHAR || '|' || phone_number AS row_key, patient_id IS NULL AS "nn_patient_phone_patient_id", phone_number IS NULL AS "nn_patient_phone_phone_number", coalesce((length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20, false) AS "len_patient_phone_phone_number", EXISTS (SELECT 1 FROM (SELECT patient_id AS k0, lower(rtrim(phone_number, ' ')) AS k1 FROM patient_phone s WHERE (patient_id) IS NOT NULL AND (lower(rtrim(phone_number, ' '))) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (patient_id) AND d.k1 = (lower(rtrim(phone_number, ' ')))) AS "pk_patient_phone", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_patient_phone_patient_id" FROM patient_phone x),
patients_doctors_f AS (SELECT patient_id, doctor_id, patient_id::VARCHAR || '|' || doctor_id::VARCHAR AS row_key, patient_id IS NULL AS "nn_patients_doctors_patient_id", doctor_id IS NULL AS "nn_patients_doctors_doctor_id", EXISTS (SELECT 1 FROM (SELECT patient_id AS k0, doctor_id AS k1 FROM patients_doctors s WHERE (patient_id) IS NOT NULL AND (doctor_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (patient_id) AND d.k1 = (doctor_id)) AS "pk_patients_doctors", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_patients_doctors_patient_id", (doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT doctor_id AS k FROM doctors_f WHERE NOT ("nn_doctors_doctor_id" OR "nn_doctors_first_name" OR "nn_doctors_last_name" OR "nn_doctors_specialization" OR "nn_doctors_phone_number" OR "nn_doctors_email" OR "len_doctors_first_name" OR "len_doctors_last_name" OR "len_doctors_specialization" OR "len_doctors_email" OR "ck_doctors_email" OR "pk_doctors" OR "uq_doctors_phone_number" OR "uq_doctors_email")) pk WHERE pk.k = doctor_id)) AS "fk_patients_doctors_doctor_id" FROM patients_doctors x),
appointments_f AS (SELECT appointment_id, appointment_id::VARCHAR AS row_key, appointment_id IS NULL AS "nn_appointments_appointment_id", (time IS NOT NULL AND NOT coalesce(regexp_matches(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$') AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), '') AS INTEGER), 0) <= 59, false)) AS "type_appointments_time", coalesce(NOT (confirmed::INTEGER + completed::INTEGER + canceled::INTEGER <= 1), false) AS "chk_status", EXISTS (SELECT 1 FROM (SELECT appointment_id AS k0 FROM appointments s WHERE (appointment_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (appointment_id)) AS "pk_appointments", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_appointments_patient_id", (doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT doctor_id AS k FROM doctors_f WHERE NOT ("nn_doctors_doctor_id" OR "nn_doctors_first_name" OR "nn_doctors_last_name" OR "nn_doctors_specialization" OR "nn_doctors_phone_number" OR "nn_doctors_email" OR "len_doctors_first_name" OR "len_doctors_last_name" OR "len_doctors_specialization" OR "len_doctors_email" OR "ck_doctors_email" OR "pk_doctors" OR "uq_doctors_phone_number" OR "uq_doctors_email")) pk WHERE pk.k = doctor_id)) AS "fk_appointments_doctor_id" FROM appointments x),
medical_records_f AS (SELECT medical_record_id, medical_record_id::VARCHAR AS row_key, medical_record_id IS NULL AS "nn_medical_records_medical_record_id", patient_id IS NULL AS "nn_medical_records_patient_id", visit_date IS NULL AS "nn_medical_records_visit_date", coalesce(length(rtrim(diagnosis, ' ')) > 255, false) AS "len_medical_records_diagnosis", EXISTS (SELECT 1 FROM (SELECT medical_record_id AS k0 FROM medical_records s WHERE (medical_record_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (medical_record_id)) AS "pk_medical_records", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_medical_records_patient_id" FROM medical_records x),
prescriptions_f AS (SELECT prescription_id, prescription_id::VARCHAR AS row_key, prescription_id IS NULL AS "nn_prescriptions_prescription_id", coalesce(length(rtrim(medication_name, ' ')) > 255, false) AS "len_prescriptions_medication_name", coalesce(length(rtrim(dosage, ' ')) > 100, false) AS "len_prescriptions_dosage", coalesce(NOT (expiry_date > date_prescribed), false) AS "chk_expiry_date", EXISTS (SELECT 1 FROM (SELECT prescription_id AS k0 FROM prescriptions s WHERE (prescription_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (prescription_id)) AS "pk_prescriptions", (doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT doctor_id AS k FROM doctors_f WHERE NOT ("nn_doctors_doctor_id" OR "nn_doctors_first_name" OR "nn_doctors_last_name" OR "nn_doctors_specialization" OR "nn_doctors_phone_number" OR "nn_doctors_email" OR "len_doctors_first_name" OR "len_doctors_last_name" OR "len_doctors_specialization" OR "len_doctors_email" OR "ck_doctors_email" OR "pk_doctors" OR "uq_doctors_phone_number" OR "uq_doctors_email")) pk WHERE pk.k = doctor_id)) AS "fk_prescriptions_doctor_id", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_prescriptions_patient_id" FROM prescriptions x),
patient_payment_f AS (SELECT payment_id, payment_id::VARCHAR AS row_key, payment_id IS NULL AS "nn_patient_payment_payment_id", EXISTS (SELECT 1 FROM (SELECT payment_id AS k0 FROM patient_payment s WHERE (payment_id) IS NOT NULL GROUP BY ALL HAVING count(*) > 1) d WHERE d.k0 = (payment_id)) AS "pk_patient_payment", (payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT payment_id AS k FROM payment_methods_f WHERE NOT ("nn_payment_methods_payment_id" OR "len_payment_methods_credit_card" OR "type_payment_methods_transaction_date" OR "type_payment_methods_amount" OR "type_payment_methods_pending" OR "type_payment_methods_failed" OR "type_payment_methods_completed" OR "type_payment_methods_cash" OR "type_payment_methods_insurance" OR "chk_amount" OR "chk_credit_card_length" OR "pk_payment_methods")) pk WHERE pk.k = payment_id)) AS "fk_patient_payment_payment_id", (patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT patient_id AS k FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")) pk WHERE pk.k = patient_id)) AS "fk_patient_payment_patient_id" FROM patient_payment x)
SELECT 'departments' AS table_name, 'nn_departments_dept_id' AS rule, count(*)::BIGINT AS n_rows FROM departments_f WHERE "nn_departments_dept_id" HAVING count(*) > 0
UNION ALL
SELECT 'departments' AS table_name, 'len_departments_department_name' AS rule, count(*)::BIGINT AS n_rows FROM departments_f WHERE "len_departments_department_name" HAVING count(*) > 0
UNION ALL
SELECT 'departments' AS table_name, 'pk_departments' AS rule, count(*)::BIGINT AS n_rows FROM departments_f WHERE "pk_departments" HAVING count(*) > 0
UNION ALL
SELECT 'departments', 'accepted', count(*)::BIGINT FROM departments_f WHERE NOT ("nn_departments_dept_id" OR "len_departments_department_name" OR "pk_departments")
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_doctor_id' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_doctor_id" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_first_name' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_first_name" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_last_name' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_last_name" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_specialization' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_specialization" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'nn_doctors_email' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "nn_doctors_email" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'len_doctors_first_name' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "len_doctors_first_name" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'len_doctors_last_name' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "len_doctors_last_name" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'len_doctors_specialization' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "len_doctors_specialization" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'len_doctors_email' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "len_doctors_email" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'ck_doctors_email' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "ck_doctors_email" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'pk_doctors' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "pk_doctors" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'uq_doctors_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "uq_doctors_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'doctors' AS table_name, 'uq_doctors_email' AS rule, count(*)::BIGINT AS n_rows FROM doctors_f WHERE "uq_doctors_email" HAVING count(*) > 0
UNION ALL
SELECT 'doctors', 'accepted', count(*)::BIGINT FROM doctors_f WHERE NOT ("nn_doctors_doctor_id" OR "nn_doctors_first_name" OR "nn_doctors_last_name" OR "nn_doctors_specialization" OR "nn_doctors_phone_number" OR "nn_doctors_email" OR "len_doctors_first_name" OR "len_doctors_last_name" OR "len_doctors_specialization" OR "len_doctors_email" OR "ck_doctors_email" OR "pk_doctors" OR "uq_doctors_phone_number" OR "uq_doctors_email")
UNION ALL
SELECT 'payment_methods' AS table_name, 'nn_payment_methods_payment_id' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "nn_payment_methods_payment_id" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'len_payment_methods_credit_card' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "len_payment_methods_credit_card" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_transaction_date' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_transaction_date" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_amount' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_amount" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_pending' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_pending" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_failed' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_failed" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_completed' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_completed" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_cash' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_cash" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'type_payment_methods_insurance' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "type_payment_methods_insurance" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'chk_amount' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "chk_amount" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'chk_credit_card_length' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "chk_credit_card_length" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods' AS table_name, 'pk_payment_methods' AS rule, count(*)::BIGINT AS n_rows FROM payment_methods_f WHERE "pk_payment_methods" HAVING count(*) > 0
UNION ALL
SELECT 'payment_methods', 'accepted', count(*)::BIGINT FROM payment_methods_f WHERE NOT ("nn_payment_methods_payment_id" OR "len_payment_methods_credit_card" OR "type_payment_methods_transaction_date" OR "type_payment_methods_amount" OR "type_payment_methods_pending" OR "type_payment_methods_failed" OR "type_payment_methods_completed" OR "type_payment_methods_cash" OR "type_payment_methods_insurance" OR "chk_amount" OR "chk_credit_card_length" OR "pk_payment_methods")
UNION ALL
SELECT 'staff' AS table_name, 'nn_staff_staff_id' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "nn_staff_staff_id" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'nn_staff_staff_name' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "nn_staff_staff_name" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'len_staff_staff_name' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "len_staff_staff_name" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'len_staff_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "len_staff_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'ck_staff_one_role' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "ck_staff_one_role" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'pk_staff' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "pk_staff" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'uq_staff_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "uq_staff_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'staff' AS table_name, 'fk_staff_dept_id' AS rule, count(*)::BIGINT AS n_rows FROM staff_f WHERE "fk_staff_dept_id" HAVING count(*) > 0
UNION ALL
SELECT 'staff', 'accepted', count(*)::BIGINT FROM staff_f WHERE NOT ("nn_staff_staff_id" OR "nn_staff_staff_name" OR "len_staff_staff_name" OR "len_staff_phone_number" OR "ck_staff_one_role" OR "pk_staff" OR "uq_staff_phone_number" OR "fk_staff_dept_id")
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_id_nurse' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_id_nurse" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_name_nurse' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_name_nurse" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_email' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_email" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_gender' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_gender" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_dob' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_dob" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'nn_nurse_department_id' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "nn_nurse_department_id" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'len_nurse_name_nurse' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "len_nurse_name_nurse" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'len_nurse_email' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "len_nurse_email" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'len_nurse_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "len_nurse_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'len_nurse_gender' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "len_nurse_gender" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'ck_nurse_gender' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "ck_nurse_gender" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'ck_nurse_dob' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "ck_nurse_dob" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'pk_nurse' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "pk_nurse" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'uq_nurse_email' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "uq_nurse_email" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'uq_nurse_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "uq_nurse_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'nurse' AS table_name, 'fk_nurse_department_id' AS rule, count(*)::BIGINT AS n_rows FROM nurse_f WHERE "fk_nurse_department_id" HAVING count(*) > 0
UNION ALL
SELECT 'nurse', 'accepted', count(*)::BIGINT FROM nurse_f WHERE NOT ("nn_nurse_id_nurse" OR "nn_nurse_name_nurse" OR "nn_nurse_email" OR "nn_nurse_phone_number" OR "nn_nurse_gender" OR "nn_nurse_dob" OR "nn_nurse_department_id" OR "len_nurse_name_nurse" OR "len_nurse_email" OR "len_nurse_phone_number" OR "len_nurse_gender" OR "ck_nurse_gender" OR "ck_nurse_dob" OR "pk_nurse" OR "uq_nurse_email" OR "uq_nurse_phone_number" OR "fk_nurse_department_id")
UNION ALL
SELECT 'patients' AS table_name, 'nn_patients_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "nn_patients_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'nn_patients_first_name' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "nn_patients_first_name" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'nn_patients_last_name' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "nn_patients_last_name" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'nn_patients_dob' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "nn_patients_dob" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'nn_patients_gender' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "nn_patients_gender" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'len_patients_first_name' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "len_patients_first_name" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'len_patients_last_name' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "len_patients_last_name" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'len_patients_gender' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "len_patients_gender" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'len_patients_address' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "len_patients_address" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'ck_patients_gender' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "ck_patients_gender" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'ck_patients_dob' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "ck_patients_dob" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'pk_patients' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "pk_patients" HAVING count(*) > 0
UNION ALL
SELECT 'patients' AS table_name, 'fk_patients_nurse_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_f WHERE "fk_patients_nurse_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients', 'accepted', count(*)::BIGINT FROM patients_f WHERE NOT ("nn_patients_patient_id" OR "nn_patients_first_name" OR "nn_patients_last_name" OR "nn_patients_dob" OR "nn_patients_gender" OR "len_patients_first_name" OR "len_patients_last_name" OR "len_patients_gender" OR "len_patients_address" OR "ck_patients_gender" OR "ck_patients_dob" OR "pk_patients" OR "fk_patients_nurse_id")
UNION ALL
SELECT 'patient_phone' AS table_name, 'nn_patient_phone_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patient_phone_f WHERE "nn_patient_phone_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patient_phone' AS table_name, 'nn_patient_phone_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM patient_phone_f WHERE "nn_patient_phone_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'patient_phone' AS table_name, 'len_patient_phone_phone_number' AS rule, count(*)::BIGINT AS n_rows FROM patient_phone_f WHERE "len_patient_phone_phone_number" HAVING count(*) > 0
UNION ALL
SELECT 'patient_phone' AS table_name, 'pk_patient_phone' AS rule, count(*)::BIGINT AS n_rows FROM patient_phone_f WHERE "pk_patient_phone" HAVING count(*) > 0
UNION ALL
SELECT 'patient_phone' AS table_name, 'fk_patient_phone_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patient_phone_f WHERE "fk_patient_phone_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patient_phone', 'accepted', count(*)::BIGINT FROM patient_phone_f WHERE NOT ("nn_patient_phone_patient_id" OR "nn_patient_phone_phone_number" OR "len_patient_phone_phone_number" OR "pk_patient_phone" OR "fk_patient_phone_patient_id")
UNION ALL
SELECT 'patients_doctors' AS table_name, 'nn_patients_doctors_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_doctors_f WHERE "nn_patients_doctors_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients_doctors' AS table_name, 'nn_patients_doctors_doctor_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_doctors_f WHERE "nn_patients_doctors_doctor_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients_doctors' AS table_name, 'pk_patients_doctors' AS rule, count(*)::BIGINT AS n_rows FROM patients_doctors_f WHERE "pk_patients_doctors" HAVING count(*) > 0
UNION ALL
SELECT 'patients_doctors' AS table_name, 'fk_patients_doctors_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_doctors_f WHERE "fk_patients_doctors_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients_doctors' AS table_name, 'fk_patients_doctors_doctor_id' AS rule, count(*)::BIGINT AS n_rows FROM patients_doctors_f WHERE "fk_patients_doctors_doctor_id" HAVING count(*) > 0
UNION ALL
SELECT 'patients_doctors', 'accepted', count(*)::BIGINT FROM patients_doctors_f WHERE NOT ("nn_patients_doctors_patient_id" OR "nn_patients_doctors_doctor_id" OR "pk_patients_doctors" OR "fk_patients_doctors_patient_id" OR "fk_patients_doctors_doctor_id")
UNION ALL
SELECT 'appointments' AS table_name, 'nn_appointments_appointment_id' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "nn_appointments_appointment_id" HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, 'type_appointments_time' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "type_appointments_time" HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, 'chk_status' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "chk_status" HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, 'pk_appointments' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "pk_appointments" HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, 'fk_appointments_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "fk_appointments_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'appointments' AS table_name, 'fk_appointments_doctor_id' AS rule, count(*)::BIGINT AS n_rows FROM appointments_f WHERE "fk_appointments_doctor_id" HAVING count(*) > 0
UNION ALL
SELECT 'appointments', 'accepted', count(*)::BIGINT FROM appointments_f WHERE NOT ("nn_appointments_appointment_id" OR "type_appointments_time" OR "chk_status" OR "pk_appointments" OR "fk_appointments_patient_id" OR "fk_appointments_doctor_id")
UNION ALL
SELECT 'medical_records' AS table_name, 'nn_medical_records_medical_record_id' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "nn_medical_records_medical_record_id" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records' AS table_name, 'nn_medical_records_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "nn_medical_records_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records' AS table_name, 'nn_medical_records_visit_date' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "nn_medical_records_visit_date" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records' AS table_name, 'len_medical_records_diagnosis' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "len_medical_records_diagnosis" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records' AS table_name, 'pk_medical_records' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "pk_medical_records" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records' AS table_name, 'fk_medical_records_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM medical_records_f WHERE "fk_medical_records_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'medical_records', 'accepted', count(*)::BIGINT FROM medical_records_f WHERE NOT ("nn_medical_records_medical_record_id" OR "nn_medical_records_patient_id" OR "nn_medical_records_visit_date" OR "len_medical_records_diagnosis" OR "pk_medical_records" OR "fk_medical_records_patient_id")
UNION ALL
SELECT 'prescriptions' AS table_name, 'nn_prescriptions_prescription_id' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "nn_prescriptions_prescription_id" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'len_prescriptions_medication_name' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "len_prescriptions_medication_name" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'len_prescriptions_dosage' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "len_prescriptions_dosage" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'chk_expiry_date' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "chk_expiry_date" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'pk_prescriptions' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "pk_prescriptions" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'fk_prescriptions_doctor_id' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "fk_prescriptions_doctor_id" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions' AS table_name, 'fk_prescriptions_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM prescriptions_f WHERE "fk_prescriptions_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'prescriptions', 'accepted', count(*)::BIGINT FROM prescriptions_f WHERE NOT ("nn_prescriptions_prescription_id" OR "len_prescriptions_medication_name" OR "len_prescriptions_dosage" OR "chk_expiry_date" OR "pk_prescriptions" OR "fk_prescriptions_doctor_id" OR "fk_prescriptions_patient_id")
UNION ALL
SELECT 'patient_payment' AS table_name, 'nn_patient_payment_payment_id' AS rule, count(*)::BIGINT AS n_rows FROM patient_payment_f WHERE "nn_patient_payment_payment_id" HAVING count(*) > 0
UNION ALL
SELECT 'patient_payment' AS table_name, 'pk_patient_payment' AS rule, count(*)::BIGINT AS n_rows FROM patient_payment_f WHERE "pk_patient_payment" HAVING count(*) > 0
UNION ALL
SELECT 'patient_payment' AS table_name, 'fk_patient_payment_payment_id' AS rule, count(*)::BIGINT AS n_rows FROM patient_payment_f WHERE "fk_patient_payment_payment_id" HAVING count(*) > 0
UNION ALL
SELECT 'patient_payment' AS table_name, 'fk_patient_payment_patient_id' AS rule, count(*)::BIGINT AS n_rows FROM patient_payment_f WHERE "fk_patient_payment_patient_id" HAVING count(*) > 0
UNION ALL
SELECT 'patient_payment', 'accepted', count(*)::BIGINT FROM patient_payment_f WHERE NOT ("nn_patient_payment_payment_id" OR "pk_patient_payment" OR "fk_patient_payment_payment_id" OR "fk_patient_payment_patient_id")
