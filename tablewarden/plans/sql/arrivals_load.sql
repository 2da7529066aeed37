WITH staff_in AS (FROM changes WHERE table_name = 'staff' AND staff_id IS NOT NULL),
doctors_in AS (SELECT * EXCLUDE (phone_number), doctor_phone_number AS phone_number FROM changes WHERE table_name = 'doctors' AND doctor_id IS NOT NULL),
patients_in AS (FROM changes WHERE table_name = 'patients' AND patient_id IS NOT NULL),
appointments_in AS (FROM changes WHERE table_name = 'appointments' AND appointment_id IS NOT NULL),
staff_out AS (SELECT 'staff' AS t, list_filter([
    CASE WHEN staff_name IS NULL THEN 'nn_staff_staff_name' END,
    CASE WHEN length(rtrim(staff_name, ' ')) + length(regexp_replace(rtrim(staff_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_staff_staff_name' END,
    CASE WHEN length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 20 THEN 'len_staff_phone_number' END,
    CASE WHEN NOT admin THEN 'ck_staff_one_role' END,
    CASE WHEN (SELECT count(*) FROM staff_in o WHERE o.staff_id = a.staff_id) > 1 OR EXISTS (FROM staff s WHERE s.staff_id = a.staff_id) THEN 'pk_staff' END,
    CASE WHEN (SELECT count(*) FROM staff_in o WHERE lower(rtrim(o.phone_number, ' ')) IS NOT DISTINCT FROM lower(rtrim(a.phone_number, ' '))) > 1 OR EXISTS (FROM staff s WHERE lower(rtrim(s.phone_number, ' ')) IS NOT DISTINCT FROM lower(rtrim(a.phone_number, ' '))) THEN 'uq_staff_phone_number' END,
    CASE WHEN dept_id IS NOT NULL AND NOT EXISTS (FROM departments p WHERE p.dept_id = a.dept_id) THEN 'fk_staff_dept_id' END], lambda r: r IS NOT NULL) AS rules FROM staff_in a),
doctors_out AS (SELECT 'doctors' AS t, doctor_id, list_filter([
    CASE WHEN first_name IS NULL THEN 'nn_doctors_first_name' END,
    CASE WHEN last_name IS NULL THEN 'nn_doctors_last_name' END,
    CASE WHEN specialization IS NULL THEN 'nn_doctors_specialization' END,
    CASE WHEN phone_number IS NULL THEN 'nn_doctors_phone_number' END,
    CASE WHEN email IS NULL THEN 'nn_doctors_email' END,
    CASE WHEN length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_doctors_first_name' END,
    CASE WHEN length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_doctors_last_name' END,
    CASE WHEN length(rtrim(specialization, ' ')) + length(regexp_replace(rtrim(specialization, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_doctors_specialization' END,
    CASE WHEN length(rtrim(email, ' ')) + length(regexp_replace(rtrim(email, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_doctors_email' END,
    CASE WHEN strpos(email, '@') = 0 THEN 'ck_doctors_email' END,
    CASE WHEN (SELECT count(*) FROM doctors_in o WHERE o.doctor_id = a.doctor_id) > 1 OR EXISTS (FROM doctors s WHERE s.doctor_id = a.doctor_id) THEN 'pk_doctors' END,
    CASE WHEN (SELECT count(*) FROM doctors_in o WHERE o.phone_number IS NOT DISTINCT FROM a.phone_number) > 1 OR EXISTS (FROM doctors s WHERE s.phone_number IS NOT DISTINCT FROM a.phone_number) THEN 'uq_doctors_phone_number' END,
    CASE WHEN (SELECT count(*) FROM doctors_in o WHERE lower(rtrim(o.email, ' ')) IS NOT DISTINCT FROM lower(rtrim(a.email, ' '))) > 1 OR EXISTS (FROM doctors s WHERE lower(rtrim(s.email, ' ')) IS NOT DISTINCT FROM lower(rtrim(a.email, ' '))) THEN 'uq_doctors_email' END], lambda r: r IS NOT NULL) AS rules FROM doctors_in a),
patients_out AS (SELECT 'patients' AS t, patient_id, list_filter([
    CASE WHEN first_name IS NULL THEN 'nn_patients_first_name' END,
    CASE WHEN last_name IS NULL THEN 'nn_patients_last_name' END,
    CASE WHEN dob IS NULL THEN 'nn_patients_dob' END,
    CASE WHEN gender IS NULL THEN 'nn_patients_gender' END,
    CASE WHEN length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_patients_first_name' END,
    CASE WHEN length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 100 THEN 'len_patients_last_name' END,
    CASE WHEN length(rtrim(gender, ' ')) + length(regexp_replace(rtrim(gender, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 10 THEN 'len_patients_gender' END,
    CASE WHEN length(rtrim(address, ' ')) + length(regexp_replace(rtrim(address, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 200 THEN 'len_patients_address' END,
    CASE WHEN lower(rtrim(gender, ' ')) NOT IN ('male', 'female') THEN 'ck_patients_gender' END,
    CASE WHEN dob::TIMESTAMP >= TIMESTAMP '2025-06-30 12:00:00' THEN 'ck_patients_dob' END,
    CASE WHEN (SELECT count(*) FROM patients_in o WHERE o.patient_id = a.patient_id) > 1 OR EXISTS (FROM patients s WHERE s.patient_id = a.patient_id) THEN 'pk_patients' END,
    CASE WHEN nurse_id IS NOT NULL AND NOT EXISTS (FROM nurse p WHERE p.id_nurse = a.nurse_id) THEN 'fk_patients_nurse_id' END], lambda r: r IS NOT NULL) AS rules FROM patients_in a),
appointments_out AS (SELECT 'appointments' AS t, list_filter([
    CASE WHEN NOT regexp_matches(trim(time, ' '), '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,7})?)?$') THEN 'type_appointments_time' END,
    CASE WHEN confirmed::INT + completed::INT + canceled::INT > 1 THEN 'chk_status' END,
    CASE WHEN (SELECT count(*) FROM appointments_in o WHERE o.appointment_id = a.appointment_id) > 1 OR EXISTS (FROM appointments s WHERE s.appointment_id = a.appointment_id) THEN 'pk_appointments' END,
    CASE WHEN patient_id IS NOT NULL AND NOT EXISTS (FROM patients p WHERE p.patient_id = a.patient_id) AND NOT EXISTS (FROM patients_out p WHERE p.patient_id = a.patient_id AND rules = []) THEN 'fk_appointments_patient_id' END,
    CASE WHEN doctor_id IS NOT NULL AND NOT EXISTS (FROM doctors p WHERE p.doctor_id = a.doctor_id) AND NOT EXISTS (FROM doctors_out p WHERE p.doctor_id = a.doctor_id AND rules = []) THEN 'fk_appointments_doctor_id' END], lambda r: r IS NOT NULL) AS rules FROM appointments_in a),
checked AS (SELECT t, rules FROM staff_out UNION ALL SELECT t, rules FROM doctors_out UNION ALL SELECT t, rules FROM patients_out UNION ALL SELECT t, rules FROM appointments_out)
SELECT t AS table_name, rule, count(*) AS n_rows FROM (SELECT t, unnest(rules) AS rule FROM checked) GROUP BY ALL
UNION ALL
SELECT n, 'accepted', (SELECT count(*) FROM checked WHERE t = n AND rules = []) FROM (VALUES ('staff'), ('doctors'), ('patients'), ('appointments')) v(n)
