-- check_max_length: DuckDB statement over the tables registered as views.
SELECT 'departments' AS table_name, 'department_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(department_name, ' ')) + length(regexp_replace(rtrim(department_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM departments
UNION ALL
SELECT 'staff' AS table_name, 'staff_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(staff_name, ' ')) + length(regexp_replace(rtrim(staff_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'phone_number' AS column_name, 20::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20)::BIGINT AS n_violations FROM staff
UNION ALL
SELECT 'doctors' AS table_name, 'first_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'last_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'specialization' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(specialization, ' ')) + length(regexp_replace(rtrim(specialization, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'email' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(email, ' ')) + length(regexp_replace(rtrim(email, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM doctors
UNION ALL
SELECT 'nurse' AS table_name, 'name_nurse' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(name_nurse, ' ')) + length(regexp_replace(rtrim(name_nurse, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'email' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(email, ' ')) + length(regexp_replace(rtrim(email, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'phone_number' AS column_name, 20::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20)::BIGINT AS n_violations FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'gender' AS column_name, 10::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(gender, ' ')) + length(regexp_replace(rtrim(gender, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10)::BIGINT AS n_violations FROM nurse
UNION ALL
SELECT 'patients' AS table_name, 'first_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(first_name, ' ')) + length(regexp_replace(rtrim(first_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'last_name' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(last_name, ' ')) + length(regexp_replace(rtrim(last_name, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 100)::BIGINT AS n_violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, 10::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(gender, ' ')) + length(regexp_replace(rtrim(gender, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 10)::BIGINT AS n_violations FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'address' AS column_name, 200::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(address, ' ')) + length(regexp_replace(rtrim(address, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 200)::BIGINT AS n_violations FROM patients
UNION ALL
SELECT 'patient_phone' AS table_name, 'phone_number' AS column_name, 20::INTEGER AS bound, count(*) FILTER (WHERE (length(rtrim(phone_number, ' ')) + length(regexp_replace(rtrim(phone_number, ' '), '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > 20)::BIGINT AS n_violations FROM patient_phone
UNION ALL
SELECT 'medical_records' AS table_name, 'diagnosis' AS column_name, 255::INTEGER AS bound, count(*) FILTER (WHERE length(rtrim(diagnosis, ' ')) > 255)::BIGINT AS n_violations FROM medical_records
UNION ALL
SELECT 'prescriptions' AS table_name, 'medication_name' AS column_name, 255::INTEGER AS bound, count(*) FILTER (WHERE length(rtrim(medication_name, ' ')) > 255)::BIGINT AS n_violations FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'dosage' AS column_name, 100::INTEGER AS bound, count(*) FILTER (WHERE length(rtrim(dosage, ' ')) > 100)::BIGINT AS n_violations FROM prescriptions
UNION ALL
SELECT 'payment_methods' AS table_name, 'credit_card' AS column_name, 20::INTEGER AS bound, count(*) FILTER (WHERE length(rtrim(credit_card, ' ')) > 20)::BIGINT AS n_violations FROM payment_methods
