-- check_primary_keys: DuckDB statement over the tables registered as views.
SELECT 'departments' AS table_name, dept_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM departments WHERE dept_id IS NOT NULL GROUP BY dept_id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, staff_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, doctor_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM doctors WHERE doctor_id IS NOT NULL GROUP BY doctor_id HAVING count(*) > 1
UNION ALL
SELECT 'nurse' AS table_name, id_nurse::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM nurse WHERE id_nurse IS NOT NULL GROUP BY id_nurse HAVING count(*) > 1
UNION ALL
SELECT 'patients' AS table_name, patient_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'appointments' AS table_name, appointment_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM appointments WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1
UNION ALL
SELECT 'medical_records' AS table_name, medical_record_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM medical_records WHERE medical_record_id IS NOT NULL GROUP BY medical_record_id HAVING count(*) > 1
UNION ALL
SELECT 'prescriptions' AS table_name, prescription_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM prescriptions WHERE prescription_id IS NOT NULL GROUP BY prescription_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_methods' AS table_name, payment_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM payment_methods WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL
SELECT 'patient_payment' AS table_name, payment_id::BIGINT AS key_value, count(*)::BIGINT AS n_rows FROM patient_payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
