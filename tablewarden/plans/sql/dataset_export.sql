-- dataset_export: DuckDB statement over the tables registered as views.
SELECT 'departments' AS table_name, count(*)::BIGINT AS n_rows, 2::INTEGER AS n_columns FROM departments
UNION ALL
SELECT 'staff' AS table_name, count(*)::BIGINT AS n_rows, 7::INTEGER AS n_columns FROM staff
UNION ALL
SELECT 'doctors' AS table_name, count(*)::BIGINT AS n_rows, 6::INTEGER AS n_columns FROM doctors
UNION ALL
SELECT 'nurse' AS table_name, count(*)::BIGINT AS n_rows, 7::INTEGER AS n_columns FROM nurse
UNION ALL
SELECT 'patients' AS table_name, count(*)::BIGINT AS n_rows, 7::INTEGER AS n_columns FROM patients
UNION ALL
SELECT 'patient_phone' AS table_name, count(*)::BIGINT AS n_rows, 2::INTEGER AS n_columns FROM patient_phone
UNION ALL
SELECT 'patients_doctors' AS table_name, count(*)::BIGINT AS n_rows, 2::INTEGER AS n_columns FROM patients_doctors
UNION ALL
SELECT 'appointments' AS table_name, count(*)::BIGINT AS n_rows, 8::INTEGER AS n_columns FROM appointments
UNION ALL
SELECT 'medical_records' AS table_name, count(*)::BIGINT AS n_rows, 5::INTEGER AS n_columns FROM medical_records
UNION ALL
SELECT 'prescriptions' AS table_name, count(*)::BIGINT AS n_rows, 8::INTEGER AS n_columns FROM prescriptions
UNION ALL
SELECT 'payment_methods' AS table_name, count(*)::BIGINT AS n_rows, 9::INTEGER AS n_columns FROM payment_methods
UNION ALL
SELECT 'patient_payment' AS table_name, count(*)::BIGINT AS n_rows, 2::INTEGER AS n_columns FROM patient_payment
