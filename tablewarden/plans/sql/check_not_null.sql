-- check_not_null: DuckDB statement over the tables registered as views.
SELECT 'departments' AS table_name, 'dept_id' AS column_name, count(*) FILTER (WHERE dept_id IS NULL)::BIGINT AS n_null FROM departments
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL)::BIGINT AS n_null FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'staff_name' AS column_name, count(*) FILTER (WHERE staff_name IS NULL)::BIGINT AS n_null FROM staff
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'specialization' AS column_name, count(*) FILTER (WHERE specialization IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS n_null FROM doctors
UNION ALL
SELECT 'nurse' AS table_name, 'id_nurse' AS column_name, count(*) FILTER (WHERE id_nurse IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'name_nurse' AS column_name, count(*) FILTER (WHERE name_nurse IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'dob' AS column_name, count(*) FILTER (WHERE dob IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'department_id' AS column_name, count(*) FILTER (WHERE department_id IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dob' AS column_name, count(*) FILTER (WHERE dob IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patient_phone' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patient_phone
UNION ALL
SELECT 'patient_phone' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL)::BIGINT AS n_null FROM patient_phone
UNION ALL
SELECT 'patients_doctors' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patients_doctors
UNION ALL
SELECT 'patients_doctors' AS table_name, 'doctor_id' AS column_name, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS n_null FROM patients_doctors
UNION ALL
SELECT 'medical_records' AS table_name, 'medical_record_id' AS column_name, count(*) FILTER (WHERE medical_record_id IS NULL)::BIGINT AS n_null FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'visit_date' AS column_name, count(*) FILTER (WHERE visit_date IS NULL)::BIGINT AS n_null FROM medical_records
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS column_name, count(*) FILTER (WHERE appointment_id IS NULL)::BIGINT AS n_null FROM appointments
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_id' AS column_name, count(*) FILTER (WHERE prescription_id IS NULL)::BIGINT AS n_null FROM prescriptions
UNION ALL
SELECT 'payment_methods' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS n_null FROM payment_methods
UNION ALL
SELECT 'patient_payment' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS n_null FROM patient_payment
