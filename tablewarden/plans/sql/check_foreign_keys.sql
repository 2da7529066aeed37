-- check_foreign_keys: DuckDB statement over the tables registered as views.
SELECT 'staff' AS child_table, 'dept_id' AS child_column, 'departments' AS parent_table, count(*) FILTER (WHERE dept_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments WHERE departments.dept_id = staff.dept_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE dept_id IS NULL)::BIGINT AS n_null FROM staff
UNION ALL
SELECT 'nurse' AS child_table, 'department_id' AS child_column, 'departments' AS parent_table, count(*) FILTER (WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments WHERE departments.dept_id = nurse.department_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE department_id IS NULL)::BIGINT AS n_null FROM nurse
UNION ALL
SELECT 'patients' AS child_table, 'nurse_id' AS child_column, 'nurse' AS parent_table, count(*) FILTER (WHERE nurse_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nurse WHERE nurse.id_nurse = patients.nurse_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE nurse_id IS NULL)::BIGINT AS n_null FROM patients
UNION ALL
SELECT 'patient_phone' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = patient_phone.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patient_phone
UNION ALL
SELECT 'patients_doctors' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = patients_doctors.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patients_doctors
UNION ALL
SELECT 'patients_doctors' AS child_table, 'doctor_id' AS child_column, 'doctors' AS parent_table, count(*) FILTER (WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors WHERE doctors.doctor_id = patients_doctors.doctor_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS n_null FROM patients_doctors
UNION ALL
SELECT 'medical_records' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = medical_records.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM medical_records
UNION ALL
SELECT 'appointments' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = appointments.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM appointments
UNION ALL
SELECT 'appointments' AS child_table, 'doctor_id' AS child_column, 'doctors' AS parent_table, count(*) FILTER (WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors WHERE doctors.doctor_id = appointments.doctor_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS n_null FROM appointments
UNION ALL
SELECT 'prescriptions' AS child_table, 'doctor_id' AS child_column, 'doctors' AS parent_table, count(*) FILTER (WHERE doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors WHERE doctors.doctor_id = prescriptions.doctor_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE doctor_id IS NULL)::BIGINT AS n_null FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = prescriptions.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM prescriptions
UNION ALL
SELECT 'patient_payment' AS child_table, 'payment_id' AS child_column, 'payment_methods' AS parent_table, count(*) FILTER (WHERE payment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_methods WHERE payment_methods.payment_id = patient_payment.payment_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE payment_id IS NULL)::BIGINT AS n_null FROM patient_payment
UNION ALL
SELECT 'patient_payment' AS child_table, 'patient_id' AS child_column, 'patients' AS parent_table, count(*) FILTER (WHERE patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients WHERE patients.patient_id = patient_payment.patient_id))::BIGINT AS n_orphans, count(*) FILTER (WHERE patient_id IS NULL)::BIGINT AS n_null FROM patient_payment
