-- read_declared_tables: DuckDB statement over the tables registered as views.
SELECT 'departments' AS table_name, 'dept_id' AS column_name, 1::INTEGER AS ordinal, 'int' AS data_type, count(*) FILTER (WHERE "dept_id" IS NULL)::BIGINT AS n_nulls FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department_name' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "department_name" IS NULL)::BIGINT AS n_nulls FROM departments
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "staff_id" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'staff_name' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "staff_name" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'accountant' AS column_name, 3::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "accountant" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'admin' AS column_name, 4::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "admin" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'receptionist' AS column_name, 5::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "receptionist" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'phone_number' AS column_name, 6::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "phone_number" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'staff' AS table_name, 'dept_id' AS column_name, 7::INTEGER AS ordinal, 'int' AS data_type, count(*) FILTER (WHERE "dept_id" IS NULL)::BIGINT AS n_nulls FROM staff
UNION ALL
SELECT 'doctors' AS table_name, 'doctor_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "doctor_id" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'first_name' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "first_name" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'last_name' AS column_name, 3::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "last_name" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'specialization' AS column_name, 4::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "specialization" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'phone_number' AS column_name, 5::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "phone_number" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'doctors' AS table_name, 'email' AS column_name, 6::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "email" IS NULL)::BIGINT AS n_nulls FROM doctors
UNION ALL
SELECT 'nurse' AS table_name, 'id_nurse' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "id_nurse" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'name_nurse' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "name_nurse" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'email' AS column_name, 3::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "email" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'phone_number' AS column_name, 4::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "phone_number" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'gender' AS column_name, 5::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "gender" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'dob' AS column_name, 6::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "dob" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'nurse' AS table_name, 'department_id' AS column_name, 7::INTEGER AS ordinal, 'int' AS data_type, count(*) FILTER (WHERE "department_id" IS NULL)::BIGINT AS n_nulls FROM nurse
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'first_name' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "first_name" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'last_name' AS column_name, 3::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "last_name" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dob' AS column_name, 4::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "dob" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, 5::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "gender" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'address' AS column_name, 6::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "address" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'nurse_id' AS column_name, 7::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "nurse_id" IS NULL)::BIGINT AS n_nulls FROM patients
UNION ALL
SELECT 'patient_phone' AS table_name, 'patient_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM patient_phone
UNION ALL
SELECT 'patient_phone' AS table_name, 'phone_number' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "phone_number" IS NULL)::BIGINT AS n_nulls FROM patient_phone
UNION ALL
SELECT 'patients_doctors' AS table_name, 'patient_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM patients_doctors
UNION ALL
SELECT 'patients_doctors' AS table_name, 'doctor_id' AS column_name, 2::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "doctor_id" IS NULL)::BIGINT AS n_nulls FROM patients_doctors
UNION ALL
SELECT 'appointments' AS table_name, 'appointment_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "appointment_id" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'time' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "time" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'date' AS column_name, 3::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "date" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'patient_id' AS column_name, 4::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'doctor_id' AS column_name, 5::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "doctor_id" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'confirmed' AS column_name, 6::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "confirmed" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'completed' AS column_name, 7::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "completed" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'appointments' AS table_name, 'canceled' AS column_name, 8::INTEGER AS ordinal, 'boolean' AS data_type, count(*) FILTER (WHERE "canceled" IS NULL)::BIGINT AS n_nulls FROM appointments
UNION ALL
SELECT 'medical_records' AS table_name, 'medical_record_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "medical_record_id" IS NULL)::BIGINT AS n_nulls FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'patient_id' AS column_name, 2::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'visit_date' AS column_name, 3::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "visit_date" IS NULL)::BIGINT AS n_nulls FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'symptoms' AS column_name, 4::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "symptoms" IS NULL)::BIGINT AS n_nulls FROM medical_records
UNION ALL
SELECT 'medical_records' AS table_name, 'diagnosis' AS column_name, 5::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "diagnosis" IS NULL)::BIGINT AS n_nulls FROM medical_records
UNION ALL
SELECT 'prescriptions' AS table_name, 'prescription_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "prescription_id" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'doctor_id' AS column_name, 2::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "doctor_id" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'patient_id' AS column_name, 3::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'date_prescribed' AS column_name, 4::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "date_prescribed" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'medication_name' AS column_name, 5::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "medication_name" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'expiry_date' AS column_name, 6::INTEGER AS ordinal, 'date' AS data_type, count(*) FILTER (WHERE "expiry_date" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'dosage' AS column_name, 7::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "dosage" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'prescriptions' AS table_name, 'instructions' AS column_name, 8::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "instructions" IS NULL)::BIGINT AS n_nulls FROM prescriptions
UNION ALL
SELECT 'payment_methods' AS table_name, 'payment_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "payment_id" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'credit_card' AS column_name, 2::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "credit_card" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'transaction_date' AS column_name, 3::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "transaction_date" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'amount' AS column_name, 4::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "amount" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'pending' AS column_name, 5::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "pending" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'failed' AS column_name, 6::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "failed" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'completed' AS column_name, 7::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "completed" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'cash' AS column_name, 8::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "cash" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'payment_methods' AS table_name, 'insurance' AS column_name, 9::INTEGER AS ordinal, 'string' AS data_type, count(*) FILTER (WHERE "insurance" IS NULL)::BIGINT AS n_nulls FROM payment_methods
UNION ALL
SELECT 'patient_payment' AS table_name, 'payment_id' AS column_name, 1::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "payment_id" IS NULL)::BIGINT AS n_nulls FROM patient_payment
UNION ALL
SELECT 'patient_payment' AS table_name, 'patient_id' AS column_name, 2::INTEGER AS ordinal, 'bigint' AS data_type, count(*) FILTER (WHERE "patient_id" IS NULL)::BIGINT AS n_nulls FROM patient_payment
