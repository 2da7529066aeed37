-- check_referenced_patients: DuckDB statement over the tables registered as views.
WITH k AS (SELECT DISTINCT patient_id FROM patients WHERE dob < DATE '1935-01-01')
SELECT patient_id, 'patient_phone' AS child_table, count(*)::BIGINT AS n_rows FROM patient_phone WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
UNION ALL
SELECT patient_id, 'patients_doctors' AS child_table, count(*)::BIGINT AS n_rows FROM patients_doctors WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
UNION ALL
SELECT patient_id, 'medical_records' AS child_table, count(*)::BIGINT AS n_rows FROM medical_records WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
UNION ALL
SELECT patient_id, 'appointments' AS child_table, count(*)::BIGINT AS n_rows FROM appointments WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
UNION ALL
SELECT patient_id, 'prescriptions' AS child_table, count(*)::BIGINT AS n_rows FROM prescriptions WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
UNION ALL
SELECT patient_id, 'patient_payment' AS child_table, count(*)::BIGINT AS n_rows FROM patient_payment WHERE patient_id IN (SELECT patient_id FROM k) GROUP BY patient_id
