-- patient_delete: DuckDB statement over the tables registered as views.
WITH k AS (SELECT DISTINCT patient_id FROM patients WHERE dob < DATE '1935-01-01'),
blocked AS (
    SELECT patient_id FROM patient_phone WHERE patient_id IN (SELECT patient_id FROM k)
    UNION
    SELECT patient_id FROM patients_doctors WHERE patient_id IN (SELECT patient_id FROM k)
    UNION
    SELECT patient_id FROM medical_records WHERE patient_id IN (SELECT patient_id FROM k)
    UNION
    SELECT patient_id FROM appointments WHERE patient_id IN (SELECT patient_id FROM k)
    UNION
    SELECT patient_id FROM prescriptions WHERE patient_id IN (SELECT patient_id FROM k)
    UNION
    SELECT patient_id FROM patient_payment WHERE patient_id IN (SELECT patient_id FROM k)
)
SELECT * FROM patients WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM k)
   OR patient_id IN (SELECT patient_id FROM blocked WHERE patient_id IS NOT NULL)
