-- patient_update_merge: DuckDB statement over the tables registered as views.
WITH bad AS (SELECT DISTINCT patient_id FROM patients WHERE nurse_id IS NOT NULL AND nurse_id NOT IN (SELECT id_nurse FROM nurse WHERE id_nurse IS NOT NULL))
SELECT patient_id, first_name, last_name, dob, gender, address,
    CASE WHEN patient_id IN (SELECT patient_id FROM bad) THEN NULL ELSE nurse_id END AS nurse_id
FROM patients
