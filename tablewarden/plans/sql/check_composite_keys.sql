-- check_composite_keys: DuckDB statement over the tables registered as views.
SELECT 'patient_phone' AS table_name, patient_id, lower(rtrim(phone_number, ' ')) AS second_part, count(*)::BIGINT AS n_rows
FROM patient_phone WHERE patient_id IS NOT NULL AND phone_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'patients_doctors', patient_id, doctor_id::VARCHAR, count(*)::BIGINT
FROM patients_doctors WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
