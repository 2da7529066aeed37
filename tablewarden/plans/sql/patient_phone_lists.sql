-- patient_phone_lists: DuckDB statement over the tables registered as views.
WITH k AS (SELECT DISTINCT patient_id FROM patients),
l AS (SELECT patient_id, list_sort(list(phone_number)) AS phones FROM patient_phone WHERE phone_number IS NOT NULL GROUP BY patient_id)
SELECT k.patient_id, coalesce(l.phones, []::VARCHAR[]) AS phones FROM k LEFT JOIN l ON k.patient_id = l.patient_id
