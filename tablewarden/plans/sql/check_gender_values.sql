-- check_gender_values: DuckDB statement over the tables registered as views.
SELECT 'patients' AS table_name, patient_id AS row_id, gender FROM patients
WHERE gender IS NOT NULL AND lower(rtrim(gender, ' ')) NOT IN ('male', 'female')
UNION ALL
SELECT 'nurse', id_nurse, gender FROM nurse
WHERE gender IS NOT NULL AND lower(rtrim(gender, ' ')) NOT IN ('male', 'female')
