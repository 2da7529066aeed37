-- check_birth_dates: DuckDB statement over the tables registered as views.
SELECT 'patients' AS table_name, patient_id AS row_id, dob FROM patients WHERE dob IS NOT NULL AND dob::TIMESTAMP >= TIMESTAMP '2025-06-30 12:00:00'
UNION ALL
SELECT 'nurse', id_nurse, dob FROM nurse WHERE dob IS NOT NULL AND dob::TIMESTAMP >= TIMESTAMP '2025-06-30 12:00:00'
