-- appointment_append: DuckDB statement over the tables registered as views.
WITH s AS (SELECT * FROM appointments WHERE date < DATE '2025-01-01'),
b AS (SELECT * FROM appointments WHERE date >= DATE '2024-12-01'),
once AS (SELECT appointment_id FROM b GROUP BY appointment_id HAVING count(*) = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM b
WHERE appointment_id IN (SELECT appointment_id FROM once)
  AND appointment_id NOT IN (SELECT appointment_id FROM s)
  AND NOT coalesce(confirmed::INTEGER + completed::INTEGER + canceled::INTEGER >= 2, false)
  AND (patient_id IS NULL OR patient_id IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL))
  AND (doctor_id IS NULL OR doctor_id IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL))
  AND (time IS NULL OR coalesce(regexp_matches(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$') AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), '') AS INTEGER), 0) <= 59, false))
