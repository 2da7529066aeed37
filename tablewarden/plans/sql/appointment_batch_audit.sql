-- appointment_batch_audit: DuckDB statement over the tables registered as views.
WITH flags AS (
    SELECT appointment_id,
        (confirmed IS NOT NULL AND completed IS NOT NULL AND canceled IS NOT NULL
         AND confirmed::INTEGER + completed::INTEGER + canceled::INTEGER >= 2) AS chk_status,
        (patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS fk_p,
        (doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctors WHERE doctor_id IS NOT NULL)) AS fk_d,
        (time IS NOT NULL AND NOT coalesce(regexp_matches(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$') AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), '') AS INTEGER), 0) <= 59, false)) AS type_time
    FROM appointments
),
repeated AS (SELECT appointment_id FROM appointments GROUP BY appointment_id HAVING count(*) > 1),
counts AS (
    SELECT 'pk_appointments' AS rule, (SELECT count(*) FROM appointments WHERE appointment_id IN (SELECT appointment_id FROM repeated)) AS n
    UNION ALL SELECT 'chk_status', count(*) FILTER (WHERE chk_status) FROM flags
    UNION ALL SELECT 'fk_appointments_patient_id', count(*) FILTER (WHERE fk_p) FROM flags
    UNION ALL SELECT 'fk_appointments_doctor_id', count(*) FILTER (WHERE fk_d) FROM flags
    UNION ALL SELECT 'type_appointments_time', count(*) FILTER (WHERE type_time) FROM flags
)
SELECT rule, n::BIGINT AS n_violations FROM counts WHERE n > 0
