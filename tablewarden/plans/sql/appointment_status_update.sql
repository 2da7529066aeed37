-- appointment_status_update: DuckDB statement over the tables registered as views.
WITH c AS (SELECT appointment_id FROM appointments WHERE date < DATE '2025-06-30' AND confirmed),
ok AS (SELECT appointment_id FROM c GROUP BY appointment_id HAVING count(*) = 1)
SELECT appointment_id, time, date, patient_id, doctor_id,
    CASE WHEN appointment_id IN (SELECT appointment_id FROM ok) THEN false ELSE confirmed END AS confirmed,
    CASE WHEN appointment_id IN (SELECT appointment_id FROM ok) THEN true ELSE completed END AS completed,
    CASE WHEN appointment_id IN (SELECT appointment_id FROM ok) THEN false ELSE canceled END AS canceled
FROM appointments
