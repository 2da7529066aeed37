-- unlinked_appointments: DuckDB statement over the tables registered as views.
WITH a AS (SELECT patient_id, doctor_id, count(DISTINCT appointment_id)::BIGINT AS n_appointments FROM appointments
           WHERE patient_id IS NOT NULL AND doctor_id IS NOT NULL GROUP BY 1, 2)
SELECT a.* FROM a WHERE NOT EXISTS (SELECT 1 FROM patients_doctors l WHERE l.patient_id = a.patient_id AND l.doctor_id = a.doctor_id)
