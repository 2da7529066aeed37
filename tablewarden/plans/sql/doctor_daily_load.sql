-- doctor_daily_load: DuckDB statement over the tables registered as views.
SELECT doctor_id, date, count(DISTINCT appointment_id)::BIGINT AS n_appointments,
    count(DISTINCT appointment_id) FILTER (WHERE completed)::BIGINT AS n_completed,
    count(DISTINCT appointment_id) FILTER (WHERE canceled)::BIGINT AS n_canceled
FROM appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id, date
