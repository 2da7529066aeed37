-- cancellation_rate_by_doctor: DuckDB statement over the tables registered as views.
WITH c AS (
    SELECT doctor_id, count(DISTINCT appointment_id) FILTER (WHERE canceled IS NOT NULL)::BIGINT AS n_appointments,
        count(DISTINCT appointment_id) FILTER (WHERE canceled)::BIGINT AS n_canceled
    FROM appointments WHERE doctor_id IS NOT NULL GROUP BY doctor_id
)
SELECT doctor_id, n_appointments, n_canceled, CASE WHEN n_appointments > 0 THEN n_canceled::DOUBLE / n_appointments END AS cancel_rate FROM c
