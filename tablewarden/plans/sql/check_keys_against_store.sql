-- check_keys_against_store: DuckDB statement over the tables registered as views.
WITH s AS (SELECT DISTINCT appointment_id FROM appointments WHERE date < DATE '2025-01-01'),
b AS (SELECT appointment_id, count(*)::BIGINT AS n_batch_rows FROM appointments WHERE date >= DATE '2024-12-01' GROUP BY appointment_id)
SELECT b.appointment_id, (s.appointment_id IS NOT NULL) AS in_store, n_batch_rows
FROM b LEFT JOIN s ON b.appointment_id = s.appointment_id
WHERE s.appointment_id IS NOT NULL OR n_batch_rows > 1
