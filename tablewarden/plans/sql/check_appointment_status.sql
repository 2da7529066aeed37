-- check_appointment_status: DuckDB statement over the tables registered as views.
SELECT appointment_id, confirmed, completed, canceled FROM appointments
WHERE confirmed IS NOT NULL AND completed IS NOT NULL AND canceled IS NOT NULL
  AND confirmed::INTEGER + completed::INTEGER + canceled::INTEGER >= 2
