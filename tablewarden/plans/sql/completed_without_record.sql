-- completed_without_record: DuckDB statement over the tables registered as views.
SELECT DISTINCT a.appointment_id, a.patient_id, a.date FROM appointments a
WHERE a.completed AND a.patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM medical_records m WHERE m.patient_id = a.patient_id AND m.visit_date = a.date)
