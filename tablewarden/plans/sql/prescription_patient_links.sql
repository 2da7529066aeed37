-- prescription_patient_links: DuckDB statement over the tables registered as views.
SELECT l.prescription_id, l.patient_id, r.medication_name, p.last_name AS patient_last_name, r.patient_id = l.patient_id AS same_patient
FROM child_rows l JOIN prescriptions r ON r.prescription_id = l.prescription_id JOIN patients p ON p.patient_id = l.patient_id
WHERE l.table_name = 'prescriptions_patient'
