-- medical_records_with_patient: DuckDB statement over the tables registered as views.
SELECT m.medical_record_id, m.patient_id, m.visit_date, m.diagnosis, p.last_name AS patient_last_name, p.dob AS patient_dob
FROM medical_records m LEFT JOIN patients p ON m.patient_id = p.patient_id
