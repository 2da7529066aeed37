-- patient_doctor_links: DuckDB statement over the tables registered as views.
SELECT l.patient_id, l.doctor_id, p.last_name AS patient_last_name, d.last_name AS doctor_last_name, d.specialization AS doctor_specialization
FROM patients_doctors l JOIN patients p ON l.patient_id = p.patient_id JOIN doctors d ON l.doctor_id = d.doctor_id
