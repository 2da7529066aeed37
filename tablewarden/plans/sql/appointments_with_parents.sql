-- appointments_with_parents: DuckDB statement over the tables registered as views.
SELECT a.appointment_id, a.date, a.time, a.patient_id, a.doctor_id,
    p.first_name AS patient_first_name, p.last_name AS patient_last_name,
    d.first_name AS doctor_first_name, d.last_name AS doctor_last_name, d.specialization AS doctor_specialization
FROM appointments a LEFT JOIN patients p ON a.patient_id = p.patient_id LEFT JOIN doctors d ON a.doctor_id = d.doctor_id
