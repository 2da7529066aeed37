-- prescriptions_with_parents: DuckDB statement over the tables registered as views.
SELECT r.prescription_id, r.doctor_id, r.patient_id, r.medication_name, r.date_prescribed,
    d.last_name AS doctor_last_name, p.last_name AS patient_last_name
FROM prescriptions r LEFT JOIN doctors d ON r.doctor_id = d.doctor_id LEFT JOIN patients p ON r.patient_id = p.patient_id
