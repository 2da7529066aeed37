-- patient_activity_summary: DuckDB statement over the tables registered as views.
WITH k AS (SELECT DISTINCT patient_id FROM patients),
a AS (SELECT patient_id, count(DISTINCT appointment_id) AS n FROM appointments GROUP BY patient_id),
v AS (SELECT patient_id, count(DISTINCT medical_record_id) AS n, min(visit_date) AS f, max(visit_date) AS l FROM medical_records GROUP BY patient_id),
r AS (SELECT patient_id, count(DISTINCT prescription_id) AS n FROM prescriptions GROUP BY patient_id)
SELECT k.patient_id, coalesce(a.n, 0)::BIGINT AS n_appointments, coalesce(v.n, 0)::BIGINT AS n_visits,
    coalesce(r.n, 0)::BIGINT AS n_prescriptions, v.f AS first_visit, v.l AS last_visit
FROM k LEFT JOIN a ON k.patient_id = a.patient_id LEFT JOIN v ON k.patient_id = v.patient_id LEFT JOIN r ON k.patient_id = r.patient_id
