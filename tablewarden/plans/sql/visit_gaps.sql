-- visit_gaps: DuckDB statement over the tables registered as views.
WITH r AS (SELECT DISTINCT * FROM medical_records WHERE patient_id IS NOT NULL AND visit_date IS NOT NULL)
SELECT a.medical_record_id, a.patient_id, a.visit_date,
    (a.visit_date - (SELECT b.visit_date FROM r b WHERE b.patient_id = a.patient_id
        AND (b.visit_date < a.visit_date OR (b.visit_date = a.visit_date AND b.medical_record_id < a.medical_record_id))
        ORDER BY b.visit_date DESC, b.medical_record_id DESC LIMIT 1))::INTEGER AS days_since_previous
FROM r a
