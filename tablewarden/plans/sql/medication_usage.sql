-- medication_usage: DuckDB statement over the tables registered as views.
SELECT lower(trim(medication_name, ' ')) AS medication, count(DISTINCT prescription_id)::BIGINT AS n_prescriptions,
    count(DISTINCT patient_id)::BIGINT AS n_patients FROM prescriptions GROUP BY 1
