-- patient_timeline: DuckDB statement over the tables registered as views.
WITH paid AS (SELECT payment_id, CASE WHEN regexp_matches(trim(transaction_date, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND NOT starts_with(trim(transaction_date, ' '), '0000') THEN TRY_CAST(trim(transaction_date, ' ') AS DATE) END AS day FROM payment_methods),
e AS (
    SELECT patient_id, date AS event_date, 'appointment' AS kind, appointment_id AS event_id FROM appointments
    UNION SELECT patient_id, visit_date, 'visit', medical_record_id FROM medical_records
    UNION SELECT patient_id, date_prescribed, 'prescription', prescription_id FROM prescriptions
    UNION SELECT patient_id, date_submitted, 'review', review_id FROM reviews
    UNION SELECT patient_id, day, 'payment', payment_id FROM patient_payment JOIN paid USING (payment_id))
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_date NULLS LAST, kind, event_id) AS position, event_date, kind, event_id
FROM e WHERE patient_id IS NOT NULL
