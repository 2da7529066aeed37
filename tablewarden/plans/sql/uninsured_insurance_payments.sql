-- uninsured_insurance_payments: DuckDB statement over the tables registered as views.
SELECT DISTINCT payment_id, patient_id FROM patient_payment
WHERE patient_id IS NOT NULL
    AND payment_id IN (SELECT payment_id FROM payment_methods WHERE lower(trim(insurance, ' ')) = 'true'
        OR (regexp_matches(trim(insurance, ' '), '^[+-]?[0-9]+$') AND NOT regexp_matches(trim(insurance, ' '), '^[+-]?0+$')))
    AND patient_id NOT IN (SELECT patient_id FROM child_rows WHERE table_name = 'insurance_providers_patient' AND patient_id IS NOT NULL
        AND provider_id IN (SELECT provider_id FROM insurance_providers))
