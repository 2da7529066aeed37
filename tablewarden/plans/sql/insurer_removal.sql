-- insurer_removal: DuckDB statement over the tables registered as views.
WITH r AS (SELECT batch_id, provider_id FROM changes WHERE table_name = 'insurer_removals' AND batch_id IS NOT NULL AND provider_id IS NOT NULL),
refused AS (SELECT batch_id FROM r WHERE provider_id IN (SELECT provider_id FROM insurance_providers)
    AND provider_id IN (SELECT provider_id FROM child_rows WHERE table_name = 'insurance_providers_patient' AND patient_id IS NOT NULL))
SELECT * FROM insurance_providers i
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.provider_id = i.provider_id AND r.batch_id NOT IN (SELECT batch_id FROM refused))
