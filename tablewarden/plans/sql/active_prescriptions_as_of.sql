-- active_prescriptions_as_of: DuckDB statement over the tables registered as views.
SELECT prescription_id, patient_id, doctor_id, medication_name, date_prescribed, expiry_date
FROM (SELECT DISTINCT * FROM prescriptions)
WHERE date_prescribed IS NOT NULL AND expiry_date IS NOT NULL
  AND date_prescribed <= DATE '2025-06-30' AND DATE '2025-06-30' < expiry_date
