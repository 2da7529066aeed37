WITH gone AS (SELECT DISTINCT patient_id FROM patients WHERE dob < DATE '1935-01-01'),
marked AS (
  SELECT 'patients' AS t, patient_id IN (FROM gone) AS del, NULL AS id FROM patients
  UNION ALL SELECT 'patient_phone', patient_id IN (FROM gone), NULL FROM patient_phone
  UNION ALL SELECT 'patients_doctors', patient_id IN (FROM gone), NULL FROM patients_doctors
  UNION ALL SELECT 'appointments', patient_id IN (FROM gone), NULL FROM appointments
  UNION ALL SELECT 'patient_payment', patient_id IN (FROM gone), NULL FROM patient_payment
  UNION ALL SELECT 'medical_records', patient_id IN (FROM gone), medical_record_id FROM medical_records
  UNION ALL SELECT 'prescriptions', patient_id IN (FROM gone), prescription_id FROM prescriptions
  UNION ALL SELECT 'reviews', patient_id IN (FROM gone), review_id FROM reviews
  UNION ALL SELECT table_name, patient_id IN (FROM gone), NULL FROM child_rows WHERE table_name = 'insurance_providers_patient'),
lost AS (SELECT t, id FROM marked WHERE id IS NOT NULL GROUP BY t, id HAVING bool_and(coalesce(del, FALSE))),
linked AS (
  SELECT table_name AS t, coalesce(patient_id IN (FROM gone), FALSE) AND table_name = 'prescriptions_patient' OR EXISTS (
    SELECT * FROM lost WHERE lost.t = CASE table_name WHEN 'medic_doctors' THEN 'medical_records' WHEN 'reviews_comment' THEN 'reviews' ELSE 'prescriptions' END
      AND lost.id = CASE table_name WHEN 'medic_doctors' THEN medic_record_id WHEN 'reviews_comment' THEN review_id ELSE prescription_id END) AS del
  FROM child_rows WHERE table_name IN ('medic_doctors', 'prescriptions_patient', 'reviews_comment'))
SELECT t AS table_name, count_if(coalesce(del, FALSE)) AS n_deleted, count_if(NOT coalesce(del, FALSE)) AS n_kept
FROM (SELECT t, del FROM marked UNION ALL SELECT t, del FROM linked) GROUP BY t
