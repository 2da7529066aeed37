-- orphan_link_removal: DuckDB statement over the tables registered as views.
SELECT 'patients_doctors' AS table_name, patient_id AS left_id, doctor_id AS right_id, count(*) AS n_rows FROM patients_doctors
WHERE patient_id IN (SELECT patient_id FROM patients) AND doctor_id IN (SELECT doctor_id FROM doctors) GROUP BY ALL
UNION ALL SELECT table_name, dept_id, doctor_id, count(*) FROM child_rows WHERE table_name = 'department_doctor'
    AND dept_id IN (SELECT dept_id FROM departments) AND doctor_id IN (SELECT doctor_id FROM doctors) GROUP BY ALL
UNION ALL SELECT table_name, medic_record_id, doctor_id, count(*) FROM child_rows WHERE table_name = 'medic_doctors'
    AND medic_record_id IN (SELECT medical_record_id FROM medical_records) AND doctor_id IN (SELECT doctor_id FROM doctors) GROUP BY ALL
UNION ALL SELECT table_name, patient_id, provider_id, count(*) FROM child_rows WHERE table_name = 'insurance_providers_patient'
    AND patient_id IN (SELECT patient_id FROM patients) AND provider_id IN (SELECT provider_id FROM insurance_providers) GROUP BY ALL
UNION ALL SELECT table_name, prescription_id, patient_id, count(*) FROM child_rows WHERE table_name = 'prescriptions_patient'
    AND prescription_id IN (SELECT prescription_id FROM prescriptions) AND patient_id IN (SELECT patient_id FROM patients) GROUP BY ALL
