-- department_activity_report: DuckDB statement over the tables registered as views.
WITH works AS (SELECT DISTINCT dept_id, doctor_id FROM child_rows JOIN departments USING (dept_id) WHERE table_name = 'department_doctor'),
happened AS (
  SELECT dept_id, date AS day, appointment_id, NULL AS visit_id, patient_id FROM appointments JOIN works USING (doctor_id)
  UNION ALL
  SELECT w.dept_id, m.visit_date, NULL, m.medical_record_id, m.patient_id
  FROM child_rows c JOIN works w ON w.doctor_id = c.doctor_id JOIN medical_records m ON m.medical_record_id = c.medic_record_id
  WHERE c.table_name = 'medic_doctors')
SELECT dept_id, CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT appointment_id), count(DISTINCT visit_id), count(DISTINCT patient_id)
FROM happened WHERE day IS NOT NULL GROUP BY CUBE (dept_id, CAST(date_trunc('month', day) AS DATE))
