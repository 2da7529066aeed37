-- reregistered_patients: DuckDB statement over the tables registered as views.
SELECT DISTINCT c.patient_id AS new_patient_id, p.patient_id
FROM changes c JOIN patients p ON lower(trim(c.first_name, ' ')) = lower(trim(p.first_name, ' '))
    AND lower(trim(c.last_name, ' ')) = lower(trim(p.last_name, ' ')) AND c.dob = p.dob AND c.patient_id <> p.patient_id
WHERE c.table_name = 'patients'
