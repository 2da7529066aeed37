-- patients_with_nurse: DuckDB statement over the tables registered as views.
SELECT p.patient_id, p.last_name, p.nurse_id, n.name_nurse AS nurse_name, n.department_id AS nurse_department_id
FROM patients p LEFT JOIN nurse n ON p.nurse_id = n.id_nurse
