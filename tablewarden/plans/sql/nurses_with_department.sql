-- nurses_with_department: DuckDB statement over the tables registered as views.
SELECT n.id_nurse, n.name_nurse, n.department_id, d.department_name FROM nurse n LEFT JOIN departments d ON n.department_id = d.dept_id
