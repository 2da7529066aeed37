-- staff_with_department: DuckDB statement over the tables registered as views.
SELECT s.staff_id, s.staff_name, s.dept_id, d.department_name FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
