-- department_headcount: DuckDB statement over the tables registered as views.
SELECT d.dept_id, d.department_name,
    (SELECT count(DISTINCT staff_id) FROM staff s WHERE s.dept_id = d.dept_id)::BIGINT AS n_staff,
    (SELECT count(DISTINCT id_nurse) FROM nurse n WHERE n.department_id = d.dept_id)::BIGINT AS n_nurses
FROM departments d
