-- department_doctor_roster: DuckDB statement over the tables registered as views.
WITH links AS (SELECT DISTINCT ((s.s_nationkey + g.r_regionkey) % 25)::INTEGER AS dept_id, s.s_suppkey AS doctor_id
               FROM supplier s JOIN region g ON g.r_regionkey <= s.s_suppkey % 2 WHERE s.s_nationkey IS NOT NULL)
SELECT n.n_nationkey AS dept_id, n.n_name AS department_name,
    (SELECT count(DISTINCT doctor_id) FROM links l WHERE l.dept_id = n.n_nationkey)::BIGINT AS n_doctors
FROM nation n
