-- department_location_lists: DuckDB statement over the tables registered as views.
WITH loc AS (SELECT n.n_nationkey AS dept_id, min(g.r_name) AS location FROM nation n JOIN region g ON g.r_regionkey < n.n_regionkey
             GROUP BY n.n_nationkey, lower(rtrim(g.r_name, ' '))),
l AS (SELECT dept_id, list_sort(list(location)) AS locations FROM loc WHERE location IS NOT NULL GROUP BY dept_id)
SELECT n.n_nationkey AS dept_id, n.n_name AS department_name, coalesce(l.locations, []::VARCHAR[]) AS locations
FROM nation n LEFT JOIN l ON n.n_nationkey = l.dept_id
