-- nurse_caseload: DuckDB statement over the tables registered as views.
WITH n AS (SELECT DISTINCT id_nurse FROM nurse),
c AS (SELECT nurse_id, count(DISTINCT patient_id) AS k FROM patients WHERE nurse_id IS NOT NULL GROUP BY nurse_id)
SELECT n.id_nurse, coalesce(c.k, 0)::BIGINT AS n_patients FROM n LEFT JOIN c ON n.id_nurse = c.nurse_id
