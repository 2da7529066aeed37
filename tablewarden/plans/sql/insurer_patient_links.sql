-- insurer_patient_links: DuckDB statement over the tables registered as views.
WITH links AS (SELECT DISTINCT c.c_custkey AS patient_id, ((c.c_custkey + g.r_regionkey) % 5)::INTEGER AS provider_id
               FROM customer c JOIN region g ON g.r_regionkey < c.c_custkey % 3)
SELECT l.patient_id, l.provider_id, i.r_name AS provider_name, c.c_name AS patient_last_name
FROM links l JOIN region i ON l.provider_id = i.r_regionkey JOIN customer c ON l.patient_id = c.c_custkey
