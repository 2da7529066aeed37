-- record_doctor_links: DuckDB statement over the tables registered as views.
WITH links AS (SELECT DISTINCT l_orderkey, l_suppkey FROM lineitem WHERE l_orderkey IS NOT NULL AND l_suppkey IS NOT NULL)
SELECT l.l_orderkey AS medical_record_id, l.l_suppkey AS doctor_id, o.o_orderdate::DATE AS visit_date, s.s_name AS doctor_last_name
FROM links l JOIN orders o ON l.l_orderkey = o.o_orderkey AND o.o_orderstatus = 'F' JOIN supplier s ON l.l_suppkey = s.s_suppkey
