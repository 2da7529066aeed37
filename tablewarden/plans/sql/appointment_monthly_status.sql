-- appointment_monthly_status: DuckDB statement over the tables registered as views.
WITH l AS (SELECT date_trunc('month', date)::DATE AS month, CASE WHEN (coalesce(confirmed, false)::INTEGER + coalesce(completed, false)::INTEGER + coalesce(canceled, false)::INTEGER) = 0 THEN 'none' WHEN (coalesce(confirmed, false)::INTEGER + coalesce(completed, false)::INTEGER + coalesce(canceled, false)::INTEGER) > 1 THEN 'multiple' WHEN coalesce(confirmed, false) THEN 'confirmed' WHEN coalesce(completed, false) THEN 'completed' WHEN coalesce(canceled, false) THEN 'canceled' END AS status FROM appointments)
SELECT month, status, count(*)::BIGINT AS n_rows FROM l GROUP BY month, status
UNION ALL
SELECT month, 'all', count(*)::BIGINT FROM l GROUP BY month
