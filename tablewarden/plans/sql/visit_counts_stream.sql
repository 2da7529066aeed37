-- visit_counts_stream: DuckDB statement over the tables registered as views.
SELECT date_trunc('month', visit_date)::DATE AS month, lower(trim(diagnosis, ' ')) AS diagnosis, count(*)::BIGINT AS n_visits
FROM medical_records GROUP BY 1, 2
