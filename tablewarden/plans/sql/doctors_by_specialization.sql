-- doctors_by_specialization: DuckDB statement over the tables registered as views.
SELECT lower(trim(specialization, ' ')) AS specialization, count(DISTINCT doctor_id)::BIGINT AS n_doctors FROM doctors GROUP BY 1
