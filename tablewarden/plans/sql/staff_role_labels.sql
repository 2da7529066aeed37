-- staff_role_labels: DuckDB statement over the tables registered as views.
SELECT staff_id, CASE WHEN (coalesce(accountant, false)::INTEGER + coalesce(admin, false)::INTEGER + coalesce(receptionist, false)::INTEGER) = 0 THEN 'none' WHEN (coalesce(accountant, false)::INTEGER + coalesce(admin, false)::INTEGER + coalesce(receptionist, false)::INTEGER) > 1 THEN 'multiple' WHEN coalesce(accountant, false) THEN 'accountant' WHEN coalesce(admin, false) THEN 'admin' WHEN coalesce(receptionist, false) THEN 'receptionist' END AS role FROM staff
