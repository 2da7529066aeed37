-- check_staff_one_role: DuckDB statement over the tables registered as views.
SELECT staff_id, accountant, admin, receptionist FROM staff
WHERE accountant IS NOT NULL AND admin IS NOT NULL AND receptionist IS NOT NULL
  AND accountant::INTEGER + admin::INTEGER + receptionist::INTEGER <> 1
