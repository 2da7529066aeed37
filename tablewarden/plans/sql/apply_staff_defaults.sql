-- apply_staff_defaults: DuckDB statement over the tables registered as views.
SELECT staff_id, staff_name, false AS accountant, admin, false AS receptionist, phone_number, dept_id FROM staff
