-- check_email_at: DuckDB statement over the tables registered as views.
SELECT doctor_id FROM doctors WHERE email IS NOT NULL AND strpos(email, '@') = 0
