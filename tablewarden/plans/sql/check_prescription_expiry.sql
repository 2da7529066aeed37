-- check_prescription_expiry: DuckDB statement over the tables registered as views.
SELECT prescription_id, date_prescribed, expiry_date FROM prescriptions
WHERE date_prescribed IS NOT NULL AND expiry_date IS NOT NULL AND NOT (expiry_date > date_prescribed)
