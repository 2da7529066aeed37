-- check_unique_contacts: DuckDB statement over the tables registered as views.
SELECT 'staff' AS table_name, 'phone_number' AS column_name, lower(rtrim(phone_number, chr(32))) AS value_norm, count(*)::BIGINT AS n_rows, count(DISTINCT staff_id)::BIGINT AS n_ids FROM staff GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, 'phone_number' AS column_name, phone_number::VARCHAR AS value_norm, count(*)::BIGINT AS n_rows, count(DISTINCT doctor_id)::BIGINT AS n_ids FROM doctors GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'doctors' AS table_name, 'email' AS column_name, lower(rtrim(email, chr(32))) AS value_norm, count(*)::BIGINT AS n_rows, count(DISTINCT doctor_id)::BIGINT AS n_ids FROM doctors GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'nurse' AS table_name, 'email' AS column_name, lower(rtrim(email, chr(32))) AS value_norm, count(*)::BIGINT AS n_rows, count(DISTINCT id_nurse)::BIGINT AS n_ids FROM nurse GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'nurse' AS table_name, 'phone_number' AS column_name, lower(rtrim(phone_number, chr(32))) AS value_norm, count(*)::BIGINT AS n_rows, count(DISTINCT id_nurse)::BIGINT AS n_ids FROM nurse GROUP BY 3 HAVING count(*) > 1
