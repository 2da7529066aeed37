-- coerce_appointment_time: DuckDB statement over the tables registered as views.
SELECT appointment_id, time AS raw_time, CASE WHEN coalesce(regexp_matches(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$') AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), '') AS INTEGER), 0) <= 59, false) THEN lpad(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1), 2, '0') || ':' || regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) || ':' || coalesce(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), ''), '00') || '.' || rpad(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 4), 7, '0') END AS time,
    (time IS NOT NULL AND NOT coalesce(regexp_matches(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$') AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 1) AS INTEGER) <= 23 AND TRY_CAST(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 2) AS INTEGER) <= 59 AND coalesce(TRY_CAST(nullif(regexp_extract(trim(time, ' '), '^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.([0-9]{1,7}))?$', 3), '') AS INTEGER), 0) <= 59, false)) AS time_failed
FROM appointments
