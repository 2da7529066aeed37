-- overlapping_prescriptions: DuckDB statement over the tables registered as views.
WITH r AS (SELECT DISTINCT patient_id, lower(trim(medication_name, ' ')) AS medication, prescription_id AS id, date_prescribed AS a, expiry_date AS b
    FROM prescriptions WHERE date_prescribed < expiry_date)
SELECT x.patient_id, x.medication, x.id AS first_id, y.id AS second_id, max(date_diff('day', greatest(x.a, y.a), least(x.b, y.b))) AS overlap_days
FROM r x JOIN r y ON x.patient_id = y.patient_id AND x.medication = y.medication AND x.id < y.id AND x.a < y.b AND y.a < x.b
GROUP BY ALL
