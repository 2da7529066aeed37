-- staff_phone_swap_update: DuckDB statement over the tables registered as views.
WITH c AS (SELECT batch_id, staff_id, phone_number, coalesce('=' || lower(rtrim(phone_number, ' ')), '') AS phone FROM changes
    WHERE table_name = 'staff_phone_changes' AND batch_id IS NOT NULL AND staff_id IS NOT NULL),
s AS (SELECT staff_id, coalesce('=' || lower(rtrim(phone_number, ' ')), '') AS phone FROM staff),
refused AS (
    SELECT batch_id FROM c WHERE staff_id NOT IN (SELECT staff_id FROM staff) OR length(phone) > 21
    UNION SELECT batch_id FROM c WHERE staff_id IN (SELECT staff_id FROM c GROUP BY staff_id HAVING count(*) > 1)
    UNION SELECT x.batch_id FROM c x JOIN c y ON x.phone = y.phone AND (x.batch_id <> y.batch_id OR x.staff_id <> y.staff_id)
    UNION SELECT x.batch_id FROM c x JOIN s ON s.phone = x.phone
        WHERE NOT EXISTS (SELECT 1 FROM c y WHERE y.batch_id = x.batch_id AND y.staff_id = s.staff_id))
SELECT s.staff_id, s.staff_name, s.accountant, s.admin, s.receptionist,
    CASE WHEN c.batch_id IS NULL THEN s.phone_number ELSE c.phone_number END AS phone_number, s.dept_id
FROM staff s LEFT JOIN c ON c.staff_id = s.staff_id AND c.batch_id NOT IN (SELECT batch_id FROM refused)
