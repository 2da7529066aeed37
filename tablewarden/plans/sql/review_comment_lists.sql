-- review_comment_lists: DuckDB statement over the tables registered as views.
WITH r AS (SELECT DISTINCT event_id AS review_id FROM events),
c AS (SELECT DISTINCT e.event_id AS review_id, e.event_type || ' ' || g.r_regionkey::VARCHAR AS comment
      FROM events e JOIN region g ON g.r_regionkey < e.event_id % 3 WHERE e.event_type IS NOT NULL),
l AS (SELECT review_id, list_sort(list(comment)) AS comments FROM c GROUP BY review_id)
SELECT r.review_id, coalesce(l.comments, []::VARCHAR[]) AS comments FROM r LEFT JOIN l ON r.review_id = l.review_id
