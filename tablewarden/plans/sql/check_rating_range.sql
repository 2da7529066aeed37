-- check_rating_range: DuckDB statement over the tables registered as views.
WITH r AS (
    SELECT event_id AS review_id,
        CASE WHEN value IS NOT NULL AND coalesce(event_type <> 'error', true)
             THEN (((floor(value)::BIGINT % 7) + 7) % 7)::INTEGER END AS rating
    FROM events
)
SELECT review_id, rating FROM r WHERE rating IS NOT NULL AND NOT (rating BETWEEN 1 AND 5)
