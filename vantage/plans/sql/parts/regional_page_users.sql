-- Pages per app user for users seen in exactly one region on every session.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM app_sessions)
SELECT user_id, any_value(region) AS region, coalesce(sum(page_counter), 0)::DOUBLE AS pages
FROM s GROUP BY user_id
HAVING count(DISTINCT region) = 1 AND count(region) = count(*)
