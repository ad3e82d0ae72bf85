-- Daily share of history sessions with four or more pages.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM app_sessions WHERE test_group IS NULL)
SELECT session_date, count(*) AS sessions, count(*) FILTER (WHERE page_counter >= 4) AS good_sessions,
       count(*) FILTER (WHERE page_counter >= 4) / count(*) AS success_share
FROM s GROUP BY 1
