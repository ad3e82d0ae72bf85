-- Every history session of the user with the most sessions.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM app_sessions WHERE test_group IS NULL),
top AS (SELECT user_id FROM s GROUP BY 1 ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT session_id, user_id, session_date, session_start_ts, session_number, registration_flag, page_counter, region, device
FROM s WHERE user_id = (SELECT user_id FROM top)
