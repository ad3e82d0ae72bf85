-- Daily active history users and the registered share of them.
SELECT session_date, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) AS registered,
       count(DISTINCT user_id) FILTER (WHERE registration_flag = 1) / count(DISTINCT user_id) AS registered_share
FROM app_sessions WHERE test_group IS NULL GROUP BY 1
