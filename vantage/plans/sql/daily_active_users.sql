-- Distinct ordering users per day.
SELECT log_date, count(DISTINCT user_id) AS dau FROM delivery_log WHERE event = 'order' GROUP BY log_date
