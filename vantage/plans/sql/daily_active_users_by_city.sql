-- Distinct ordering users per city and day.
SELECT city_id, log_date, count(DISTINCT user_id) AS dau FROM delivery_log WHERE event = 'order' GROUP BY city_id, log_date
