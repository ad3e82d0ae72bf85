-- Daily visitors, ordering visitors and conversion.
SELECT log_date, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (WHERE event = 'order') AS buyers,
       count(DISTINCT user_id) FILTER (WHERE event = 'order') / count(DISTINCT user_id) AS cr
FROM delivery_log GROUP BY log_date
