-- Day 0-7 retention per monthly cohort relative to the running maximum.
WITH firsts AS (SELECT user_id, min(first_date) AS first_day FROM delivery_log GROUP BY user_id),
bounds AS (SELECT min(log_date) AS lo, max(log_date) AS hi FROM delivery_log),
newcomers AS (SELECT f.* FROM firsts f, bounds b WHERE f.first_day BETWEEN b.lo AND b.hi - INTERVAL 7 DAY),
active AS (SELECT DISTINCT user_id, log_date FROM delivery_log),
retained AS (
  SELECT n.user_id, n.first_day, CAST(datediff('day', n.first_day, a.log_date) AS INTEGER) AS day_since
  FROM active a JOIN newcomers n USING (user_id)
  WHERE datediff('day', n.first_day, a.log_date) BETWEEN 0 AND 7)
, c AS (SELECT CAST(date_trunc('month', first_day) AS DATE) AS cohort, day_since, count(*) AS retained_users
          FROM retained GROUP BY ALL)
SELECT cohort, day_since, retained_users,
       retained_users / max(retained_users) OVER (PARTITION BY cohort ORDER BY day_since
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS retention_rate
FROM c
