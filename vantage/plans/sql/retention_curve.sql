-- Share of new users active on each of days 0-7 after their first visit.
WITH firsts AS (SELECT user_id, min(first_date) AS first_day FROM delivery_log GROUP BY user_id),
bounds AS (SELECT min(log_date) AS lo, max(log_date) AS hi FROM delivery_log),
newcomers AS (SELECT f.* FROM firsts f, bounds b WHERE f.first_day BETWEEN b.lo AND b.hi - INTERVAL 7 DAY),
active AS (SELECT DISTINCT user_id, log_date FROM delivery_log),
retained AS (
  SELECT n.user_id, n.first_day, CAST(datediff('day', n.first_day, a.log_date) AS INTEGER) AS day_since
  FROM active a JOIN newcomers n USING (user_id)
  WHERE datediff('day', n.first_day, a.log_date) BETWEEN 0 AND 7)
SELECT day_since, count(*) AS retained_users, count(*) / (SELECT count(*) FROM newcomers) AS retention_rate FROM retained GROUP BY day_since
