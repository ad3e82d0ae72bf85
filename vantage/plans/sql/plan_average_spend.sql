-- Active subscribers billed and their mean monthly cost per plan.
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', call_date) AS DATE) AS month, CAST(ceil(sum(CAST(duration AS DECIMAL(18,6)))) AS BIGINT) AS minutes
  FROM calls GROUP BY ALL),
i AS (
  SELECT user_id, CAST(date_trunc('month', session_date) AS DATE) AS month, sum(mb_used) AS mb
  FROM internet_sessions GROUP BY ALL),
s AS (
  SELECT user_id, CAST(date_trunc('month', message_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS messages
  FROM text_messages GROUP BY ALL),
k AS (SELECT user_id, month FROM m UNION SELECT user_id, month FROM i UNION SELECT user_id, month FROM s),
plans AS (
  SELECT user_id, max(tariff) AS tariff FROM subscribers GROUP BY user_id HAVING count(DISTINCT tariff) <= 1),
usage AS (
  SELECT k.user_id, k.month, p.tariff, m.minutes, i.mb, s.messages
  FROM k JOIN plans p USING (user_id) LEFT JOIN m USING (user_id, month) LEFT JOIN i USING (user_id, month)
  LEFT JOIN s USING (user_id, month)),
bills AS (
  SELECT u.*, CAST(t.rub_monthly_fee AS DOUBLE) AS fee,
    CASE WHEN t.tariff_name IS NULL THEN NULL WHEN u.minutes > t.minutes_included THEN u.minutes - t.minutes_included ELSE 0 END AS minutes_over,
    CASE WHEN t.tariff_name IS NULL THEN NULL WHEN u.mb > t.mb_per_month_included THEN (u.mb - t.mb_per_month_included) / 1024.0 ELSE 0 END AS gb_over,
    CASE WHEN t.tariff_name IS NULL THEN NULL WHEN u.messages > t.messages_included THEN u.messages - t.messages_included ELSE 0 END AS messages_over,
    CAST(t.rub_per_minute AS DOUBLE) AS pm, CAST(t.rub_per_gb AS DOUBLE) AS pg, CAST(t.rub_per_message AS DOUBLE) AS ps
  FROM usage u LEFT JOIN tariffs t ON u.tariff = t.tariff_name),
costed AS (SELECT *, fee + minutes_over * pm + gb_over * pg + messages_over * ps AS cost FROM bills)
SELECT tariff, count(DISTINCT user_id) AS users, avg(cost) AS avg_cost
FROM costed WHERE cost IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM subscribers WHERE churn_date IS NOT NULL)
GROUP BY tariff
