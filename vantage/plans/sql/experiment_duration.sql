-- Days the app test needs to reach the planned sample in both arms at historical daily traffic.
-- 2.8015852... is z(0.975) + z(0.8) of the standard normal distribution.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM app_sessions WHERE test_group IS NULL),
d AS (SELECT session_date, device, count(*) AS n, count(*) FILTER (WHERE page_counter >= 4) AS g FROM s GROUP BY 1, 2),
seg AS (
  SELECT device AS segment, session_date, n, g FROM d
  UNION ALL SELECT 'all', session_date, sum(n), sum(g) FROM d GROUP BY session_date),
b AS (SELECT segment, avg(g / n) AS baseline FROM seg GROUP BY 1),
h AS (SELECT segment, abs(2 * asin(sqrt(baseline * 1.03)) - 2 * asin(sqrt(baseline))) AS effect_h FROM b),
n AS (SELECT 2 * pow(2.801585218022453 / effect_h, 2) AS n_raw FROM h WHERE segment = 'all'),
u AS (SELECT CAST(ceil(avg(users)) AS BIGINT) AS avg_daily_users
      FROM (SELECT session_date, count(DISTINCT user_id) AS users FROM app_sessions WHERE test_group IS NULL GROUP BY 1))
SELECT n_raw, avg_daily_users, CAST(ceil(2 * n_raw / avg_daily_users) AS BIGINT) AS days FROM n, u
