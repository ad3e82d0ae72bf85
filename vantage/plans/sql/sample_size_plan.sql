-- Users per arm to detect a 3% relative lift in session success, overall and per device.
-- 2.8015852... is z(0.975) + z(0.8) of the standard normal distribution.
WITH s AS (SELECT DISTINCT ON (session_id) * FROM app_sessions WHERE test_group IS NULL),
d AS (SELECT session_date, device, count(*) AS n, count(*) FILTER (WHERE page_counter >= 4) AS g FROM s GROUP BY 1, 2),
seg AS (
  SELECT device AS segment, session_date, n, g FROM d
  UNION ALL SELECT 'all', session_date, sum(n), sum(g) FROM d GROUP BY session_date),
b AS (SELECT segment, avg(g / n) AS baseline FROM seg GROUP BY 1),
h AS (SELECT segment, baseline, baseline * 1.03 AS target,
             abs(2 * asin(sqrt(baseline * 1.03)) - 2 * asin(sqrt(baseline))) AS effect_h FROM b)
SELECT *, 2 * pow(2.801585218022453 / effect_h, 2) AS n_raw,
       CAST(ceil(2 * pow(2.801585218022453 / effect_h, 2)) AS BIGINT) AS n_per_arm
FROM h
