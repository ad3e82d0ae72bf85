-- Daily distinct sessions per app-test arm: days, means, Welch t and degrees of freedom.
WITH d AS (SELECT session_date, test_group, count(DISTINCT session_id) AS n FROM app_sessions
           WHERE test_group IS NOT NULL GROUP BY 1, 2),
m AS (SELECT count(*) FILTER (WHERE test_group = 'A') AS days_a, count(*) FILTER (WHERE test_group = 'B') AS days_b,
             avg(n) FILTER (WHERE test_group = 'A') AS mean_a, avg(n) FILTER (WHERE test_group = 'B') AS mean_b,
             var_samp(n) FILTER (WHERE test_group = 'A') / count(*) FILTER (WHERE test_group = 'A') AS a,
             var_samp(n) FILTER (WHERE test_group = 'B') / count(*) FILTER (WHERE test_group = 'B') AS b FROM d)
SELECT days_a, days_b, mean_a, mean_b, (mean_a - mean_b) / sqrt(a + b) AS t,
       (a + b) * (a + b) / (a * a / (days_a - 1) + b * b / (days_b - 1)) AS df
FROM m
