-- Successful-session counts, rates, lift and pooled z of the app recommendation test.
WITH t AS (SELECT DISTINCT ON (session_id) * FROM app_sessions WHERE test_group IS NOT NULL),
k AS (SELECT * FROM t WHERE user_id NOT IN (SELECT user_id FROM t GROUP BY 1 HAVING count(DISTINCT test_group) > 1)),
c AS (
  SELECT count(*) FILTER (WHERE test_group = 'A') AS sessions_a, count(*) FILTER (WHERE test_group = 'B') AS sessions_b,
         count(*) FILTER (WHERE test_group = 'A' AND page_counter >= 4) AS success_a,
         count(*) FILTER (WHERE test_group = 'B' AND page_counter >= 4) AS success_b
  FROM k),
r AS (SELECT *, success_a / sessions_a AS rate_a, success_b / sessions_b AS rate_b,
             (success_a + success_b) / (sessions_a + sessions_b) AS p FROM c)
SELECT sessions_a, sessions_b, success_a, success_b, rate_a, rate_b, rate_b - rate_a AS lift,
       (rate_a - rate_b) / sqrt(p * (1 - p) * (1.0 / sessions_a + 1.0 / sessions_b)) AS z
FROM r
