-- Percent of each app-test arm's users per device and per region.
WITH l AS (
  SELECT DISTINCT test_group, 'device' AS covariate, device AS value, user_id FROM app_sessions WHERE test_group IS NOT NULL
  UNION SELECT DISTINCT test_group, 'region', region, user_id FROM app_sessions WHERE test_group IS NOT NULL AND region IS NOT NULL),
c AS (SELECT test_group, covariate, value, count(*) AS users FROM l GROUP BY ALL)
SELECT *, 100.0 * users / sum(users) OVER (PARTITION BY test_group, covariate) AS pct FROM c
