-- Users assigned to both arms of each shop test and of the app test.
WITH a AS (
  SELECT ab_test AS experiment, user_id, "group" AS arm FROM test_participants
  UNION ALL SELECT 'app_test', user_id, test_group FROM app_sessions WHERE test_group IS NOT NULL),
u AS (SELECT experiment, user_id, count(DISTINCT arm) AS arms FROM a GROUP BY 1, 2)
SELECT experiment, count(*) AS users, count(*) FILTER (WHERE arms > 1) AS both_arms,
       count(*) FILTER (WHERE arms > 1) / count(*) AS both_share
FROM u GROUP BY 1
