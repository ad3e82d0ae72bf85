-- Users per arm in each shop test and the percent difference.
WITH d AS (SELECT DISTINCT ab_test, "group", user_id FROM test_participants),
c AS (SELECT ab_test, count(*) FILTER (WHERE "group" = 'A') AS users_a, count(*) FILTER (WHERE "group" = 'B') AS users_b FROM d GROUP BY 1)
SELECT ab_test, users_a, users_b, 100.0 * abs(users_a - users_b) / nullif(users_a, 0) AS pct_diff FROM c
