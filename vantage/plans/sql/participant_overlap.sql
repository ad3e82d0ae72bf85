-- Overlap of the two shop tests' users, and of all participants with event-log users.
WITH l1 AS (SELECT DISTINCT user_id AS k FROM test_participants WHERE ab_test = 'simple_ui_test'),
r1 AS (SELECT DISTINCT user_id AS k FROM test_participants WHERE ab_test = 'recs_model_test'),
l2 AS (SELECT DISTINCT user_id AS k FROM test_participants),
r2 AS (SELECT DISTINCT user_id AS k FROM shop_events),
c AS (
  SELECT 'simple_ui_test' AS left_set, 'recs_model_test' AS right_set,
    (SELECT count(*) FROM l1 WHERE k NOT IN (SELECT k FROM r1)) AS left_only,
    (SELECT count(*) FROM l1 WHERE k IN (SELECT k FROM r1)) AS shared,
    (SELECT count(*) FROM r1 WHERE k NOT IN (SELECT k FROM l1)) AS right_only
  UNION ALL
  SELECT 'participants', 'shop_events',
    (SELECT count(*) FROM l2 WHERE k NOT IN (SELECT k FROM r2)),
    (SELECT count(*) FROM l2 WHERE k IN (SELECT k FROM r2)),
    (SELECT count(*) FROM r2 WHERE k NOT IN (SELECT k FROM l2)))
SELECT *, shared / (left_only + shared) AS left_coverage, shared / (right_only + shared) AS right_coverage FROM c
