-- Seven-day conversion counts, rates and pooled z of the shop interface test (A control, B treatment).
WITH ev AS (SELECT DISTINCT * FROM shop_events
            WHERE event_name IN ('registration', 'login', 'product_page', 'product_cart', 'purchase')),
cnt AS (SELECT user_id, count(*) AS n FROM ev GROUP BY 1),
heavy AS (SELECT user_id FROM cnt WHERE n > (SELECT quantile_cont(n, 0.99) FROM cnt)),
e AS (SELECT * FROM ev WHERE user_id NOT IN (SELECT user_id FROM heavy)),
mine AS (SELECT * FROM test_participants WHERE ab_test = 'simple_ui_test'),
parts AS (
  SELECT DISTINCT user_id, "group" FROM mine
  WHERE user_id NOT IN (SELECT user_id FROM test_participants WHERE ab_test <> 'simple_ui_test')
    AND user_id NOT IN (SELECT user_id FROM mine GROUP BY 1 HAVING count(DISTINCT "group") > 1)
    AND user_id NOT IN (SELECT user_id FROM heavy)),
anchor AS (SELECT user_id, min(event_dt) AS a FROM e WHERE event_name = 'registration' GROUP BY 1),
buyers AS (
  SELECT DISTINCT e.user_id FROM e JOIN anchor USING (user_id)
  WHERE e.event_name = 'purchase' AND e.event_dt >= anchor.a AND e.event_dt <= anchor.a + INTERVAL 7 DAY),
c AS (
  SELECT count(*) FILTER (WHERE "group" = 'A') AS users_a, count(*) FILTER (WHERE "group" = 'B') AS users_b,
         count(b.user_id) FILTER (WHERE "group" = 'A') AS buyers_a, count(b.user_id) FILTER (WHERE "group" = 'B') AS buyers_b
  FROM parts LEFT JOIN buyers b USING (user_id)),
r AS (SELECT *, buyers_a / users_a AS rate_a, buyers_b / users_b AS rate_b,
             (buyers_a + buyers_b) / (users_a + users_b) AS p FROM c)
SELECT users_a, users_b, buyers_a, buyers_b, rate_a, rate_b,
       (rate_a - rate_b) / sqrt(p * (1 - p) * (1.0 / users_a + 1.0 / users_b)) AS z
FROM r
