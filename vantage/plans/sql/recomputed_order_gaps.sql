-- Days since each buyer's previous order recomputed from order times.
WITH g AS (
  SELECT order_id, user_id, created_ts_msk, days_since_prev,
         lag(order_id) OVER w AS prev_order_id, lag(created_ts_msk) OVER w AS prev_ts
  FROM ticket_orders WINDOW w AS (PARTITION BY user_id ORDER BY created_ts_msk, order_id))
SELECT order_id, user_id, prev_order_id, prev_ts,
       CAST(floor(epoch(created_ts_msk - prev_ts) / 86400) AS BIGINT) AS gap_days,
       CAST(floor(epoch(created_ts_msk - prev_ts) / 86400) AS DOUBLE) = days_since_prev AS matches_given
FROM g
