-- Rows kept after each ticket preparation step.
WITH o AS (SELECT *, lower(trim(currency_code)) AS cur FROM ticket_orders),
s2 AS (SELECT * FROM o WHERE event_id IN (SELECT event_id FROM ticket_events)),
s3 AS (SELECT * FROM s2 WHERE cur IN ('rub', 'kzt')),
lim AS (SELECT cur, quantile_cont(revenue, 0.99) AS p99 FROM s3 WHERE cur = 'rub' OR revenue > 0 GROUP BY cur),
s4 AS (SELECT s3.* FROM s3 JOIN lim USING (cur) WHERE revenue <= p99 AND ((cur = 'rub' AND revenue >= 0) OR (cur = 'kzt' AND revenue > 0))),
s5 AS (SELECT DISTINCT user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit, cur, device_type_canonical, revenue, service_name, tickets_count, total, days_since_prev FROM s4),
n AS (
  SELECT 1 AS step_order, 'input' AS step, (SELECT count(*) FROM o) AS rows_after
  UNION ALL SELECT 2, 'catalogue_join', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'currency_filter', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'revenue_trim', (SELECT count(*) FROM s4)
  UNION ALL SELECT 5, 'dedup', (SELECT count(*) FROM s5))
SELECT CAST(step_order AS INTEGER) AS step_order, step, CAST(rows_after AS BIGINT) AS rows_after,
       CAST(coalesce(lag(rows_after) OVER (ORDER BY step_order) - rows_after, 0) AS BIGINT) AS removed
FROM n
