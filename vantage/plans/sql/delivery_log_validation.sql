-- Rows of the delivery log breaking each consistency rule.
WITH t AS (SELECT count(*) AS n FROM delivery_log),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM delivery_log)),
r AS (
  SELECT 'log_before_first_visit' AS rule, count(*) FILTER (WHERE log_date < first_date) AS rows FROM delivery_log
  UNION ALL SELECT 'order_without_id', count(*) FILTER (WHERE event = 'order' AND order_id IS NULL) FROM delivery_log
  UNION ALL SELECT 'order_without_revenue', count(*) FILTER (WHERE event = 'order' AND revenue IS NULL) FROM delivery_log
  UNION ALL SELECT 'revenue_outside_order', count(*) FILTER (WHERE event <> 'order' AND revenue IS NOT NULL) FROM delivery_log
  UNION ALL SELECT 'repeated_rows', (SELECT n FROM t) - (SELECT n FROM d))
SELECT rule, CAST(rows AS BIGINT) AS rows, rows / (SELECT n FROM t) AS share FROM r
