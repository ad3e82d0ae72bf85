-- Non-null, distinct and repeated values of candidate key columns.
WITH v AS (
  SELECT 'ticket_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS k FROM ticket_orders
  UNION ALL SELECT 'ticket_events', 'event_id', CAST(event_id AS VARCHAR) FROM ticket_events
  UNION ALL SELECT 'app_sessions', 'session_id', session_id FROM app_sessions
  UNION ALL SELECT 'subscribers', 'user_id', CAST(user_id AS VARCHAR) FROM subscribers
  UNION ALL SELECT 'test_participants', 'user_id', user_id FROM test_participants),
c AS (SELECT table_name, column_name, k, count(*) AS n FROM v WHERE k IS NOT NULL GROUP BY ALL)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS non_null, count(*) AS distinct_values,
       count(*) FILTER (WHERE n > 1) AS repeated_values, (sum(n) - count(*)) / sum(n) AS duplicate_share
FROM c GROUP BY 1, 2
