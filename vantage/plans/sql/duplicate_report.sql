-- Exact repeated rows in the raw event and lookup tables.
WITH g AS (
  SELECT 'shop_events' AS table_name, count(*) AS n FROM shop_events GROUP BY user_id, event_dt, event_name, details
  UNION ALL SELECT 'delivery_log', count(*) FROM delivery_log GROUP BY log_date, first_date, user_id, event, city_id, order_id, rest_id, object_id, revenue, commission
  UNION ALL SELECT 'app_sessions', count(*) FROM app_sessions GROUP BY user_id, session_id, session_date, session_start_ts, install_date, session_number, registration_flag, page_counter, region, device, test_group
  UNION ALL SELECT 'test_participants', count(*) FROM test_participants GROUP BY user_id, "group", ab_test, device
  UNION ALL SELECT 'subscribers', count(*) FROM subscribers GROUP BY user_id, age, churn_date, city, first_name, last_name, reg_date, tariff)
SELECT table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS surplus_copies,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicate_groups,
       (sum(n) - count(*)) / sum(n) AS surplus_share
FROM g GROUP BY 1
