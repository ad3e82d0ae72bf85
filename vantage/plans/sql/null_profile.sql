-- Null count and share of every delivery-log column.
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, nulls / rows AS null_share FROM (
  SELECT count(*) AS rows,
    count(*) - count(log_date) AS log_date, count(*) - count(first_date) AS first_date,
    count(*) - count(user_id) AS user_id, count(*) - count(event) AS event, count(*) - count(city_id) AS city_id,
    count(*) - count(order_id) AS order_id, count(*) - count(rest_id) AS rest_id,
    count(*) - count(object_id) AS object_id, count(*) - count(revenue) AS revenue,
    count(*) - count(commission) AS commission
  FROM delivery_log)
UNPIVOT (nulls FOR column_name IN (log_date, first_date, user_id, event, city_id, order_id, rest_id, object_id,
                                   revenue, commission))
