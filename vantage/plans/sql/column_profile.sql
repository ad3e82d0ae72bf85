-- Type, position, row count and non-null count of every raw order column.
WITH c AS (SELECT count(*) AS rows, count(order_id) AS order_id, count(user_id) AS user_id,
  count(created_dt_msk) AS created_dt_msk, count(created_ts_msk) AS created_ts_msk, count(event_id) AS event_id,
  count(cinema_circuit) AS cinema_circuit, count(age_limit) AS age_limit, count(currency_code) AS currency_code,
  count(device_type_canonical) AS device_type_canonical, count(revenue) AS revenue, count(service_name) AS service_name,
  count(tickets_count) AS tickets_count, count(total) AS total, count(days_since_prev) AS days_since_prev FROM ticket_orders),
u AS (SELECT column_name, rows, non_null FROM c UNPIVOT (non_null FOR column_name IN (order_id, user_id, created_dt_msk,
  created_ts_msk, event_id, cinema_circuit, age_limit, currency_code, device_type_canonical, revenue, service_name,
  tickets_count, total, days_since_prev))),
t AS (SELECT * FROM (VALUES ('order_id', 1, 'bigint'), ('user_id', 2, 'string'), ('created_dt_msk', 3, 'date'),
  ('created_ts_msk', 4, 'timestamp_ntz'), ('event_id', 5, 'bigint'), ('cinema_circuit', 6, 'string'), ('age_limit', 7, 'int'),
  ('currency_code', 8, 'string'), ('device_type_canonical', 9, 'string'), ('revenue', 10, 'double'),
  ('service_name', 11, 'string'), ('tickets_count', 12, 'int'), ('total', 13, 'double'), ('days_since_prev', 14, 'double'))
  AS v(column_name, position, data_type))
SELECT column_name, CAST(position AS INTEGER) AS position, data_type, CAST(rows AS BIGINT) AS rows,
       CAST(non_null AS BIGINT) AS non_null FROM u JOIN t USING (column_name)
