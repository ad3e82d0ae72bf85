-- Daily autumn orders, buyers, orders per buyer and mean one-ticket revenue.
WITH o AS (
  SELECT o.*, lower(trim(o.currency_code)) AS cur, e.event_type_main, e.region_name
  FROM ticket_orders o JOIN ticket_events e USING (event_id)
  WHERE lower(trim(o.currency_code)) IN ('rub', 'kzt')),
lim AS (SELECT cur, quantile_cont(revenue, 0.99) AS p99 FROM o WHERE cur = 'rub' OR revenue > 0 GROUP BY cur),
t AS (
  SELECT o.* FROM o JOIN lim USING (cur)
  WHERE o.revenue <= lim.p99 AND ((cur = 'rub' AND revenue >= 0) OR (cur = 'kzt' AND revenue > 0))),
d AS (
  SELECT min(order_id) AS order_id, user_id, created_dt_msk, created_ts_msk, event_id, cinema_circuit, age_limit,
         cur AS currency_code, device_type_canonical, revenue, service_name, tickets_count, total, days_since_prev,
         event_type_main, region_name
  FROM t GROUP BY ALL),
c AS (
  SELECT d.*, CASE WHEN currency_code = 'rub' THEN revenue ELSE revenue * r.curs / r.nominal END AS revenue_rub
  FROM d LEFT JOIN fx_rates r ON d.currency_code = lower(trim(r.cdx)) AND r.data = d.created_dt_msk),
p AS (
  SELECT order_id, user_id, created_dt_msk, created_ts_msk, event_id, currency_code, device_type_canonical,
         age_limit, service_name, tickets_count, revenue, days_since_prev, revenue_rub,
         revenue_rub / nullif(tickets_count, 0) AS one_ticket_revenue_rub, event_type_main, region_name,
         CAST(month(created_dt_msk) AS INTEGER) AS month,
         CASE WHEN month(created_dt_msk) IN (12, 1, 2) THEN 'winter' WHEN month(created_dt_msk) IN (3, 4, 5) THEN 'spring'
              WHEN month(created_dt_msk) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season
  FROM c)
SELECT created_dt_msk, count(*) AS orders, count(DISTINCT user_id) AS dau, count(*) / count(DISTINCT user_id) AS orders_per_user, avg(one_ticket_revenue_rub) AS mean_one_ticket FROM p WHERE season = 'autumn' GROUP BY 1
