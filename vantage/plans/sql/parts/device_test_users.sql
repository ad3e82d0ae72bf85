-- Autumn buyers on a single device with their order count and mean given gap (reads view prepared_orders).
WITH a AS (SELECT * FROM prepared_orders WHERE season = 'autumn'),
single AS (SELECT user_id FROM a GROUP BY 1 HAVING count(DISTINCT device_type_canonical) = 1)
SELECT device_type_canonical AS d, count(*)::DOUBLE AS orders, avg(days_since_prev) AS gap
FROM a WHERE user_id IN (SELECT user_id FROM single) GROUP BY user_id, d
