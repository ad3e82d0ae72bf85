-- Orders, commission revenue and commission per order by month.
WITH lines AS (SELECT DISTINCT * FROM delivery_log WHERE revenue IS NOT NULL)
SELECT CAST(date_trunc('month', log_date) AS DATE) AS month, count(DISTINCT order_id) AS orders,
       sum(revenue * commission) AS commission_revenue,
       sum(revenue * commission) / nullif(count(DISTINCT order_id), 0) AS avg_check
FROM lines GROUP BY 1
