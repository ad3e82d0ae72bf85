-- Revenue and ticket-count distribution per normalised currency.
WITH l AS (
  SELECT lower(trim(currency_code)) AS currency, 'revenue' AS column_name, revenue AS value FROM ticket_orders
  UNION ALL SELECT lower(trim(currency_code)), 'tickets_count', CAST(tickets_count AS DOUBLE) FROM ticket_orders)
SELECT currency, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY 1, 2
