-- Distinct values of the categorical order columns with their row counts.
WITH l AS (
  SELECT 'cinema_circuit' AS column_name, cinema_circuit AS value FROM ticket_orders
  UNION ALL SELECT 'currency_code', currency_code FROM ticket_orders
  UNION ALL SELECT 'device_type_canonical', device_type_canonical FROM ticket_orders
  UNION ALL SELECT 'service_name', service_name FROM ticket_orders
  UNION ALL SELECT 'age_limit', CAST(age_limit AS VARCHAR) FROM ticket_orders)
SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY 1, 2
