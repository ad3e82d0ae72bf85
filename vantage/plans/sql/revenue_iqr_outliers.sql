-- Orders above the upper interquartile fence of their currency.
WITH o AS (SELECT order_id, lower(trim(currency_code)) AS currency, revenue FROM ticket_orders),
q AS (SELECT currency, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM o GROUP BY 1)
SELECT order_id, currency, revenue, greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM o JOIN q USING (currency) WHERE revenue > q3 + 1.5 * (q3 - q1)
