-- Box-plot statistics of revenue per currency.
WITH o AS (SELECT lower(trim(currency_code)) AS currency, revenue FROM ticket_orders),
q AS (SELECT currency, count(*) AS rows, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
             quantile_cont(revenue, 0.75) AS q3 FROM o GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.currency, any_value(f.rows) AS rows, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       any_value(iqr) AS iqr, min(revenue) FILTER (WHERE revenue >= lo) AS lower_whisker,
       max(revenue) FILTER (WHERE revenue <= hi) AS upper_whisker,
       count(*) FILTER (WHERE revenue < lo OR revenue > hi) AS outliers
FROM o JOIN f USING (currency) GROUP BY f.currency
