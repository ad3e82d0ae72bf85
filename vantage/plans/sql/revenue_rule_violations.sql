-- Zero and negative revenue per currency.
SELECT lower(trim(currency_code)) AS currency, count(*) AS rows, count(*) FILTER (WHERE revenue = 0) AS zero_rows,
       count(*) FILTER (WHERE revenue < 0) AS negative_rows, count(*) FILTER (WHERE revenue = 0) / count(*) AS zero_share,
       count(*) FILTER (WHERE revenue < 0) / count(*) AS negative_share,
       coalesce(sum(revenue) FILTER (WHERE revenue < 0), 0) AS negative_sum
FROM ticket_orders GROUP BY 1
