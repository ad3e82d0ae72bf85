-- The three restaurants with the largest lifetime commission.
WITH lines AS (SELECT DISTINCT * FROM delivery_log WHERE revenue IS NOT NULL AND rest_id IS NOT NULL),
ltv AS (SELECT rest_id, count(DISTINCT order_id) AS orders, sum(revenue * commission) AS ltv FROM lines GROUP BY rest_id)
SELECT CAST(row_number() OVER (ORDER BY ltv DESC NULLS LAST, rest_id) AS INTEGER) AS rank, rest_id, orders, ltv
FROM ltv QUALIFY rank <= 3
