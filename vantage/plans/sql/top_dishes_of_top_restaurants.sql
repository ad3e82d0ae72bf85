-- The five dishes with most commission within the two best restaurants.
WITH lines AS (SELECT DISTINCT * FROM delivery_log WHERE revenue IS NOT NULL AND rest_id IS NOT NULL),
ltv AS (SELECT rest_id, sum(revenue * commission) AS ltv FROM lines GROUP BY rest_id),
top2 AS (SELECT rest_id FROM ltv ORDER BY ltv DESC NULLS LAST, rest_id LIMIT 2),
dish AS (
  SELECT rest_id, object_id, count(DISTINCT order_id) AS orders, sum(revenue * commission) AS ltv
  FROM lines WHERE rest_id IN (SELECT rest_id FROM top2) AND object_id IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY ltv DESC NULLS LAST, rest_id, object_id) AS INTEGER) AS rank,
       rest_id, object_id, orders, ltv
FROM dish QUALIFY rank <= 5
