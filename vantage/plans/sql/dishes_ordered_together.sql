WITH lines AS (
    SELECT DISTINCT rest_id, order_id, object_id FROM delivery_log
    WHERE event = 'order' AND order_id IS NOT NULL AND rest_id IS NOT NULL AND object_id IS NOT NULL
), dishes AS (
    SELECT rest_id, object_id, count(*) AS orders FROM lines GROUP BY 1, 2
), baskets AS (
    SELECT rest_id, count(DISTINCT order_id) AS n FROM lines GROUP BY 1
), pairs AS (
    SELECT a.rest_id, a.object_id AS dish_a, b.object_id AS dish_b, count(*) AS orders
    FROM lines a JOIN lines b ON a.rest_id = b.rest_id AND a.order_id = b.order_id AND a.object_id < b.object_id GROUP BY 1, 2, 3
)
SELECT p.rest_id, dish_a, dish_b, p.orders, a.orders AS orders_a, b.orders AS orders_b, p.orders * n / (a.orders * b.orders) AS lift
FROM pairs p JOIN dishes a ON a.rest_id = p.rest_id AND a.object_id = dish_a
JOIN dishes b ON b.rest_id = p.rest_id AND b.object_id = dish_b JOIN baskets n ON n.rest_id = p.rest_id
