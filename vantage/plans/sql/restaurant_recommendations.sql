WITH orders AS (
    SELECT DISTINCT user_id, rest_id, city_id FROM delivery_log WHERE event = 'order' AND rest_id IS NOT NULL
), customers AS (
    SELECT DISTINCT user_id, rest_id FROM orders
), totals AS (
    SELECT rest_id, count(*) AS customers FROM customers GROUP BY rest_id
), affinity AS (
    SELECT a.rest_id AS via, b.rest_id, count(*) / any_value(t.customers) AS affinity
    FROM customers a JOIN customers b USING (user_id) JOIN totals t ON t.rest_id = a.rest_id
    GROUP BY a.rest_id, b.rest_id
), candidates AS (
    SELECT DISTINCT u.user_id, r.rest_id FROM orders u JOIN orders r USING (city_id)
), scores AS (
    SELECT c.user_id, a.rest_id, sum(a.affinity) AS score
    FROM customers c JOIN affinity a ON a.via = c.rest_id
    JOIN candidates n ON n.user_id = c.user_id AND n.rest_id = a.rest_id
    WHERE (c.user_id, a.rest_id) NOT IN (SELECT (user_id, rest_id) FROM customers)
    GROUP BY c.user_id, a.rest_id
), steps AS (
    SELECT *, coalesce(lag(score) OVER (PARTITION BY user_id ORDER BY score DESC, rest_id) - score >= 1e-9, false)::INT AS lower FROM scores
), tiers AS (
    SELECT *, sum(lower) OVER (PARTITION BY user_id ORDER BY score DESC, rest_id) AS tier FROM steps
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY tier, rest_id) AS rank, rest_id, score
FROM tiers QUALIFY rank <= 5
