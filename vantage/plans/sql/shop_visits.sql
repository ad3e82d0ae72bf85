WITH events AS (
    SELECT DISTINCT user_id, event_dt, event_name, details FROM shop_events
    WHERE event_name IN ('registration', 'login', 'product_page', 'product_cart', 'purchase')
), gaps AS (
    SELECT *, coalesce(event_dt - lag(event_dt) OVER (PARTITION BY user_id ORDER BY event_dt) > INTERVAL 30 MINUTE, true)::INT AS begins
    FROM events
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY event_dt RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, min(event_dt) AS visit_start, max(event_dt) AS visit_end,
       date_diff('microsecond', min(event_dt), max(event_dt)) / 1e6 AS seconds, count(*) AS events,
       count(*) FILTER (event_name = 'product_page') AS product_pages,
       count(*) FILTER (event_name = 'product_cart') AS cart_additions,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
