WITH roster AS (
    SELECT user_id, min(ab_test) AS ab_test, min("group") AS "group" FROM test_participants GROUP BY user_id
    HAVING count(DISTINCT ab_test) = 1 AND count(DISTINCT "group") = 1
), registered AS (
    SELECT r.user_id, min(event_dt) AS reached FROM roster r JOIN shop_events e ON e.user_id = r.user_id AND event_name = 'registration'
    GROUP BY 1
), viewed AS (
    SELECT r.user_id, min(event_dt) AS reached FROM registered r JOIN shop_events e
    ON e.user_id = r.user_id AND event_name = 'product_page' AND event_dt >= reached GROUP BY 1
), carted AS (
    SELECT r.user_id, min(event_dt) AS reached FROM viewed r JOIN shop_events e
    ON e.user_id = r.user_id AND event_name = 'product_cart' AND event_dt >= reached GROUP BY 1
), bought AS (
    SELECT r.user_id, min(event_dt) AS reached FROM carted r JOIN shop_events e
    ON e.user_id = r.user_id AND event_name = 'purchase' AND event_dt >= reached GROUP BY 1
), counts AS (
    SELECT ab_test, "group", count(*) AS n1, count(g.reached) AS n2, count(v.reached) AS n3, count(c.reached) AS n4, count(b.reached) AS n5
    FROM roster LEFT JOIN registered g USING (user_id) LEFT JOIN viewed v USING (user_id) LEFT JOIN carted c USING (user_id)
    LEFT JOIN bought b USING (user_id) GROUP BY 1, 2
), stages AS (
    SELECT ab_test, "group", 'assigned' AS stage, 1 AS position, n1 AS users, n1 AS assigned, NULL AS previous FROM counts
    UNION ALL SELECT ab_test, "group", 'registration', 2, n2, n1, n1 FROM counts
    UNION ALL SELECT ab_test, "group", 'product_page', 3, n3, n1, n2 FROM counts
    UNION ALL SELECT ab_test, "group", 'product_cart', 4, n4, n1, n3 FROM counts
    UNION ALL SELECT ab_test, "group", 'purchase', 5, n5, n1, n4 FROM counts
)
SELECT ab_test, "group", stage, position, users, users / assigned AS share_of_assigned, users / nullif(previous, 0) AS share_of_previous
FROM stages
