SELECT user_id, min(ab_test) AS ab_test, min("group") AS "group",
       CASE WHEN min(device) = max(device) THEN min(device) END AS device
FROM test_participants GROUP BY user_id
HAVING count(DISTINCT ab_test) = 1 AND count(DISTINCT "group") = 1
